"""Forecast each campus's peak room demand by room size for the coming years."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, sequence, when

from chalkline.operators.availability import CAMPUS_SEMESTER_KEYS
from chalkline.operators.calendar import with_calendar
from chalkline.operators.meetings import WEEKLY_TIME_COLUMNS, timed_meetings_in_rooms
from chalkline.plans.allocation.requests import filter_valid_requests
from chalkline.plans.occupancy.seating import MIN_SIZES, peak_demand, room_supply
from chalkline.sources.scratch import materialize

_SERIES_KEYS = ["campus", "min_size"]


def yearly_peaks(
    sections: DataFrame, rooms: DataFrame, requests: DataFrame, semesters: DataFrame
) -> DataFrame:
    """Return the `peak` count of concurrent classes and requests per campus, year and `min_size`.

    Requests are deduplicated and included because they are demand that the published schedule has
    not met. Only campuses in the room inventory are returned. Each has a row for every year in the
    calendar from the first to the last with any demand, with missing peaks filled with 0.
    """
    demand_columns = [*CAMPUS_SEMESTER_KEYS, *WEEKLY_TIME_COLUMNS]
    classes = timed_meetings_in_rooms(sections, rooms).select(
        *demand_columns, "headcount"
    )
    unique_requests = (
        filter_valid_requests(requests)
        .select(*demand_columns, "seats_needed", "dept")
        .distinct()
    )
    peaks = with_calendar(
        peak_demand(classes.union(unique_requests.drop("dept")), CAMPUS_SEMESTER_KEYS),
        semesters,
    )
    campuses = rooms.select("campus").distinct()
    peak_keys = [*_SERIES_KEYS, "calendar_year"]
    peaks = peaks.groupBy(peak_keys).agg(F.max("peak_demand").alias("peak"))
    peaks = materialize(peaks.join(campuses, "campus", "semi"))
    first_year, last_year = map(
        lit, peaks.agg(F.min("calendar_year"), F.max("calendar_year")).first()
    )
    observed_semesters = semesters.where(
        col("calendar_year").between(first_year, last_year)
    )
    years = lit(observed_semesters.agg(collect_set("calendar_year")).first()[0]).cast(
        "array<int>"
    )
    series = campuses.withColumn("min_size", explode(lit(MIN_SIZES)))
    return (
        series.withColumn("calendar_year", explode(years))
        .join(peaks, peak_keys, "left")
        .fillna(0)
    )


def student_t_critical_value(coverage: float, degrees_of_freedom: int) -> float:
    """Return the two-sided critical value of Student's t for the given `coverage` probability.

    Integrates numerically after substituting `t = sqrt(degrees_of_freedom) * tan(angle)`, which
    makes the density of the angle proportional to `cos(angle) ** (degrees_of_freedom - 1)`.
    """
    angles = np.linspace(0, np.pi / 2, 200_001)
    density = np.cos(angles) ** (degrees_of_freedom - 1)
    cumulative_mass = np.concatenate([[0], np.cumsum(density[1:] + density[:-1])])
    return float(
        degrees_of_freedom**0.5
        * np.tan(np.interp(coverage * cumulative_mass[-1], cumulative_mass, angles))
    )


def room_demand_outlook(
    peaks: DataFrame, rooms: DataFrame, years_ahead: int = 3
) -> DataFrame:
    """Extrapolate each `yearly_peaks` series past the latest year with a least-squares trend line.

    `expected_rooms` is the point forecast. `low_rooms` and `high_rooms` bound the 90% prediction
    interval and are null with fewer than three years of history. These columns and `supply` count
    rooms with at least `min_size` seats. `rooms_short` and `rooms_short_at_high` are the shortfall
    against the point forecast and the upper bound, respectively.
    """
    trends = materialize(_fit_trend_lines(peaks))
    last_year, n_years = (
        trends.agg(F.max("last_year"), F.max("n_years")).fillna(0).first()
    )
    base_year = lit(last_year)
    t_95 = student_t_critical_value(0.9, max(n_years - 2, 1))
    residual_variance = (
        "greatest(peak_squares - growth * growth * year_squares, 0) / (n_years - 2)"
    )
    standard_error = expr(
        f"sqrt({residual_variance} * (1 + 1 / n_years + ahead * ahead / year_squares))"
    )
    return (
        trends.join(room_supply(rooms, ["campus"]), _SERIES_KEYS, "left")
        .fillna({"supply": 0})
        .withColumn(
            "calendar_year", explode(sequence(base_year + 1, base_year + years_ahead))
        )
        .selectExpr(
            "*",
            "calendar_year - mean_year AS ahead",
            "mean_peak + growth * ahead AS line",
        )
        .withColumn("margin", when(col("n_years") > 2, t_95 * standard_error))
        .selectExpr(
            *_SERIES_KEYS,
            "calendar_year",
            "n_years",
            "last_peak",
            "round(greatest(line, 0), 4) AS expected_rooms",
            "round(if(line < margin, 0, line - margin), 4) AS low_rooms",
            "round(if(line < -margin, 0, line + margin), 4) AS high_rooms",
            "supply",
            "greatest(ceil(expected_rooms) - supply, 0) AS rooms_short",
            "if(high_rooms < supply, 0, ceil(high_rooms) - supply) AS rooms_short_at_high",
        )
    )


def _fit_trend_lines(peaks: DataFrame) -> DataFrame:
    return peaks.groupBy(_SERIES_KEYS).agg(
        expr("int(count(*)) AS n_years"),
        expr("max(calendar_year) AS last_year"),
        expr("max_by(peak, calendar_year) AS last_peak"),
        expr("avg(calendar_year) AS mean_year"),
        expr("avg(peak) AS mean_peak"),
        expr("coalesce(regr_slope(peak, calendar_year), 0) AS growth"),
        expr("regr_sxx(peak, calendar_year) AS year_squares"),
        expr("regr_syy(peak, calendar_year) AS peak_squares"),
    )
