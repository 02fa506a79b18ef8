"""Test approximate aggregations and sampling against exact results."""

from collections import Counter

import pytest

from chalkline.catalog import JOBS
from chalkline.plans.enrollment.dashboard import dashboard_sample
from chalkline.sources.exports import read_export
from tests.support.duck import query
from tests.support.tables import bag


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT semester, count(*),
            count(DISTINCT (semester, location, days, time_slot, course_name)),
            count(DISTINCT location), count(DISTINCT course_num)
        FROM schedule WHERE in_rooms GROUP BY ROLLUP (semester)""",
    )
    estimates = JOBS["approx_distinct_meetings"](spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    }


def test_fill_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    fill_rates = dict(
        query(
            data_dir,
            """SELECT campus, list(enrolled / seats) FROM sections JOIN rooms USING (location)
            WHERE enrolled >= 0 AND seats > 0 GROUP BY campus""",
        )
    )
    rows = JOBS["approx_fill_quantiles"](spark, data_dir).collect()
    assert {row.campus: row.n_sections for row in rows} == {
        k: len(v) for k, v in fill_rates.items()
    }
    for row in rows:
        for quantile, estimate in zip([0.1, 0.5, 0.9], row[2:]):
            assert estimate in fill_rates[row.campus]
            assert (
                sum(x < estimate for x in fill_rates[row.campus])
                <= (quantile + 0.01) * row.n_sections
            )
            assert (
                sum(x <= estimate for x in fill_rates[row.campus])
                >= (quantile - 0.01) * row.n_sections
            )


def test_sample_has_expected_size_weights_and_distribution(spark, data_dir):
    population = query(
        data_dir,
        """SELECT line_id, year_text, enrolled, size_bucket
        FROM schedule JOIN buckets ON if(enrolled = 0, 220, enrolled) BETWEEN low AND high
        WHERE in_years""",
    )
    sample = JOBS["dashboard_sample"](spark, data_dir).collect()
    assert Counter(row[:4] for row in sample) <= Counter(population)
    n_total, n_sampled = (
        Counter(row[1] for row in rows) for rows in (population, sample)
    )
    assert n_sampled == {year: min(n, 1000) for year, n in n_total.items()}
    assert all(row.weight == n_total[row.year] / n_sampled[row.year] for row in sample)
    sample_counts = Counter((row.year, row.size_bucket) for row in sample)
    for (year, bucket), n in Counter((row[1], row[3]) for row in population).items():
        assert sample_counts[year, bucket] / n_sampled[year] == pytest.approx(
            n / n_total[year], abs=0.08
        )


def test_sample_is_independent_of_row_order(spark, medium_dir):
    lines_df = read_export(spark, medium_dir)
    assert bag(dashboard_sample(lines_df, 50)) == bag(
        dashboard_sample(lines_df.repartition(7), 50)
    )
