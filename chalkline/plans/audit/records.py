"""Data quality checks on the published sections and the room inventory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from chalkline.functions.places import extract_hall, has_room, extract_room
from chalkline.functions.text import ascii_lower, normalize_course_name
from chalkline.operators.derive import MEETING_KEYS, project_meetings
from chalkline.operators.histograms import value_counts, with_median
from chalkline.operators.matching import with_one_edit_neighbours, prefilter_singletons
from chalkline.operators.meetings import filter_scheduled
from chalkline.operators.summaries import label_of_max, top_n_per_group
from chalkline.sources.scratch import materialize

_ROOM_TIME_KEYS = ["semester", "location", "days", "time_slot"]


def cross_listed_meetings(sections: DataFrame) -> DataFrame:
    """Return meetings with two or more course numbers, along with their combined headcount."""
    listings = filter_scheduled(sections).select(
        *MEETING_KEYS, "course_num", "dept", "enrolled"
    )
    # Each meeting gets one row per course number, which holds the totals, and one per department.
    course_keys = [*MEETING_KEYS, "course_num"]
    dept_keys = [*MEETING_KEYS, "dept"]
    subtotals = (
        prefilter_singletons(listings, MEETING_KEYS)
        .groupingSets([course_keys, dept_keys], *course_keys, "dept")
        .agg(
            expr("count(*) * grouping(dept) AS n_sections"),
            expr("sum(greatest(enrolled, 0)) * grouping(dept) AS headcount"),
        )
    )
    meeting_totals = subtotals.groupBy(MEETING_KEYS).agg(
        count("course_num").alias("n_courses"),
        F.min("course_num").alias("first_course"),
        count("dept").alias("n_depts"),
        F.sum("n_sections").alias("n_sections"),
        F.sum("headcount").alias("headcount"),
    )
    return meeting_totals.where("n_courses > 1")


def near_duplicate_meetings(sections: DataFrame) -> DataFrame:
    """Return meetings with near-duplicates: same room and time, and a similar course name.

    Names match if their edit distance is at most 1 after normalizing case and whitespace.
    `twin_name` is the lexicographically smallest name among a meeting's near-duplicates.
    """
    match_keys = [*_ROOM_TIME_KEYS, "text"]
    candidates = filter_scheduled(
        prefilter_singletons(project_meetings(sections), _ROOM_TIME_KEYS)
    )
    normalized = materialize(
        candidates.distinct().withColumn("text", normalize_course_name("course_name"))
    )
    name_groups = normalized.groupBy(match_keys).agg(
        count("*").alias("weight"), F.min("course_name").alias("label")
    )
    matched_groups = with_one_edit_neighbours(name_groups, _ROOM_TIME_KEYS).where(
        "weight + near_weight > 1"
    )
    near_duplicates = materialize(
        normalized.join(materialize(matched_groups), match_keys)
    )
    # The smallest name in a group cannot match itself, so it needs the second smallest.
    second_names = (
        top_n_per_group(near_duplicates, match_keys, ["course_name"], 2)
        .where("place = 2")
        .selectExpr(
            *_ROOM_TIME_KEYS, "course_name AS runner_up", "label AS course_name"
        )
    )
    return near_duplicates.join(second_names, MEETING_KEYS, "left").selectExpr(
        *MEETING_KEYS,
        "weight - 1 + near_weight AS n_twins",
        "least(if(course_name = label, runner_up, label), near_label) AS twin_name",
    )


def unlisted_locations(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return scheduled locations missing from the inventory, with fuzzy-matched suggestions.

    An inventory room matches if, ignoring ASCII case, it has the same room number and its hall
    is within edit distance 1. The `suggestion` prefers an exact hall match.
    """
    match_columns = {
        "room": ascii_lower(extract_room("location")),
        "text": ascii_lower(extract_hall("location")),
    }
    location_counts = (
        filter_scheduled(sections)
        .groupBy("location")
        .agg(count("*").alias("n_sections"))
    )
    unlisted = materialize(
        location_counts.join(rooms, "location", "anti").withColumns(match_columns)
    )
    listed = rooms.where(has_room("location")).withColumns(match_columns)
    candidates = (
        listed.select(*match_columns, "location")
        .unionByName(unlisted.select(*match_columns), allowMissingColumns=True)
        .groupBy(*match_columns)
        .agg(count("location").alias("weight"), F.min("location").alias("label"))
    )
    return unlisted.join(
        with_one_edit_neighbours(candidates, ["room"]), list(match_columns)
    ).selectExpr(
        "location",
        "n_sections",
        "weight + near_weight AS n_matches",
        "coalesce(label, near_label) AS suggestion",
    )


def capacity_mismatches(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Return rooms whose inventory seat count differs from their sections' most common capacity."""
    capacity_modes = (
        value_counts(sections.where("capacity > 0"), ["location"], "capacity")
        .groupBy("location")
        .agg(
            label_of_max("capacity", "n").alias("usual_capacity"),
            F.sum("n").alias("n_sections"),
            F.max("n").alias("n_usual"),
        )
    )
    joined = rooms.select("location", "seats").join(capacity_modes, "location")
    return joined.where("seats IS DISTINCT FROM usual_capacity")


def enrollment_outliers(
    sections: DataFrame, min_sections: int = 10, mad_threshold: float = 6
) -> DataFrame:
    """Return sections whose enrollment is more than `mad_threshold` MADs from the course median.

    The median absolute deviation (MAD) is floored at 1, so small differences are not flagged
    in a course of otherwise constant size.
    """
    course_keys = ["course_num"]
    valid_sections = sections.where("course_num IS NOT NULL AND enrolled > 0")
    counts = (
        value_counts(valid_sections, course_keys, "enrolled")
        .withColumn("n_sections", F.sum("n").over(Window.partitionBy(course_keys)))
        .where(col("n_sections") >= min_sections)
    )
    deviations = with_median(
        counts, course_keys, "enrolled", "course_median"
    ).withColumn("distance", expr("abs(enrolled - course_median)"))
    outliers = with_median(deviations, course_keys, "distance", "course_spread").where(
        col("distance") > greatest("course_spread", lit(1)) * mad_threshold
    )
    return valid_sections.join(
        materialize(outliers), ["course_num", "enrolled"]
    ).select("section_id", "course_num", "enrolled", "course_median", "course_spread")
