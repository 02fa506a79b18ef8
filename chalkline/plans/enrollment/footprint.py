"""Hall and time slot usage by department."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, desc, expr

from chalkline.functions.places import extract_hall
from chalkline.functions.week import has_weekdays, weekday_mask
from chalkline.operators.derive import MEETING_KEYS
from chalkline.operators.meetings import filter_scheduled
from chalkline.operators.summaries import label_of_max, top_n_per_group
from chalkline.sources.scratch import materialize


def dept_hall_share(sections: DataFrame) -> DataFrame:
    """Count sections per hall and department, with percentages of hall and department totals."""
    hall_dept_counts = materialize(
        filter_scheduled(sections)
        .where("dept IS NOT NULL")
        .groupBy(extract_hall("location").alias("hall"), "dept")
        .agg(count("*").alias("n_sections"))
    )
    # A department can span every hall, so join its total to avoid a large window partition.
    dept_totals = materialize(
        hall_dept_counts.groupBy("dept").agg(F.sum("n_sections").alias("n_dept"))
    )
    hall_totals = hall_dept_counts.groupBy("hall").agg(
        F.sum("n_sections").alias("n_hall"),
        label_of_max("dept", "n_sections").alias("main_user"),
    )
    return (
        hall_dept_counts.join(hall_totals, "hall")
        .join(dept_totals, "dept")
        .selectExpr(
            *hall_dept_counts.columns,
            "n_sections * 100 div n_hall AS pct_of_hall",
            "n_sections * 100 div n_dept AS pct_of_dept",
            "dept = main_user AS is_main_user",
        )
    )


def prime_time_share(sections: DataFrame, n_prime_slots: int = 5) -> DataFrame:
    """Compute the share of each department's weekly meetings in the semester's busiest slots.

    A cross-listed meeting counts for each of its departments, but only once for its time slot.
    """
    weekly_sections = filter_scheduled(sections).where(
        has_weekdays("days") & (col("time_slot") != "")
    )
    # One row per meeting and department, plus a null-department row for the meeting itself.
    meeting_depts = weekly_sections.selectExpr(
        *MEETING_KEYS, "explode(array(dept, NULL)) AS dept"
    ).distinct()
    meeting_counts = materialize(
        meeting_depts.groupBy("semester", "time_slot", "dept").agg(
            F.sum(bit_count(weekday_mask("days"))).alias("weight")
        )
    )
    slot_totals = meeting_counts.where("dept IS NULL")
    top_slots = top_n_per_group(
        slot_totals, ["semester"], [desc("weight"), "time_slot"], n_prime_slots
    )
    return (
        meeting_counts.where("dept IS NOT NULL")
        .join(
            top_slots.select("semester", "time_slot", "place"),
            ["semester", "time_slot"],
            "left",
        )
        .groupBy("semester", "dept")
        .agg(
            expr("sum(weight) AS weekly_meetings"),
            expr("sum(if(place IS NULL, 0, weight)) AS prime_meetings"),
        )
        .withColumn("prime_share", expr("prime_meetings / weekly_meetings"))
    )
