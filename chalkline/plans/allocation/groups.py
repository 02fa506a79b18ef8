"""Connected components of rooms and courses that must be scheduled together."""

from pyspark.sql import DataFrame

from chalkline.operators.components import find_connected_components
from chalkline.operators.derive import MEETING_KEYS
from chalkline.operators.matching import prefilter_singletons
from chalkline.operators.meetings import filter_scheduled
from chalkline.sources.scratch import materialize


def room_pools(sections: DataFrame, rooms: DataFrame) -> DataFrame:
    """Group each semester's listed rooms into pools such that no course spans multiple pools."""
    course_rooms = (
        filter_scheduled(sections)
        .selectExpr("semester", "course_num", "location AS member")
        .distinct()
    )
    course_rooms = materialize(
        course_rooms.join(rooms.selectExpr("location AS member"), "member", "semi")
    )
    edges = course_rooms.where("course_num IS NOT NULL")
    pools = find_connected_components(
        course_rooms, edges, ["course_num"], scope=["semester"]
    )
    return pools.toDF("semester", "location", "pool", "pool_size")


def cross_listing_families(sections: DataFrame) -> DataFrame:
    """Group course numbers into families connected by shared meetings in any semester."""
    course_sections = filter_scheduled(sections).where("course_num IS NOT NULL")
    listings = course_sections.selectExpr(*MEETING_KEYS, "course_num AS member")
    edges = materialize(prefilter_singletons(listings, MEETING_KEYS).distinct())
    families = find_connected_components(listings, edges, MEETING_KEYS)
    return families.toDF("course_num", "family", "family_size")
