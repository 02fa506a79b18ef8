"""Column expressions for class and room sizes."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, when

from chalkline.functions.text import ColumnOrName, as_column

# Report size buckets, as label -> inclusive lower bound. Size 0 is handled separately.
SIZE_BUCKETS = {
    "000-019": 1,
    "020-059": 20,
    "060-099": 60,
    "100-139": 100,
    "140-179": 140,
    "180-219": 180,
    "220-Inf": 220,
}
SMALLEST_BUCKET = min(SIZE_BUCKETS)
LARGEST_BUCKET = max(SIZE_BUCKETS)


def size_bucket(size: ColumnOrName, zero_bucket: str = SMALLEST_BUCKET) -> Column:
    """Map a size to its bucket label. Zero maps to `zero_bucket` and negative sizes to null."""
    size_col = as_column(size)
    bucket = when(size_col == 0, zero_bucket)
    for label, lower_bound in reversed(SIZE_BUCKETS.items()):
        bucket = bucket.when(size_col >= lower_bound, label)
    return bucket


def clamp_nonnegative(number: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return greatest(number, lit(0))
