"""Column expressions for nested playlist documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
# Exports use a 1970 date as a placeholder when the time an item was added is unknown.
MIN_VALID_YEAR = "1971"


def is_pending() -> Column:
    """Return whether a bronze row is still pending the silver refresh."""
    return F.isnull("datesilver")


def array_length(array_col: str) -> Column:
    """Return the length of an array as a bigint, or null if the array is null."""
    return F.array_size(array_col).cast("bigint")


def item_count() -> Column:
    """Return the number of items in a document, or 0 if the items array is null.

    Only one small nested field is read, so the Parquet scan can prune the others.
    """
    return F.coalesce(array_length("tracks.items.is_local"), F.lit(0))


def parse_added_at(col_name: str = "added_at") -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` string, returning null for invalid or placeholder values."""
    raw_value = F.col(col_name)
    well_formed = raw_value.rlike(UTC_TIME_PATTERN) & (raw_value >= MIN_VALID_YEAR)
    return F.when(well_formed, raw_value.try_cast("timestamp"))
