"""UTC date and timestamp helpers, independent of the session and system time zones."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from priceloom.schemas import TIMESTAMP_NTZ


def utc_today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def utc_now() -> Column:
    """Return the current UTC time as a literal, so all rows of a load and its retries share it."""
    return F.lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
        TIMESTAMP_NTZ
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ column as `YYYY-MM-DDTHH:MM:SS.ffffff`."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ column to the start of the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast(TIMESTAMP_NTZ)
    )
