"""Date and timestamp helpers that use UTC or an explicit time zone, independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    datediff,
    expr,
    floor,
    lit,
    lpad,
    regexp_replace,
    unix_micros,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d(:\d\d){0,2}\z"
)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def to_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (as_utc(moment) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def add_months(moment: datetime, months: int) -> datetime:
    """Add calendar months in UTC, clamping the day to the end of the target month."""
    moment = as_utc(moment)
    year, month = divmod(moment.year * 12 + moment.month + months, 12)
    last_day = moment.replace(year=year, month=month + 1, day=1) - timedelta(days=1)
    return last_day.replace(day=min(moment.day, last_day.day))


def subtract_years(moment: datetime, years: int) -> datetime:
    """Subtract calendar years in UTC."""
    return add_months(moment, -12 * years)


def instant(moment: datetime) -> Column:
    """Build a timestamp literal that is exact for any year and supports predicate pushdown."""
    return expr(f"timestamp_micros({to_micros(moment)})")


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({column}) / {SECONDS_PER_DAY})))"
    )


def utc_year(column: str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(column))


def utc_month(column: str) -> Column:
    """Return the UTC month of a timestamp as a yyyyMM integer, such as 202509."""
    return utc_year(column) * 100 + F.month(utc_date(column))


def _to_utc_ntz_sql(column: str) -> str:
    return f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def local_year(column: str, time_zone: str) -> Column:
    """Return the year of a timestamp in the given time zone."""
    return F.year(
        convert_timezone(lit("UTC"), lit(time_zone), expr(_to_utc_ntz_sql(column)))
    )


def in_year_sql(column: str, as_of: datetime, years_back: int = 0) -> str:
    """Build a range predicate for a calendar year in the time zone of ``as_of``, avoiding per-row date arithmetic."""
    year = as_of.year - years_back
    start, end = (
        to_micros(datetime(y, 1, 1, tzinfo=as_of.tzinfo)) for y in (year, year + 1)
    )
    return (
        f"{column} >= timestamp_micros({start}) AND {column} < timestamp_micros({end})"
    )


def days_before(column: str, moment: datetime) -> Column:
    """Return the number of calendar days from a timestamp's UTC date to the UTC date of ``moment``."""
    return datediff(lit(as_utc(moment).date()), utc_date(column))


def micros_between(start: str, end: str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def format_timestamp(column: str, time_zone: str = "UTC") -> Column:
    """Format a timestamp for export, such as ``2025-01-31 04:20:30.12-06``. Fraction and offset omit trailing zeros."""
    utc_ntz = _to_utc_ntz_sql(column)
    if time_zone == "UTC":
        return expr(f"string({utc_ntz}) || '+00'")
    local_ntz = convert_timezone(lit("UTC"), lit(time_zone), expr(utc_ntz))
    offset = (local_ntz - expr(utc_ntz)).cast("long")
    offset_parts = (
        lpad((floor(F.abs(offset) / unit) % 60).cast("string"), 2, "0")
        for unit in (3600, 60, 1)
    )
    offset_text = regexp_replace(concat_ws(":", *offset_parts), "(:00)+$", "")
    return concat(
        local_ntz.cast("string"), when(offset < 0, "-").otherwise("+"), offset_text
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in the export format with any UTC offset. Other input yields null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
