"""UTC calendar arithmetic that does not depend on the session time zone.

Dates, hour and minute buckets are computed from microseconds since the epoch,
and texts are rendered and parsed as UTC, so results are the same whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Text form of a confirmation time in receipts and logs.
RECEIPT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_truncate(ts, unit_micros: int) -> Column:
    """Instant truncated to a whole multiple of ``unit_micros`` since the epoch."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def seconds_between(start, end) -> Column:
    """Seconds from start to end as a double with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts) -> Column:
    """An instant as UTC wall-clock text ``yyyy-MM-dd HH:mm:ss.SSS`` (fractions truncated).

    Built from microseconds since the epoch with integer arithmetic, so no
    time zone (and no daylight-saving gap of the session zone) is involved.
    """
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    of_day = micros - day * F.lit(MICROS_PER_DAY)
    return F.format_string(
        "%s %02d:%02d:%02d.%03d",
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.floor(of_day / F.lit(MICROS_PER_HOUR)).cast("int"),
        F.floor(F.pmod(of_day, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int"),
        F.floor(F.pmod(of_day, F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)).cast("int"),
        F.floor(F.pmod(of_day, F.lit(MICROS_PER_SECOND)) / F.lit(1000)).cast("int"),
    )


def parse_utc_text(text, fmt: str = RECEIPT_TIME_FORMAT) -> Column:
    """Wall-clock text read as UTC; null when it does not parse.

    The text is given an explicit ``+0000`` offset before parsing, so the
    session time zone plays no part.
    """
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(fmt + " Z"))


def ntz_as_utc(ts_ntz) -> Column:
    """A ``timestamp_ntz`` read as UTC wall-clock time, as an instant."""
    c = _col(ts_ntz)
    seconds = F.date_format(c, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC")
    )
