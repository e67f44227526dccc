"""Column expressions used by the loads and merges.

All of them are built from Spark's own functions, so they run inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days between the Julian day number origin and 1970-01-01: date keys are Julian day numbers.
JULIAN_DAY_OF_EPOCH = 2440588


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_text(c: Column | str) -> Column:
    """Integers in decimal, dates as yyyy-MM-dd, text unchanged; NULL stays NULL."""
    return _col(c).cast("string")


def hash_pii(c: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text; NULL stays NULL.  Unsalted, so a pseudonym only."""
    return F.md5(_col(c))


def attribute_hash(*cols: Column | str) -> Column:
    """MD5 of the columns as text, concatenated without separator, each NULL read as ''."""
    return F.md5(F.concat(*[F.coalesce(to_text(c), F.lit("")) for c in cols]))


def concat_text(*cols: Column | str) -> Column:
    """Concatenation that is NULL when any input is NULL (unlike concat_ws)."""
    return F.concat(*[to_text(c) for c in cols])


def time_text(hour: Column | str, minute: Column | str, second: Column | str) -> Column:
    """Unpadded time of day such as 9:5:7; NULL when any part is NULL."""
    return F.concat(to_text(hour), F.lit(":"), to_text(minute), F.lit(":"), to_text(second))


def assemble_timestamp(date: Column | str, time: Column | str) -> Column:
    """A date plus H:M:S text as a timestamp without time zone; NULL when either is NULL."""
    return F.concat(to_text(date), F.lit(" "), _col(time)).cast("timestamp_ntz")


def date_to_timestamp(date: Column | str) -> Column:
    """Midnight of a date as a timestamp without time zone."""
    return _col(date).cast("timestamp_ntz")


def date_parts(ts: Column | str, prefix: str = "sale_") -> dict[str, Column]:
    """Year, month, day, hour and minute of a timestamp as INT columns."""
    t = _col(ts)
    return {
        f"{prefix}year": F.year(t).cast("int"),
        f"{prefix}month": F.month(t).cast("int"),
        f"{prefix}day": F.dayofmonth(t).cast("int"),
        f"{prefix}hour": F.hour(t).cast("int"),
        f"{prefix}minute": F.minute(t).cast("int"),
    }


def yyyymmdd(date: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    return F.date_format(_col(date), "yyyyMMdd").cast("bigint")


def clock_text(ts: Column | str) -> Column:
    """Zero-padded HH:mm:ss of a timestamp."""
    return F.date_format(_col(ts), "HH:mm:ss")


def minute_tick(ts: Column | str) -> Column:
    """The UTC minute a timestamp without time zone falls in."""
    return F.date_trunc("minute", _col(ts)).cast("timestamp_ntz")


def shift_time(ts: Column | str, unit: str, amount: int) -> Column:
    """Add a signed number of units (hour, minute, day, ...) to a timestamp."""
    return F.timestamp_add(unit, F.lit(amount), _col(ts))


def seeded_hash_bucket(seed: int, *parts: Column | str) -> Column:
    """The first 8 hex digits of md5('<seed>:<part>:<part>...') read as an unsigned integer.

    NULL parts are read as empty text.  The value depends only on the seed and the parts, never on
    partitioning or row order, so it gives repeatable samples and draws.
    """
    pieces: list[Column] = [F.lit(str(seed))]
    for p in parts:
        pieces += [F.lit(":"), F.coalesce(to_text(p), F.lit(""))]
    return F.conv(F.substring(F.md5(F.concat(*pieces)), 1, 8), 16, 10).cast("bigint")


def uniform_int(lo: int, hi: int, seed: int, tag: str, *keys: Column | str) -> Column:
    """A whole number drawn uniformly from [lo, hi], both ends included.

    The draw is a hash of the seed, a per-column tag and the row's keys, so columns drawn with
    different tags are independent and a re-evaluation draws the same values.
    """
    span = hi - lo + 1
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[_col(k) for k in keys])
    return (F.lit(lo) + F.pmod(h, F.lit(span))).cast("bigint")


def ts_literal(value) -> Column:
    """A timestamp without time zone from a Python datetime or date, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()).cast("timestamp_ntz")


def null_default(c: Column | str, value) -> Column:
    """COALESCE with a default; a text default first turns the column into text, since a NULL
    number coalesced with '' would otherwise fail to cast."""
    col = to_text(c) if isinstance(value, str) else _col(c)
    return F.coalesce(col, F.lit(value))


def cast_value(c: Column | str, type_name: str) -> Column:
    """CAST to a type such as BIGINT, DECIMAL(7,2) or BOOLEAN; with ANSI mode an overflow fails."""
    return _col(c).cast(type_name)


def batch_clock(as_of=None) -> Column:
    """One timestamp for a whole batch: `as_of` when given, else the current time read once.

    Reading the clock once, in the driver, gives every row and every table of a batch the same
    time, unlike a per-row current_timestamp that a retried task could evaluate again later.
    """
    import datetime as _dt

    return ts_literal(as_of or _dt.datetime.now(_dt.UTC).replace(microsecond=0, tzinfo=None))
