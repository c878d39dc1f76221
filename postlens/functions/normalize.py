"""Parsing scraped values: post times and display counts; UTC calendar helpers.

Everything is computed from the text or from epoch microseconds, so results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import _col
from postlens.functions.text import strip_ws as _strip

# Scraped ISO time: four-digit year; month, day, hour, minute and second of one
# or two digits; a fraction of one to six digits; upper-case 'T' and 'Z'.
ISO_TIME = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})Z\z"

# Wire time written by the encoder: 'yyyy-MM-dd HH:mm:ss', read as UTC.
WIRE_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"

_MICROS_PER_DAY = 86_400_000_000


def _utc_instant(c: Column, pattern: str, with_fraction: bool) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(c, pattern, i)

    seconds = F.concat(part(6), F.lit("."), part(7)) if with_fraction else part(6)
    return F.when(
        c.rlike(pattern) & (part(6).cast("int") < 60),
        F.try_make_timestamp(
            part(1).cast("int"),
            part(2).cast("int"),
            part(3).cast("int"),
            part(4).cast("int"),
            part(5).cast("int"),
            seconds.cast("decimal(8,6)"),
            F.lit("UTC"),
        ),
    )


def post_time(c: Column | str) -> Column:
    """Parse a scraped ISO time with a mandatory fraction and 'Z' to a UTC instant.

    Any other form, an impossible date, '' and NULL give NULL.  The fraction is
    kept to the microsecond, never rounded.
    """
    return _utc_instant(_col(c), ISO_TIME, with_fraction=True)


def wire_time(c: Column | str) -> Column:
    """Read wire-format 'yyyy-MM-dd HH:mm:ss' text as a UTC instant, else NULL."""
    return _utc_instant(_col(c), WIRE_TIME, with_fraction=False)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_text(ts: Column | str) -> Column:
    """Render an instant as UTC 'yyyy-MM-dd HH:mm:ss', dropping the fraction."""
    ts = _col(ts)
    micros = F.unix_micros(ts)
    secs_of_day = (F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(1_000_000)).cast("long")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        F.lit(" "),
        two(F.floor(secs_of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(secs_of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(secs_of_day, F.lit(60))),
    )


_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"
_INTEGER = r"^[+-]?\d+$"


def read_count(c: Column | str) -> Column:
    """Turn a display count ('1.2K', '1,234', ' 12 ', '4.1M') into a BIGINT; NULL when it can't be read.

    Commas are removed and the text lower-cased.  If it holds 'k' anywhere
    (else 'm', else 'b') every such letter is removed, the rest read as a
    decimal number, multiplied by 1e3, 1e6 or 1e9 in double precision and
    truncated toward zero, so '4.1M' gives 4099999.  Otherwise it must be a
    signed base-10 integer.  Surrounding white space is allowed.
    """
    s = F.lower(F.regexp_replace(_col(c), ",", ""))

    def scaled(letter: str, factor: float) -> Column:
        rest = _strip(F.regexp_replace(s, letter, ""))
        value = F.when(rest.rlike(_DECIMAL), rest.try_cast("double") * F.lit(factor))
        return value.try_cast("long")

    plain = _strip(s)
    return (
        F.when(s.contains("k"), scaled("k", 1e3))
        .when(s.contains("m"), scaled("m", 1e6))
        .when(s.contains("b"), scaled("b", 1e9))
        .otherwise(F.when(plain.rlike(_INTEGER), plain.try_cast("long")))
    )


def display_count(c: Column | str) -> Column:
    """As :func:`read_count`, with 0 for text that can't be read, '' and NULL."""
    return F.coalesce(read_count(c), F.lit(0).cast("long"))


def as_long(total: Column) -> Column:
    """A whole decimal number as a long; beyond the range of a long, the nearest one."""
    low, high = (F.lit(x).cast("decimal(38,0)") for x in (-(1 << 63), (1 << 63) - 1))
    return F.when(total.isNotNull(), F.greatest(low, F.least(high, total.cast("decimal(38,0)")))).cast("long")


def display_count_or_null(c: Column | str) -> Column:
    """As :func:`display_count`, but NULL input stays NULL."""
    return F.when(_col(c).isNotNull(), display_count(c))
