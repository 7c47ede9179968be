"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and behave the same with ANSI mode on (``try_*`` variants turn
bad input into nulls instead of errors).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(key: Column | str, seed: int | str = DEFAULT_SEED) -> Column:
    """md5 hex of ``SEED:key``: a portable, repeatable random order.

    The same text hashes identically in any engine, so splits and samples built
    on it do not depend on partitioning or on the number of executors.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))


def parse_number(col: Column | str, thousands: str | None = ",", decimal: str = ".") -> Column:
    """Text number to double: ``"69,487.00"`` -> 69487.0, ``"8,5"`` (decimal comma) -> 8.5.

    Text that does not parse gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    if thousands:
        text = F.regexp_replace(text, "[" + thousands + "]", "")
    if decimal != ".":
        text = F.regexp_replace(text, "[" + decimal + "]", ".")
    return text.try_cast("double")


def build_address(parts: list[str], suffix: str = "") -> Column:
    """Join parts with single spaces and append ``suffix``; any null part gives null."""
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(F.col(p))
    if suffix:
        pieces.append(F.lit(suffix))
    return F.concat(*pieces)


def merge_overflow_columns(base: str, overflow: list[str]) -> Column:
    """``base`` followed, for each non-null overflow part, by a space and the part.

    An empty part still adds its space; parts are not trimmed.
    """
    out = F.col(base)
    for c in overflow:
        out = F.when(F.col(c).isNull(), out).otherwise(F.concat(out, F.lit(" "), F.col(c)))
    return out


def date_parts_from_text(col: str) -> dict[str, Column]:
    """Day, month and year read from characters 1-2, 4-5 and 7-10 of ``dd-MM-yyyy``."""
    c = F.col(col)
    return {
        "day": F.substring(c, 1, 2).try_cast("int"),
        "month": F.substring(c, 4, 2).try_cast("int"),
        "year": F.substring(c, 7, 4).try_cast("int"),
    }


def parse_timestamp(col: str, pattern: str) -> Column:
    """Text to a zone-free timestamp with an explicit pattern; bad text gives null."""
    return F.try_to_timestamp(F.col(col), F.lit(pattern)).cast("timestamp_ntz")


def parse_date(col: str, pattern: str) -> Column:
    """Text to a date with an explicit pattern; bad text gives null."""
    return F.to_date(F.try_to_timestamp(F.col(col), F.lit(pattern)))


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.weekday(c)


# English day names, Monday first (weekday 0 to 6).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_name(weekday: Column | str) -> Column:
    c = F.col(weekday) if isinstance(weekday, str) else weekday
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), c + 1)


def slot_label(weekday: Column | str, hour: Column | str) -> Column:
    """Two letters of the day name and the two-digit hour: ``Mo00``, ``Th22``."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.concat(F.substring(day_name(weekday), 1, 2), F.lpad(h.cast("string"), 2, "0"))


def strip_query(col: Column | str) -> Column:
    """URL up to, not including, the first ``?``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "?", 1)


def split_lat_lon(col: Column | str) -> tuple[Column, Column]:
    """``"lat,lon"`` text to two doubles (null when a part does not parse)."""
    c = F.col(col) if isinstance(col, str) else col
    lat = F.trim(F.split_part(c, F.lit(","), F.lit(1))).try_cast("double")
    lon = F.trim(F.split_part(c, F.lit(","), F.lit(2))).try_cast("double")
    return lat, lon


def format_thousands(col: Column | str, sep: str = " ") -> Column:
    """Whole number with thousands separated by ``sep`` (half-even rounding)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.format_number(c, 0), ",", sep)


def clip(col: Column | str, lo: float, hi: float) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))
