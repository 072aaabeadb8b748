"""Column expressions that read scraped text cells.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python worker. Each returns NULL for a cell it
cannot read, never raises, so one bad cell cannot fail a job over many sites.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s and \S Unicode-aware, so a non-breaking or thin space
# separates tokens like an ordinary space does.
_FIRST_TOKEN = r"(?U)^\s*(\S+)"
_CLOCK12 = r"(?U)^\s*(0?[1-9]|1[0-2]):([0-5]\d)\s*([AaPp][Mm])\s*$"
_CLOCK24 = r"(?U)^\s*([01]?\d|2[0-3]):([0-5]\d)\s*$"
_HMS = r"(?U)^\s*(\d{1,2}):(\d{2}):(\d{2})\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(c) -> Column:
    """First whitespace-separated token of a cell, NULL for NULL or blank."""
    tok = F.regexp_extract(_col(c), _FIRST_TOKEN, 1)
    return F.when(tok != "", tok)


def first_number(c) -> Column:
    """First token of a cell read as a decimal (``68 °F`` gives 68.0), else NULL."""
    return F.regexp_extract(_col(c), _FIRST_TOKEN, 1).try_cast("double")


def first_numbers(*cells: str) -> Column:
    """``first_number`` of each cell, as an array: one expression for all keeps the compiled code of wide rows small and fast."""
    return F.transform(F.array(*cells), first_number)


def clock12_minutes(c) -> Column:
    """Minutes since midnight of a 12-hour clock text ``h:mm AM`` in either case."""
    s = _col(c)
    h = F.regexp_extract(s, _CLOCK12, 1).try_cast("int")
    m = F.regexp_extract(s, _CLOCK12, 2).try_cast("int")
    pm = F.upper(F.regexp_extract(s, _CLOCK12, 3)) == "PM"
    return (h % 12) * 60 + m + F.when(pm, 720).otherwise(0)


def clock24_minutes(c) -> Column:
    """Minutes since midnight of an ``H:MM`` or ``HH:MM`` 24-hour clock text."""
    s = _col(c)
    h = F.regexp_extract(s, _CLOCK24, 1).try_cast("int")
    m = F.regexp_extract(s, _CLOCK24, 2).try_cast("int")
    return h * 60 + m


def duration_hours(c, scale: int = 4) -> Column:
    """``H:MM:SS`` as decimal hours rounded half away from zero."""
    s = _col(c)
    h = F.regexp_extract(s, _HMS, 1).try_cast("int")
    m = F.regexp_extract(s, _HMS, 2).try_cast("int")
    sec = F.regexp_extract(s, _HMS, 3).try_cast("int")
    return F.round(h + m / F.lit(60.0) + sec / F.lit(3600.0), scale)


def at_minutes(day, minutes) -> Column:
    """Timestamp without zone: ``day`` at ``minutes`` after midnight (NULL if either is NULL)."""
    return F.timestamp_add("MINUTE", _col(minutes), _col(day).cast("timestamp_ntz"))


def once(value: Column) -> Column:
    """``value``, read once per row: a selected expression is otherwise worked out again by every filter and join that uses it."""
    return F.explode(F.array(value))


def minute_of_day(ts) -> Column:
    t = _col(ts)
    return F.hour(t) * 60 + F.minute(t)


def fahrenheit_to_celsius(c) -> Column:
    return F.round((_col(c) - 32) * 5 / 9, 2)


def inches_to_mm(c) -> Column:
    return _col(c) * 25.4


def inhg_to_hpa(c) -> Column:
    return F.round(_col(c) * 33.863889532610884, 2)


def trim_space(c: Column) -> Column:
    """Text without leading and trailing white space of any kind, line breaks and non-breaking spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
