"""Parsing of spreadsheet text: white space, decimals and dates.

Spreadsheet exports carry padded values, decimal commas, ``n/a`` markers and
several date layouts. Every parser here returns NULL for text it cannot read
instead of failing the job (the session runs in ANSI mode, where plain casts
throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end; Spark's trim() only removes ASCII spaces.
_OUTER_WS = r"(?U)^\s+|\s+$"
# Optional sign, digits with an optional point, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# yyyy-MM-dd alone or followed by 'T' or one space and HH:mm:ss.
_CREATED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_YEAR_MONTH = r"^[0-9]{4}-[0-9]{2}\z"
_YEAR_MONTH_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding Unicode white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def is_blank(c) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def is_decimal_text(c) -> Column:
    """True when the text, stripped, is a plain decimal number (NaN and commas are not)."""
    return F.coalesce(strip_ws(c).rlike(_DECIMAL), F.lit(False))


def decimal_or_null(c) -> Column:
    """Read decimal text as a double; anything else, NaN included, gives NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def created_date(c) -> Column:
    """A review's creation date.

    The value, stripped, must be ``yyyy-MM-dd`` alone or followed by ``T`` or a
    space and ``HH:mm:ss``, and name a real calendar date and time.
    """
    t = strip_ws(c)
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    full = F.try_to_timestamp(F.regexp_replace(t, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(t.rlike(_CREATED) & ((F.length(t) == 10) | full.isNotNull()), day)


def stay_date(c) -> Column:
    """A stay date: ``yyyy-MM`` is the first of the month, ``yyyy-MM-dd`` that day."""
    t = strip_ws(c)
    return (F.when(t.rlike(_YEAR_MONTH), F.try_to_date(F.concat(t, F.lit("-01")), "yyyy-MM-dd"))
             .when(t.rlike(_YEAR_MONTH_DAY), F.try_to_date(t, "yyyy-MM-dd")))


def instant(ts) -> Column:
    """A timestamp literal for a run time, exact whatever the session time zone.

    Naive datetimes are taken as UTC.
    """
    import datetime as _dt

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    text = ts.astimezone(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    return F.lit(text).cast("timestamp")
