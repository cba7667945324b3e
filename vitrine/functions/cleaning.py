"""Column -> Column cleaning functions used by the silver jobs.

Every function here is a plain Spark expression: it stays inside whole-stage
code generation, never raises on dirty input (``try_*`` forms everywhere, so
the functions behave the same with ANSI mode on or off) and turns a value it
cannot read into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating marker as the comments write it: the word 'Nota', one space and one
# ASCII digit (Java's \d is ASCII-only).  Extraction reads the first marker;
# stripping removes every marker that follows a space.
RATING_EXTRACT_PATTERN = r"Nota (\d)"
RATING_STRIP_PATTERN = r" Nota \d"

# Shapes of time-of-day and date-time texts.
_BARE_TIME = r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$"
_FULL_DATETIME = r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?$"
_STRICT_SLASH_DATE = r"^\d{4}/\d{2}/\d{2}$"
_ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_with_separator(sep: str, *parts: Column | str) -> Column:
    """Join values as text, skipping NULL parts and adding no padding."""
    return F.concat_ws(sep, *[_col(p) for p in parts])


def date_from_parts(year: Column | str, month: Column | str, day: Column | str,
                    strict: bool = False) -> Column:
    """Build a date from year, month and day parts.

    The default joins the non-NULL parts as ``year-month-day`` text and reads it
    as a date, so a missing day gives day 1 and a missing month reads the day
    as the month (the behaviour of the original jobs).  A NULL year, or text
    that is no real date, gives NULL.  ``strict=True`` gives NULL as soon as any
    part is missing.
    """
    y, m, d = _col(year), _col(month), _col(day)
    if strict:
        ts = F.try_make_timestamp_ntz(y.try_cast("int"), m.try_cast("int"), d.try_cast("int"),
                                      F.lit(0), F.lit(0), F.lit(0))
        return ts.cast("date")
    text = F.concat_ws("-", y, m, d)
    return F.when(y.isNotNull(), F.try_to_date(text))


def parse_date_pattern(text: Column | str, pattern: str = "yyyy/MM/dd") -> Column:
    """Parse date text with a fixed pattern; anything else gives NULL.

    With the default pattern only four-digit years and two-digit months and days
    separated by '/' pass, and the date must exist in the calendar.
    """
    t = _col(text)
    parsed = F.try_to_date(t, pattern)
    if pattern == "yyyy/MM/dd":
        return F.when(t.rlike(_STRICT_SLASH_DATE), parsed)
    return parsed


def iso_date(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd`` text, optionally followed by a time that is dropped."""
    t = _col(text)
    return F.when(t.rlike(_ISO_DATE_PREFIX), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def timestamp_on_date(time_text: Column | str, date: Column | str) -> Column:
    """Turn a time-of-day text into a timestamp without time zone.

    A full ``yyyy-MM-dd HH:mm[:ss]`` text is read as it is.  A bare
    ``H:mm[:ss]`` time (hour 0-23, minute and second 0-59) is placed on the
    row's date, and is NULL when that date is NULL.  Anything else gives NULL.
    """
    t = _col(time_text)
    d = _col(date)
    # One regular expression recognises a bare time; its parts then come from a split.
    parts = F.split(t, ":")
    hh = F.try_element_at(parts, F.lit(1)).try_cast("int")
    mm = F.try_element_at(parts, F.lit(2)).try_cast("int")
    ss = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0))
    in_range = (hh <= 23) & (mm <= 59) & (ss <= 59) & d.isNotNull()
    on_date = d.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hh, mm, ss.cast("decimal(18,6)"))
    return (F.when(t.rlike(_BARE_TIME), F.when(in_range, on_date))
             .when(t.rlike(_FULL_DATETIME), t.try_cast("timestamp_ntz")))


def normalize_separators(text: Column | str, separator: str = "_") -> Column:
    """Replace every separator character with one space; nothing is trimmed or collapsed."""
    return F.translate(_col(text), separator, " ")


def extract_rating(comment: Column | str, pattern: str = RATING_EXTRACT_PATTERN) -> Column:
    """The digit of the first rating marker as an int, NULL when there is none."""
    c = _col(comment)
    return F.regexp_extract(c, pattern, 1).try_cast("int")


def strip_rating(comment: Column | str, pattern: str = RATING_STRIP_PATTERN) -> Column:
    """Remove every rating marker that follows a space; other text is untouched."""
    return F.regexp_replace(_col(comment), pattern, "")


def narrow_int(value: Column | str) -> Column:
    """Narrow a 64-bit integer to int; a value outside the int range gives NULL."""
    return _col(value).try_cast("int")


def round_to_scale(value: Column | str, scale: int = 2) -> Column:
    """Round half away from zero to a number of decimals."""
    return F.round(_col(value), scale)


def revenue(price: Column | str = "preco_unitario", quantity: Column | str = "quantidade") -> Column:
    """Revenue of a sale line: unit price times quantity, NULL if either is NULL."""
    return _col(price) * _col(quantity)
