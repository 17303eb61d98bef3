"""Reading match dates typed in many formats.

Match records carry the match day as free text: ``2017-04-05``,
``05/04/2017`` (day first), `` 5-4-2017 `` (padded), ``04/25/2017``
(month first, only readable that way because 25 is not a month),
``5 Apr 2017`` or ``5 April 2017``, and junk such as ``TBD``.

The rule: strip outer white space, then try day-first readings
(y-m-d, d/m/y, d-m-y, 'd Mon y', 'd Month y', all with four-digit years);
if none gives a real calendar day, read a slashed date as m/d/y.
Anything else, and impossible days such as 31 February, is unreadable
and gives null.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their numbers, the vocabulary of 'd Mon y' and 'd Month y'.
MONTH_NAMES = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11,
    "december": 12,
}

SEASON_PREFIX = "IPL-"
UNKNOWN_SEASON = "UnknownDate"

_YMD = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"
_SLASH = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_DASH = r"^(\d{1,2})-(\d{1,2})-(\d{4})$"
_NAMED = r"^(\d{1,2}) ([A-Za-z]+) (\d{4})$"


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included.

    ``trim`` only removes the space character; tabs and no-break spaces would survive.
    """
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A DATE from text parts, or null when they name no calendar day."""
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _group(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx)


def parse_match_date(date_text: Column | str) -> Column:
    """DATE read from free-form match-day text, null when unreadable."""
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    s = strip_outer_space(c.cast("string"))
    month_map = F.create_map(*[x for k, v in MONTH_NAMES.items() for x in (F.lit(k), F.lit(v))])
    ymd = _ymd(_group(s, _YMD, 1), _group(s, _YMD, 2), _group(s, _YMD, 3))
    dmy_slash = _ymd(_group(s, _SLASH, 3), _group(s, _SLASH, 2), _group(s, _SLASH, 1))
    mdy_slash = _ymd(_group(s, _SLASH, 3), _group(s, _SLASH, 1), _group(s, _SLASH, 2))
    dmy_dash = _ymd(_group(s, _DASH, 3), _group(s, _DASH, 2), _group(s, _DASH, 1))
    month_no = F.try_element_at(month_map, F.lower(_group(s, _NAMED, 2)))
    named = _ymd(_group(s, _NAMED, 3), month_no.cast("string"), _group(s, _NAMED, 1))
    return (
        F.when(s.rlike(_YMD), ymd)
        .when(s.rlike(_SLASH), F.coalesce(dmy_slash, mdy_slash))
        .when(s.rlike(_DASH), dmy_dash)
        .when(s.rlike(_NAMED), named)
    )


def season_label(match_date: Column | str, prefix: str = SEASON_PREFIX) -> Column:
    """'IPL-<year>' of a parsed match date, or 'IPL-UnknownDate' when it is null."""
    c = F.col(match_date) if isinstance(match_date, str) else match_date
    return F.concat(F.lit(prefix), F.coalesce(F.year(c).cast("string"), F.lit(UNKNOWN_SEASON)))
