"""Text expressions: whitespace tokenising and strict date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space (space, tab, line breaks, form feed, vertical tab).
WHITESPACE = r"[\s\u000B]+"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, r"^[\s\u000B]+|[\s\u000B]+$", "")


def told_apart(c: Column) -> Column:
    """The text with a mark before it, so that null can be a value of its own, ``null``, unlike any text."""
    return F.coalesce(F.concat(F.lit("="), c), F.lit("null"))


def distinct_tokens(line: Column) -> Column:
    """Distinct non-empty tokens of ``line`` split on runs of white space, in order
    of first appearance. Case is kept."""
    parts = F.split(strip_whitespace(line), WHITESPACE)
    return F.array_distinct(F.filter(parts, lambda t: t != F.lit("")))


def parse_iso_utc_stamp(c: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` as a wall-clock ``timestamp_ntz``; null when the
    text has another shape or names an impossible date or time."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):([0-5]\d):([0-5]\d)Z$"
    parts = [F.regexp_extract(c, pattern, i).cast("int") for i in range(1, 7)]
    stamp = F.try_make_timestamp_ntz(*parts[:5], parts[5].cast("decimal(16,6)"))
    return F.when(c.rlike(pattern), stamp)


# English month abbreviations, as written in catalogue dates.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def parse_day_month_year(c: Column) -> Column:
    """Parse ``dd-Mon-yyyy`` (English month abbreviation, case as written) to a date;
    null when null, empty or unparsable."""
    pattern = r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$"
    day = F.regexp_extract(c, pattern, 1).cast("int")
    month_name = F.regexp_extract(c, pattern, 2)
    year = F.regexp_extract(c, pattern, 3).cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name).cast("int")
    date = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"))
    return F.when(c.rlike(pattern) & (month > 0), date.cast("date"))
