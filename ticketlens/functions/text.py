"""Parsing and cleaning of the raw text the ticketing service delivers.

Every helper returns a native Column expression so that it runs inside
whole-stage code generation.  Whitespace classes use Java's Unicode mode
(``(?U)``) so bilingual answers split the way a reader expects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.rules import DEFAULT_RULES, Rules
from ticketlens.functions.reuse import reusable


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@reusable
def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


@reusable
def is_blank(c: Column | str) -> Column:
    """True when null or only whitespace."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


@reusable
def first_word(c: Column | str) -> Column:
    """Lower-cased first whitespace-separated word; '' when there is none."""
    return F.lower(F.regexp_extract(_col(c), r"(?U)^\s*(\S+)", 1))


@reusable
def standard_gender(c: Column | str) -> Column:
    """male/men -> Male; female/woman/women -> Female; otherwise null."""
    w = first_word(c)
    return (F.when(w.isin("male", "men"), F.lit("Male"))
            .when(w.isin("female", "woman", "women"), F.lit("Female")))


@reusable
def yes_no(c: Column | str) -> Column:
    """First word yes -> true, no -> false, anything else null."""
    w = first_word(c)
    return F.when(w == "yes", F.lit(True)).when(w == "no", F.lit(False))


_DAY_MICROS = 86_400_000_000


@reusable
def instant_micros(c: Column | str) -> Column:
    """ISO-8601 text with Z or an offset as microseconds since the epoch; null if unparseable."""
    return F.unix_micros(F.try_to_timestamp(_col(c)))


@reusable
def iso_utc(c: Column | str) -> Column:
    """ISO-8601 text with Z or an offset as a UTC wall-clock TIMESTAMP_NTZ; null if unparseable."""
    return utc_time(instant_micros(c))


@reusable
def utc_time(c: Column | str) -> Column:
    """Microseconds since the epoch as a UTC wall-clock TIMESTAMP_NTZ.

    Independent of the session time zone, whose repeated or missing hours a
    cast through local time would shift: the instant is counted from 1970.
    """
    micros = _col(c)
    seconds = F.pmod(micros, F.lit(_DAY_MICROS)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(20,0)")
    days = F.floor(micros / F.lit(_DAY_MICROS)).cast("int")
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(
        days, F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def age_at(birth: Column | str, as_of: Column) -> Column:
    """Completed years from a year-month-day birth date (1- or 2-digit month and day) to ``as_of``.

    One less before the birthday; a Feb 29 birthday is reached on Mar 1 in
    common years.  Null when the text is not such a date.
    """
    b = _col(birth)
    ok = b.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$")
    d = F.when(ok, F.try_to_date(b, "yyyy-M-d"))
    before = (F.month(as_of) * 100 + F.dayofmonth(as_of)) < (F.month(d) * 100 + F.dayofmonth(d))
    return (F.year(as_of) - F.year(d) - F.when(before, 1).otherwise(0)).cast("int")


@reusable
def clean_free_text(c: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Keep ASCII letters, digits and single spaces; null for junk or length <= 1."""
    kept = F.regexp_replace(_col(c), r"(?U)[^A-Za-z0-9\s]", "")
    collapsed = strip(F.regexp_replace(kept, r"(?U)\s+", " "))
    junk = (F.length(collapsed) <= 1) | F.lower(collapsed).isin(*rules.junk_answers)
    return F.when(~junk, collapsed)


@reusable
def email_address(c: Column | str) -> Column:
    """Lower-cased address without surrounding whitespace; null for text without '@'."""
    address = F.lower(strip(c))
    return F.when(F.contains(address, F.lit("@")), address)


@reusable
def category_slug(c: Column | str) -> Column:
    """Slashes and whitespace become hyphens, runs collapse, edge hyphens go."""
    s = F.regexp_replace(_col(c), r"(?U)[/\s]", "-")
    s = F.regexp_replace(s, "-+", "-")
    return F.regexp_replace(s, "^-+|-+$", "")


@reusable
def first_addon(addons: Column | str) -> Column:
    """First add-on name that is non-blank after trimming, trimmed; null when none."""
    named = F.filter(_col(addons), lambda a: strip(a["name"]) != "")
    return strip(F.get(named, 0)["name"])
