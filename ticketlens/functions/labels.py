"""Keys and display labels used when reports are shown to organisers.

Row keys are the ids of their parts joined by underscores (a summary row is
``event_ticketType``); add-on rows use the MD5 of that text.  Group names such
as ``Total_athletes`` are shown in title case, report times in the
organiser's zone and event dates as month/day/year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.functions.reuse import reusable

# Zone of the organiser's reports.
REPORT_ZONE = "Asia/Hong_Kong"
# Formats of the report header: update time, long "last updated" time, event dates.
UPDATED_FORMAT = "yyyy-MM-dd HH:mm:ss"
LAST_UPDATED_FORMAT = "dd MMMM yyyy hh:mma"
EVENT_DATE_FORMAT = "MM/dd/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: Column | str) -> Column:
    """Underscore-joined parts; a null part is left out."""
    return F.concat_ws("_", *[_col(p) for p in parts])


def hashed_key(*parts: Column | str) -> Column:
    """MD5 hex digest of the underscore-joined parts."""
    return F.md5(surrogate_key(*parts))


@reusable
def group_title(c: Column | str) -> Column:
    """``snake_case`` to words: each underscore-separated part gets an upper first letter, the rest lower."""
    words = F.split(_col(c), "_")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                              F.lower(F.substring(w, 2, 1 << 30)))), " ")


def report_time(ts: Column | str, fmt: str = UPDATED_FORMAT, zone: str = REPORT_ZONE) -> Column:
    """A UTC wall-clock timestamp (TIMESTAMP_NTZ) shown in ``zone`` with ``fmt``, whatever the session zone."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz"))
    return F.date_format(local, fmt)


def event_date(d: Column | str) -> Column:
    """An event date or timestamp as month/day/year."""
    return F.date_format(_col(d), EVENT_DATE_FORMAT)
