"""Hire-time functions: parsing, formatting, year windows and date parts.

Hire times are wall-clock values (``timestamp_ntz``). A zone or offset written
in the source text is dropped, never applied, so ``2021-12-31T23:30:00-05:00``
stays in 2021. Everything here is a Column expression and runs inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO forms of a hire time: a date alone, or a date, then 'T' or one
# blank, then HH:MM:SS with up to six fractional digits and an optional 'Z' or
# signed HH:MM offset (which is dropped).
HIRE_TIME_PATTERN = (r"^(\d{4}-\d{2}-\d{2})"
                     r"(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(?:Z|[+-]\d{2}:\d{2})?)?\z")

# Hire time text in the backup record layout: 'YYYY-MM-DD HH:MM:SS', optionally
# with exactly six fractional digits; 'NaT' stands for a missing time.
BACKUP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{6})?\z"
BACKUP_NO_TIME = "NaT"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hire_datetime(text: Column | str) -> Column:
    """ISO text to a wall-clock timestamp; NULL when the text is not an accepted form.

    The calendar is checked by the cast, so ``2021-02-30`` gives NULL; a bare
    year, which a plain cast would accept, fails the pattern first.
    """
    text = _col(text)
    date = F.regexp_extract(text, HIRE_TIME_PATTERN, 1)
    time = F.regexp_extract(text, HIRE_TIME_PATTERN, 2)
    # Both parts are empty when the text has another form, and the time alone for a date at midnight.
    return F.concat(date, F.lit(" "), time).try_cast("timestamp_ntz")


def parse_backup_datetime(text: Column | str) -> Column:
    """Backup-layout text to a wall-clock timestamp ('NaT' and bad text give NULL)."""
    text = _col(text)
    return F.when(text.rlike(BACKUP_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def backup_datetime_ok(text: Column | str) -> Column:
    """True when backup-layout text is 'NaT' or a valid 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    text = _col(text)
    return F.coalesce((text == F.lit(BACKUP_NO_TIME)) | parse_backup_datetime(text).isNotNull(),
                      F.lit(False))


def format_hire_datetime(ts: Column | str) -> Column:
    """Render a wall-clock time as the backup layout stores it.

    'YYYY-MM-DD HH:MM:SS', plus a dot and exactly six digits when the fraction
    of a second is not zero. No zone is applied or shown.
    """
    # Built from the plain string form of the wall-clock value: ``date_format``
    # would pass through the session time zone and move times that fall in a
    # daylight-saving gap of that zone.
    text = _col(ts).cast("timestamp_ntz").cast("string")
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(text.isNotNull(),
                  F.concat(F.substring_index(text, ".", 1),
                           F.when(F.instr(text, ".") > 0, F.concat(F.lit("."), fraction)).otherwise(F.lit(""))))


def ntz_literal(text: str) -> Column:
    """A constant wall-clock timestamp (folded to a literal by the optimizer)."""
    return F.lit(text).cast("timestamp_ntz")


def year_window(ts: Column | str, year: int) -> Column:
    """True when ``ts`` lies in calendar ``year`` (wall clock); NULL times drop out.

    Written as a half-open range rather than ``year(ts) = y`` so that both bounds
    reach the Parquet reader as pushed filters and row groups outside the year
    are skipped.
    """
    ts = _col(ts)
    return (ts >= ntz_literal(f"{year:04d}-01-01 00:00:00")) & (ts < ntz_literal(f"{year + 1:04d}-01-01 00:00:00"))


def hire_year(ts: Column | str) -> Column:
    return F.year(_col(ts))


def hire_quarter(ts: Column | str) -> Column:
    return F.quarter(_col(ts))
