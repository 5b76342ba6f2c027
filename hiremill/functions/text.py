"""Text rules shared by the CSV reader, the validators and the audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiremill.contracts import INT32_MAX, INT32_MIN, MAX_TEXT

# Field values the historic CSV loader reads as missing (case as written, no trimming).
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]

# An integer field: optional blanks around an optional sign, digits, and an
# optional all-zero fraction ('12', ' 12', '12.0'). Group 1 is the integral part.
# ``\z`` is the end of the text; ``$`` would also match before a last line end.
INTEGRAL_PATTERN = r"^[ \t]*([+-]?[0-9]+)(?:\.0*)?[ \t]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(field: Column | str) -> Column:
    """NULL for an empty field or a null token, else the text unchanged."""
    field = _col(field)
    return F.when(~field.isin(NULL_TOKENS), field)


def parse_int_field(field: Column | str) -> Column:
    """A CSV integer field as a 32-bit int; NULL when missing, fractional or out of range."""
    field = _col(field)
    # Empty, and so NULL, when the field has another form.
    return F.regexp_extract(field, INTEGRAL_PATTERN, 1).try_cast("int")


def int_field_ok(field: Column | str, parsed: Column | str) -> Column:
    """False when a present field failed to parse as a 32-bit integer."""
    return _col(field).isNull() | _col(parsed).isNotNull()


def in_int32(value: Column | str) -> Column:
    value = _col(value)
    return value.between(F.lit(INT32_MIN), F.lit(INT32_MAX))


def over_length(text: Column | str, limit: int = MAX_TEXT) -> Column:
    """True when text is longer than ``limit`` code points, trailing blanks ignored."""
    return F.char_length(F.rtrim(_col(text))) > F.lit(limit)


def name_normal_form(name: Column | str) -> Column:
    """Blanks trimmed at both ends, inner runs of blanks made one, letters lower-cased."""
    return F.lower(F.regexp_replace(F.trim(_col(name)), " +", " "))


def missing_message(column_name: str) -> str:
    return f"Missing value in column: {column_name}"


def missing_fields_message(columns: list[str]) -> Column:
    """'Missing value in column: c' for each NULL column, in order, joined by '; '; NULL when none.

    An empty or blank text is a value, not a missing one.
    """
    parts = F.array(*[F.when(F.col(c).isNull(), F.lit(missing_message(c))) for c in columns])
    msg = F.array_join(parts, "; ")
    return F.when(msg != "", msg)
