"""JSON kinds of parsed insert records.

Payloads are parsed once into Spark's ``VARIANT`` type, which keeps each
value's JSON type. ``from_json`` would coerce (the number 5 read as a string
becomes "5"), which hides exactly the type errors the validator must report.

Kinds follow JSON: object, array, string, int, float, boolean and null. A
number is ``int`` only when written without fraction or exponent. The variant
parser keeps integers that fit 64 bits as BIGINT, turns larger integer literals
into DECIMAL(p, 0), and turns ``12.0`` into DECIMAL(2, 0); so a scale-0 decimal
that still fits 64 bits was written with a fraction and is a float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A JSON string, or a number whose whole part is too long for the variant parser to keep its kind.
STRING_OR_LONG_NUMBER = (r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![0-9.eE+]|[eE]-)'
                         r"(?:([1-9][0-9]{24})[0-9]++(?![.eE])|([1-9][0-9]{10})[0-9]{7,}([0-9]\.[0-9]))")


def with_short_numbers(text: Column) -> Column:
    """JSON ``text`` in which every number keeps its kind when parsed into a variant.

    The parser reads integers of over 38 digits as doubles, and drops the fraction of
    ``12345678901234567890.0``. Neither value fits a column, so only the kind and that counts:
    such an integer keeps its first 25 digits, such a float its first 11 and the fraction.
    """
    return (F.when(text.rlike("[0-9]{19}"), F.regexp_replace(text, STRING_OR_LONG_NUMBER, "$1$2$3$4"))
            .otherwise(text))


def value_type(v: Column) -> Column:
    """Spark's type name of a variant value: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(v)


def json_kind(v: Column, type_name: Column | None = None) -> Column:
    """JSON kind of a variant value, or NULL when the value is absent.

    The value's ``value_type`` is looked at several times; given as the column ``type_name``, it is computed once.
    """
    t = value_type(v) if type_name is None else type_name
    as_long = F.try_variant_get(v, "$", "bigint")
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t == "VOID", F.lit("null"))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("int"))
            .when(t.rlike(r"^DECIMAL\(\d+,0\)$") & as_long.isNull(), F.lit("int"))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("float"))
            .when(t == "STRING", F.lit("string"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("ARRAY"), F.lit("array"))
            .when(t.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lower(t)))


def as_object(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``; NULL for any other kind."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def int_value(v: Column) -> Column:
    """The value of an ``int`` kind that fits 64 bits, else NULL."""
    return F.when(json_kind(v) == "int", F.try_variant_get(v, "$", "bigint"))


def string_value(v: Column) -> Column:
    """The text of a JSON string (escapes decoded), else NULL."""
    return F.when(value_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
