"""Record validation for insert batches.

Each record is checked alone against its table's contract:

* a column is *missing* when its key is absent or JSON null (an empty string
  is present);
* a present column has the *wrong type* when its JSON kind differs from the
  contract's (int needs a number without fraction or exponent; strings need a
  JSON string). Nothing is coerced: ``"1"`` and ``1.0`` are not integers.

Messages list missing columns first, then type errors, each in column order,
joined by ``"; "``. A record that is not an object misses every column.

Valid records may still be refused by the stored table's column rules, the
first that applies: an unknown key, an integer outside 32 bits, text over 100
characters (trailing blanks ignored), or a hire time that is not an accepted
ISO form.

The kind of every column is computed once per record; every rule is then a plain
Column expression and no Python runs per record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.contracts import DATA_TABLES, HIRED_EMPLOYEES
from hiremill.contracts import Column as TableColumn
from hiremill.functions.datetime import parse_hire_datetime
from hiremill.functions.json import as_object, json_kind, value_type
from hiremill.functions.text import in_int32, missing_message, over_length

# Departments and jobs have the first two columns of a hire, the second under their own name.
COLUMNS = HIRED_EMPLOYEES.columns


def _column_name(column: TableColumn) -> Column:
    """What the record's table calls ``column``; NULL if it has no such column."""
    at = COLUMNS.index(column)
    names = {t.name: t.names[at] for t in DATA_TABLES.values() if at < len(t.columns)}
    if list(names.values()) == [column.name] * len(DATA_TABLES):
        return F.lit(column.name)
    return reduce(lambda found, table: found.when(F.col("table_name") == table, F.lit(names[table])), names, F)


def _message() -> Column:
    """What a record lacks or has of the wrong type; empty if nothing."""
    name, kind = (lambda c: F.col(f"{c.name}__name")), (lambda c: F.col(f"{c.name}__kind"))
    missing = [F.when(F.coalesce(kind(c), F.lit("null")) == "null", name(c)) for c in COLUMNS if c.required]
    wrong = [F.when(~kind(c).isin("null", c.json_kind), F.concat(name(c), F.lit(f": Expected {c.json_kind}, got "), kind(c)))
             for c in COLUMNS]
    # The words are put before all of an array's parts in one place: spelt out for each, the code outgrows what the JVM compiles.
    said = lambda words, parts: F.transform(F.array(*parts), lambda part: F.concat(F.lit(words), part))
    return F.array_join(F.concat(said(missing_message(""), missing), said("Invalid type for column ", wrong)), "; ")


def _constraint() -> Column:
    """The first column rule that a valid record breaks."""
    any_of = lambda rules: reduce(Column.__or__, rules)
    has = lambda c: F.col(f"{c.name}__name").isNotNull()
    present = reduce(Column.__add__, (F.col(f"{c.name}__value").isNotNull().cast("int") for c in COLUMNS))
    overflow = any_of(has(c) & ~F.coalesce(in_int32(f"{c.name}__long"), F.lit(False)) for c in COLUMNS if c.json_kind == "int")
    too_long = any_of(over_length(f"{c.name}__text") for c in COLUMNS if c.json_kind == "string")
    return (F.when(F.size("__obj") > present, F.lit("extra_key"))
            .when(overflow, F.lit("int_overflow"))
            .when(too_long, F.lit("too_long"))
            .when(F.col("datetime__name").isNotNull() & F.col("datetime__parsed").isNull(), F.lit("bad_datetime")))


def validate_records(records: DataFrame, fields: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate exploded records (batch_id, table_name, row_index, record).

    Output per record: batch_id, table_name, row_index, valid, error_message,
    constraint (first column rule a valid record breaks, else NULL), and the
    typed values id (bigint), name (the table's text column), datetime,
    department_id, job_id. With ``fields`` (a map from key to variant), those are judged
    instead of the record's own. Columns named in ``keep`` are passed on.
    """
    df = records.select("batch_id", "table_name", F.col("row_index").cast("int").alias("row_index"), *keep,
                        (as_object(F.col("record")) if fields is None else fields).alias("__obj"))
    # Each step gives columns of its own, as later ones look at them several times.
    df = df.withColumns({f"{c.name}__name": _column_name(c) for c in COLUMNS})
    df = df.withColumns({f"{c.name}__value": F.try_element_at("__obj", f"{c.name}__name") for c in COLUMNS})
    df = df.withColumns({f"{c.name}__type": value_type(F.col(f"{c.name}__value")) for c in COLUMNS})
    df = df.withColumns({f"{c.name}__kind": json_kind(F.col(f"{c.name}__value"), F.col(f"{c.name}__type")) for c in COLUMNS})
    typed = {"int": ("long", "bigint"), "string": ("text", "string")}
    df = df.withColumns({f"{c.name}__{typed[c.json_kind][0]}": F.when(
        F.col(f"{c.name}__kind") == c.json_kind, F.try_variant_get(f"{c.name}__value", "$", typed[c.json_kind][1])) for c in COLUMNS})
    df = df.withColumn("datetime__parsed", parse_hire_datetime("datetime__text")).withColumn("__message", _message())
    valid = F.col("__message") == ""
    return df.select(
        "batch_id", "table_name", "row_index", valid.alias("valid"), F.when(~valid, F.col("__message")).alias("error_message"),
        F.when(valid, _constraint()).alias("constraint"),
        F.col("id__long").alias("id"), F.col("name__text").alias("name"), F.col("datetime__parsed").alias("datetime"),
        F.col("department_id__long").alias("department_id"), F.col("job_id__long").alias("job_id"), *keep)
