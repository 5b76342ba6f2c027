"""Table contracts: the one place that declares the data tables.

A contract names a table's columns, their types, which ones an insert must
carry (``required``, the ingest rule) and which ones storage allows to be null
(``nullable``, the storage rule). The two differ for the fact table: the
historic import stored hires with missing fields, while every new record must
carry all of them.

Spark schemas, catalog tables and the two Avro record layouts are derived from here.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

# Longest text a name column may hold (``VARCHAR(100)``), trailing blanks ignored.
MAX_TEXT = 100
# Insert batches carry 1 to 1000 records.
MIN_BATCH, MAX_BATCH = 1, 1000
# Integer columns are 32-bit in storage.
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


@dataclass(frozen=True)
class Column:
    name: str
    kind: str            # "int", "string" or "datetime"
    required: bool = True
    nullable: bool = True
    max_length: int | None = None

    @property
    def json_kind(self) -> str:
        """The JSON kind an insert record must send for this column."""
        return "int" if self.kind == "int" else "string"


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[Column, ...]
    primary_key: str = "id"
    avro_record: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def text_column(self) -> str:
        """The name column of the table (``department``, ``job`` or ``name``)."""
        return next(c.name for c in self.columns if c.kind == "string")

    @property
    def int_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.kind == "int"]

    @property
    def endpoint(self) -> str:
        return f"/insert/{self.name}"

    def stored_schema(self) -> T.StructType:
        """Schema of the stored table: 64-bit ids, wall-clock times."""
        kinds = {"int": T.LongType(), "string": T.StringType(), "datetime": T.TimestampNTZType()}
        return T.StructType([T.StructField(c.name, kinds[c.kind], True) for c in self.columns])

    def compatible_avro_schema(self) -> str:
        """The original backup record: no field nullable, the hire time as text."""
        kinds = {"int": "int", "string": "string", "datetime": "string"}
        return json.dumps({
            "type": "record", "name": self.avro_record,
            "fields": [{"name": c.name, "type": kinds[c.kind]} for c in self.columns]})


DEPARTMENTS = TableContract(
    "departments",
    (Column("id", "int", nullable=False), Column("department", "string", nullable=False, max_length=MAX_TEXT)),
    avro_record="Departments")

JOBS = TableContract(
    "jobs",
    (Column("id", "int", nullable=False), Column("job", "string", nullable=False, max_length=MAX_TEXT)),
    avro_record="Jobs")

HIRED_EMPLOYEES = TableContract(
    "hired_employees",
    (Column("id", "int", nullable=False),
     Column("name", "string", max_length=MAX_TEXT),
     Column("datetime", "datetime"),
     Column("department_id", "int"),
     Column("job_id", "int")),
    avro_record="HiredEmployees")

ERROR_LOGS = TableContract(
    "error_logs",
    (Column("id", "int", nullable=False),
     Column("timestamp", "datetime"),
     Column("endpoint", "string"),
     Column("error_message", "string")))

# The three tables that accept inserts, imports and backups, in load order.
DATA_TABLES: dict[str, TableContract] = {
    t.name: t for t in (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)}

# Historic CSV files and the table each one loads, in load order.
CSV_FILES: dict[str, TableContract] = {
    "departments.csv": DEPARTMENTS, "jobs.csv": JOBS, "hired_employees.csv": HIRED_EMPLOYEES}


def contract(table_name: str) -> TableContract:
    try:
        return DATA_TABLES[table_name]
    except KeyError:
        raise ValueError(f"unknown table: {table_name!r}") from None
