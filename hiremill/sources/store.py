"""Parquet table store: where imports, ingests and restores write.

A store holds named tables under one root folder. A table is read from

* an optional *base*, an existing location the store never writes to (for
  example the tables another system delivered), so starting from a large table
  costs no copy;
* one folder per append of this store object;
* what a stream has added: an ordinary table partitioned by ranges of batch ids
  (``write_ranges``), which any later store over the same root finds again (``recover``).

Changes are written completely before they become part of a table, for several tables
at once if need be (``change``). ``SqlTableStore`` keeps the tables in a database instead.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremill.contracts import DATA_TABLES, ERROR_LOGS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Columns the reject log carries beyond the stored four, so that every entry the
# ingest writes can be traced to its batch and record.
LOG_TRACE_COLUMNS = [T.StructField("batch_id", T.LongType(), True),
                     T.StructField("row_index", T.IntegerType(), True)]


# Data tables remember which insert batch added a row (NULL for imported and delivered rows).
ROW_TRACE_COLUMN = T.StructField("batch_id", T.LongType(), True)

# Per-batch outcome of an ingest, kept so that a restarted stream skips batches
# it already applied.
BATCH_STATUS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("received", T.IntegerType()),
    T.StructField("inserted", T.IntegerType()), T.StructField("rejected", T.IntegerType())])


# What a stream keeps of the batches it has seen: their text, so that they can be judged again when
# an earlier one arrives late, and the step in which each was first applied.
BATCH_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("table_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("payload", T.StringType()),
    T.StructField("step", T.LongType())])
# Hires per year, department, job and quarter that the stream has added.
HIRE_COUNTS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("department_id", T.LongType()), T.StructField("job_id", T.LongType()),
    *(T.StructField(q, T.LongType()) for q in ("q1", "q2", "q3", "q4"))])
STREAM_SCHEMAS = {"batch_status": BATCH_STATUS_SCHEMA, "batch_payloads": BATCH_PAYLOADS_SCHEMA, "hire_counts": HIRE_COUNTS_SCHEMA}

# Data tables are written with Bloom filters on their ids, so that a few ids far apart are found
# without reading every row group between them. The size fits up to about three million ids a row group.
ID_FILTER = {"parquet.bloom.filter.enabled#id": "true", "parquet.bloom.filter.fpp#id": "0.0001",
             "parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.max.bytes": str(8 << 20)}

# Streamed tables are partitioned by the first batch id of a range of so many.
RANGE = 100
RANGE_COLUMN = "first_batch"


def range_start(batch_id: int) -> int:
    """The first batch id of the range that holds ``batch_id``."""
    return batch_id - batch_id % RANGE


def with_range(df: DataFrame) -> DataFrame:
    """``df`` with the first batch id of the range that holds each row's ``batch_id``."""
    return df.withColumn(RANGE_COLUMN, F.col("batch_id") - F.pmod("batch_id", F.lit(RANGE)))


def table_schema(name: str, traced: bool = False) -> T.StructType:
    """The columns of a table; with ``traced``, data tables also have the batch that added each row."""
    if name in STREAM_SCHEMAS:
        return STREAM_SCHEMAS[name]
    if name == ERROR_LOGS.name:
        return T.StructType(ERROR_LOGS.stored_schema().fields + LOG_TRACE_COLUMNS)
    if name in DATA_TABLES:
        return T.StructType(DATA_TABLES[name].stored_schema().fields + [ROW_TRACE_COLUMN] * traced)
    raise ValueError(f"unknown table: {name!r}")


class TableStore:
    """Named Parquet tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._paths: dict[str, list[str]] = {name: [path] for name, path in (bases or {}).items()}
        self._streamed: set[str] = set()

    @classmethod
    def over_folder(cls, spark: SparkSession, folder: str, root: str,
                    tables: tuple[str, ...] = ("departments", "jobs", "hired_employees", "error_logs"),
                    ) -> "TableStore":
        """A store whose tables start as ``<folder>/<name>.parquet`` (never written)."""
        folder = folder.rstrip("/")
        return cls(spark, root, {t: f"{folder}/{t}.parquet" for t in tables})

    def paths(self, name: str) -> list[str]:
        return list(self._paths.get(name, []))

    def read(self, name: str, traced: bool = False, before: int | None = None) -> DataFrame:
        """The table as one DataFrame, in the stored schema of its contract (see ``table_schema``).

        With ``before``, rows that a stream added for that batch id's range and later ones are left out.
        """
        table, added = self.read_base(name, traced), self.read_streamed(name, traced)
        if added is None:
            return table
        if before is not None:
            added = added.where(F.col(RANGE_COLUMN) < range_start(before))
        return table.unionByName(added.drop(RANGE_COLUMN)) if self._paths.get(name) else added.drop(RANGE_COLUMN)

    def read_base(self, name: str, traced: bool = False) -> DataFrame:
        """The table without what a stream has added."""
        schema, paths = table_schema(name, traced), self._paths.get(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        # The declared schema reads every folder alike; columns an older folder
        # lacks (such as the trace columns) read as NULL.
        return self.spark.read.schema(schema).parquet(*paths)

    def read_streamed(self, name: str, traced: bool = False) -> DataFrame | None:
        """What a stream has added, with the first batch id of each row's range; None if there is no such table."""
        if name not in self._streamed:
            return None
        schema = T.StructType([*table_schema(name, traced), T.StructField(RANGE_COLUMN, T.LongType())])
        return self.spark.read.schema(schema).parquet(self._range_folder(name)).where(F.col(schema[0].name).isNotNull())

    # --- changes -----------------------------------------------------------

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        return df.select([(F.col(f.name) if f.name in df.columns else F.lit(None))
                          .cast(f.dataType).alias(f.name) for f in table_schema(name, traced=True).fields])

    def stage(self, name: str, df: DataFrame) -> str:
        """Write rows that are not part of the table yet; returns their folder for ``adopt``."""
        path = f"{self.root}/{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        options = ID_FILTER if name in DATA_TABLES else {}
        self._conform(name, df).write.mode("errorifexists").options(**options).parquet(path)
        return path

    def adopt(self, name: str, staged: str, instead: bool = False) -> str:
        """Make a staged folder part of the table, or with ``instead`` all of it."""
        self._paths[name] = ([] if instead else self._paths.get(name, [])) + [staged]
        if instead:
            self._streamed.discard(name)
        return staged

    def change(self, appended: dict[str, DataFrame] | None = None, replaced: dict[str, DataFrame] | None = None) -> dict[str, str]:
        """Append rows to some tables and give others a new content; returns each table's new folder.

        No table changes before all rows are written, so if a write fails, all stay as they were.
        """
        appended, replaced = appended or {}, replaced or {}
        staged = {name: self.stage(name, df) for name, df in {**replaced, **appended}.items()}
        for name, path in staged.items():
            self.adopt(name, path, instead=name in replaced)
        return staged

    def append(self, name: str, df: DataFrame) -> str:
        """Append rows (by column name) as one folder; returns its path."""
        return self.change(appended={name: df})[name]

    def replace(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the table's new content, then swap it in."""
        return self.change(replaced={name: df})[name]

    def create_empty(self, name: str) -> None:
        """Start ``name`` as an empty table (a fresh load target)."""
        self._paths[name] = []

    def register_views(self) -> None:
        """Expose every table as a temporary view for SQL users."""
        for name in self._paths:
            self.read(name).createOrReplaceTempView(name)

    # --- tables that a stream keeps -----------------------------------------

    def _range_folder(self, name: str) -> str:
        return f"{self.root}/streamed/{name}"

    def write_ranges(self, name: str, df: DataFrame, ranges: DataFrame) -> None:
        """Make ``df`` the streamed rows of all ``ranges`` (column ``first_batch``); other ranges stay as they are.

        ``df`` has that column too. Spark overwrites the partitions for which it gets rows,
        so every range gets a row of NULLs beside its own, which reads leave out.
        """
        fields = table_schema(name, traced=True).fields
        options = ID_FILTER if name in DATA_TABLES else {}
        rows = self._conform_streamed(df, fields).unionByName(self._conform_streamed(ranges, fields))
        (rows.repartition(RANGE_COLUMN).write.mode("overwrite").options(**options, partitionOverwriteMode="dynamic")
         .partitionBy(RANGE_COLUMN).parquet(self._range_folder(name)))
        self._streamed.add(name)

    @staticmethod
    def _conform_streamed(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
        return df.select(*((F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                           for f in fields), F.col(RANGE_COLUMN).cast("long").alias(RANGE_COLUMN))

    def recover(self) -> "TableStore":
        """Find the tables that a stream has kept under the root, if any."""
        at = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        files = at(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for name in (*DATA_TABLES, ERROR_LOGS.name, *STREAM_SCHEMAS):
            if files.exists(at(self._range_folder(name))):
                self._streamed.add(name)
        return self


class SqlTableStore(TableStore):
    """The same tables as SQL tables of ``database``, created empty where they do not exist.

    Jobs read and write the SQL tables themselves: their names always show the current rows,
    and rows that a user inserts by SQL count as stored. ``change`` writes all rows to
    the shared folder before the first table changes; the tables then change one after the other.
    """

    def __init__(self, spark: SparkSession, root: str, database: str):
        super().__init__(spark, root)
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/sql'")
        for name in (*DATA_TABLES, ERROR_LOGS.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_schema(name))
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.sql_name(name)} ({columns}) USING parquet")

    def sql_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def read_base(self, name: str, traced: bool = False) -> DataFrame:
        table = self.spark.table(self.sql_name(name))
        return table.select([(F.col(f.name) if f.name in table.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in table_schema(name, traced)])

    def append(self, name: str, df: DataFrame) -> str:
        """Append rows to one table; returns its SQL name. No other table changes with it, so they are written only once."""
        columns = table_schema(name).names
        self._conform(name, df).select(*columns).write.insertInto(self.sql_name(name))
        return self.sql_name(name)

    def adopt(self, name: str, staged: str, instead: bool = False) -> str:
        rows = self.spark.read.schema(table_schema(name)).parquet(staged)
        rows.write.insertInto(self.sql_name(name), overwrite=instead)
        return staged
