"""Relational databases over JDBC: whole-table reads, query reads and appends.

These are thin settings over Spark's JDBC source. A whole-table read is split
into ``num_partitions`` ranges of the key so that executors read in parallel;
a query read sends the report's SQL text to the database and reads its result;
an append writes rows in batches of ``batch_size`` statements per partition.

Spark's JDBC writer commits each partition on its own, so an append is all or
nothing only when every check has run before it (the ingest and import plans
finish their checks first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    key: str = "id", lower: int | None = None, upper: int | None = None,
                    num_partitions: int = 8) -> DataFrame:
    """Read a whole table, split on ``key`` when its range is given."""
    props = dict(properties or {})
    if lower is not None and upper is not None:
        return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_query(spark: SparkSession, url: str, sql: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of a query the database runs (for example a report's SQL)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append rows by column name to an existing table."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)
