"""Avro backups: write a table to ``<root>/<table>.avro`` and read it back.

Spark's Avro source is addressed by its class name, which works whether or
not the short name ``avro`` is registered on the cluster.

A backup replaces the previous one only when complete: the new backup is
written to a staging folder beside the target, and only after that write has
committed is the old backup moved aside (to ``<table>.avro.previous-<time>-<id>``, it
is kept, not deleted) and the staged one renamed into place. If that fails, the old one
moves back; if the job died in between, ``current_backup`` still finds it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read a backup (file or folder) with the schema stored in it."""
    return spark.read.format(AVRO_FORMAT).load(path)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def current_backup(spark: SparkSession, path: str) -> str | None:
    """Where the backup of ``path`` lies: there, or the last one moved aside; None if there is none."""
    fs, target, jvm = _filesystem(spark, path)
    if fs.exists(target):
        return path
    aside = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}.previous-*")) or []
    return max((status.getPath().toString() for status in aside), default=None)


def move(fs, source, target) -> bool:
    """Rename a folder; False if the file system refuses."""
    return bool(fs.rename(source, target))


def write_avro_replacing(df: DataFrame, path: str, avro_schema: str | None = None,
                         record_name: str | None = None) -> str:
    """Write ``df`` as Avro at ``path``, replacing an earlier backup only once complete.

    ``avro_schema`` (JSON) fixes the record layout; otherwise Spark derives a
    nullable layout from the DataFrame and ``record_name`` names the record.
    Returns the path written.
    """
    spark = df.sparkSession
    staged = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    writer = df.write.format(AVRO_FORMAT).mode("errorifexists")
    if avro_schema:
        writer = writer.option("avroSchema", avro_schema)
    if record_name:
        writer = writer.option("recordName", record_name)
    writer.save(staged)
    fs, target, jvm = _filesystem(spark, path)
    retired = jvm.org.apache.hadoop.fs.Path(f"{path}.previous-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}")
    had_backup = fs.exists(target)
    if had_backup and not move(fs, target, retired):
        raise OSError(f"could not move the previous backup {path} aside")
    if not move(fs, jvm.org.apache.hadoop.fs.Path(staged), target):
        if had_backup:
            fs.rename(retired, target)
        raise OSError(f"could not move the new backup into {path}")
    return path
