"""Session and working-folder helpers.

Jobs that write (imports, ingest, backups) need a folder every executor can
reach. On a cluster that is the shared folder named by ``spark.checkpoint.dir``;
the helpers below read it from the session and only fall back to a fresh local
folder when the session runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


# Folders written by ``materialize`` inside ``scratch_tables``, if any.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def build_session(master: str | None = None, app_name: str = "hiremill",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and splits skewed join partitions (department 7 alone holds about a
    tenth of all hires). Timestamps are wall-clock ``timestamp_ntz`` values, so
    the session time zone never shifts them; it is pinned to UTC for any
    zone-aware value a user brings. Up to a request's number of ids reach the Parquet
    reader one by one, so that it can look for each in the files' Bloom filters.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.parquet.pushdown.inFilterThreshold", "1000")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` from the session, or a checkpoint folder the
    application already set. Only a local-mode session with neither gets a
    fresh local folder (tests, notebooks); a cluster session without one is an
    error, because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="hiremill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/hiremill/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Cuts the lineage like a reliable checkpoint, but computes the plan once and
    stores it columnar and compressed; a lost executor re-reads the table
    instead of recomputing the stages before it.
    """
    path = fresh_folder(df.sparkSession, label)
    if (written := _scratch.get()) is not None:
        written.append(path)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes inside the block once it ends.

    For jobs that repeat for as long as they run; nothing may read those tables afterwards.
    """
    written: list[str] = []
    token = _scratch.set(written)
    try:
        yield
    finally:
        _scratch.reset(token)
        for path in written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
