"""Where written tables live, and how a set of tables is published atomically.

Written layers go under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when a session has none (a local test session) is a fresh temporary folder set.

A run writes every table into its own folder, ``runs/<run_id>/<table>``, and is made
visible by a one-row commit record in ``commits/run_id=<run_id>``. Spark's file committer
publishes that record only when its write job commits, so a reader that takes the newest
committed run never sees a half-written table, and a run stopped at any point leaves no
visible trace; rerunning simply writes a new, complete run.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there. Any other
    failure is raised, so a table that cannot be read is never taken for an empty one."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() in NOTHING_THERE:
            return None
        raise


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, from the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tripmart-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tripmart/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class RunStore:
    """Tables written together by one run and published together by one commit record."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()

    def table_path(self, name: str, run_id: str | None = None) -> str:
        return f"{self.root}/runs/{run_id or self.run_id}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
        path = self.table_path(name)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self) -> None:
        record = self.spark.createDataFrame([(self.run_id,)], "committed_run string")
        record.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/run_id={self.run_id}")

    def latest_committed(self) -> str | None:
        commits = read_if_written(self.spark, f"{self.root}/commits")
        if commits is None:
            return None
        row = commits.agg(F.max("committed_run").alias("run")).first()
        return None if row is None else row["run"]

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        run = run_id or self.latest_committed()
        if run is None:
            raise FileNotFoundError(f"no committed run under {self.root}")
        return self.spark.read.parquet(self.table_path(name, run))
