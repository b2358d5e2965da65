"""Version logs and sync cursors as plain Parquet tables.

Layout under a store root (a shared folder)::

    logs/<table>/batch=<name>/   one partition per appended batch
    runs/                        a row for each batch of every finished run, with the feed's cursor after it

A run writes its batches first and its rows in ``runs`` last, all at once.  Batches without such a row aren't read, and a run that
is started again after a stop replaces them, so no row is appended twice.  ``runs`` is also the log of cursors: earlier ones stay
readable.  One run at a time writes to a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.session import path_exists

INITIAL_BATCH = "init"

RUN_SCHEMA = T.StructType([
    T.StructField("run_no", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("rows_appended", T.LongType()),
    T.StructField("first_sync_id", T.LongType()),
    T.StructField("last_sync_id", T.LongType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("last_fetch", T.TimestampNTZType()),
])


class VersionStore:
    """Append-only version logs and the runs that filled them, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def log_path(self, table: str) -> str:
        return f"{self.root}/logs/{table}"

    def batch_path(self, table: str, batch: str) -> str:
        return f"{self.log_path(table)}/batch={batch}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.log_path(table))

    def ensure(self, table: str, schema: T.StructType) -> bool:
        """Create ``table`` empty with ``schema`` if absent; True when it was created."""
        if self.exists(table):
            return False
        self.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(
            self.batch_path(table, INITIAL_BATCH))
        return True

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The rows of ``table`` that finished runs appended."""
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
        finished = self.runs().where(F.col("target_table") == table).select("batch").distinct()
        return self.spark.read.schema(full).parquet(self.log_path(table)).join(finished, "batch", "left_semi").drop("batch")

    def write_batch(self, table: str, batch: str, rows: DataFrame) -> None:
        """Write one batch, replacing what a stopped run left of it; it is read once its run has finished."""
        rows.write.mode("overwrite").parquet(self.batch_path(table, batch))

    def read_batch(self, table: str, batch: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.batch_path(table, batch))

    def runs(self) -> DataFrame:
        """A row for each batch of every finished run, runs numbered from 1 in the order in which they finished."""
        path = f"{self.root}/runs"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).parquet(path)

    def finish_run(self, batches: list[dict]) -> None:
        """Record a run's batches, which makes them readable and moves the feeds' cursors."""
        number = (self.runs().agg(F.max("run_no")).first()[0] or 0) + 1
        rows = [tuple({**batch, "run_no": number}.get(name) for name in RUN_SCHEMA.names) for batch in batches]
        self.spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
