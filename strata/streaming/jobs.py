"""Streaming jobs over version logs (see the package docstring for the common design)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strata.functions import text_or
from strata.operators.graph import Graph
from strata.operators.sequence import sequenced
from strata.operators.snapshot import latest
from strata.plans import education as edu
from strata.plans.graph_jobs import EDGES_ANSWERS_SQL
from strata.plans.snapshots import latest_sql as _l
from strata.schemas import LOG_SCHEMAS
from strata.session import fresh_dir, path_exists


def log_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType | None = None,
               files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``<table>.parquet`` and ``<table>-<n>.parquet`` arriving in ``folder``, as a stream.

    Each may be a single file or a folder of part files, as Spark writes it.
    """
    reader = spark.readStream.schema(schema or LOG_SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,-*}}.parquet")


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available, then stop (the checkpoint lets a later run resume)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


class EpochLog:
    """Per-micro-batch Parquet partitions ``epoch=<n>``; a replayed epoch overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")

    def read(self) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("epoch", T.LongType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)


# --- current version per id ---------------------------------------------------------------------


def latest_stream(stream: DataFrame, key: str = "id", order: str = "sync_id") -> DataFrame:
    """Streaming aggregation keeping, per key, the row with the greatest ``order`` in the state store.

    A row arriving after a newer version of its key cannot replace it: ``max_by``
    compares sync_ids, not arrival order.
    """
    cols = stream.columns
    return stream.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row")).select("_row.*")


def maintain_latest(spark: SparkSession, folder: str, table: str, work: str, files_per_trigger=None) -> DataFrame:
    """Stream ``table`` into a table of its current versions and return that table.

    Each micro-batch emits the keys whose current version changed (update mode); they
    are written as that epoch's partition, and the current table is the newest
    emitted row per key.
    """
    schema = LOG_SCHEMAS[table]
    changes = EpochLog(spark, f"{work}/changes", schema)
    writer = latest_stream(log_stream(spark, folder, table, schema, files_per_trigger)).writeStream \
        .outputMode("update").foreachBatch(lambda df, epoch: changes.write(df, epoch))
    run_to_end(writer, f"{work}/checkpoint")
    return latest(changes.read(), "id", "sync_id").drop("epoch")


def stream_latest_responses(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Current version of every response, maintained while the response log streams in."""
    return maintain_latest(spark, root, "users_questions", work or fresh_dir(spark, "stream-latest"))


# --- daily counts with late data ------------------------------------------------------------------


def stream_daily_responses(spark: SparkSession, root: str, work: str | None = None,
                           files_per_trigger=None) -> DataFrame:
    """Daily response events and distinct users, counting late events whatever their delay.

    State holds a running count per (day, user), so late rows update old days and a
    distinct-user count needs no set per day.  There is deliberately no watermark,
    since no lateness may drop a row; the state grows with distinct (day, user) pairs.
    """
    work = work or fresh_dir(spark, "stream-daily")
    events = log_stream(spark, root, "users_questions", files_per_trigger=files_per_trigger)
    per_user = (events.where(F.col("updated_at").isNotNull())
                .groupBy(F.col("updated_at").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("events")))
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("user_id", T.LongType()),
                           T.StructField("events", T.LongType())])
    changes = EpochLog(spark, f"{work}/changes", schema)
    writer = per_user.writeStream.outputMode("update").foreachBatch(lambda df, epoch: changes.write(df, epoch))
    run_to_end(writer, f"{work}/checkpoint")
    current = latest(changes.read(), ["day", "user_id"], "epoch")
    return current.groupBy("day").agg(F.sum("events").cast("bigint").alias("events"),
                                      F.count("user_id").alias("users"))


# --- continuous sync append -------------------------------------------------------------------------


def stream_sync_append(spark: SparkSession, root: str, work: str | None = None, files_per_trigger=None) -> DataFrame:
    """Append every arriving attempt row once to a version log with dense sync_ids.

    Each micro-batch is numbered in id order, after the greatest sync_id of the batches
    before it, and written as the partition of its epoch; a replayed epoch overwrites its
    own partition with the same numbers.  Only the first batch after a start reads the log.
    """
    work = work or fresh_dir(spark, "stream-sync")
    log_schema = LOG_SCHEMAS["users_papers"]
    target = EpochLog(spark, f"{work}/log", log_schema)
    last: dict[int, int] = {}  # greatest sync_id up to an epoch

    def greatest(epochs: Column) -> int:
        return target.read().where(epochs).agg(F.max("sync_id")).first()[0] or 0

    def append(batch: DataFrame, epoch: int) -> None:
        start = last.get(epoch - 1)
        if start is None:
            start = greatest(F.col("epoch") < epoch)
        with sequenced(batch, "id", "sync_id", start=start) as numbered:
            target.write(numbered.select(*log_schema.fieldNames()), epoch)
        last.clear()
        last[epoch] = max(start, greatest(F.col("epoch") == epoch))

    stream = log_stream(spark, root, "users_papers", files_per_trigger=files_per_trigger).drop("sync_id")
    run_to_end(stream.writeStream.foreachBatch(append), f"{work}/checkpoint")
    return target.read().drop("epoch")


# --- answers edges kept current ----------------------------------------------------------------------

EDGE_RECORD = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("response_version", T.LongType()),
    T.StructField("answer_version", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("question_id", T.LongType()), T.StructField("writing", T.StringType()),
    T.StructField("score", T.IntegerType()),
])


def stream_edges_answers(spark: SparkSession, root: str, work: str | None = None, files_per_trigger=None) -> DataFrame:
    """answers edges kept current while responses and answers stream in.

    Responses and answers meet in a stream-stream join, whichever comes first; its state keeps both, as an answer may come at any
    time.  Each meeting of a response version and an answer version is stored as an edge record.  Each response version is also
    stored by itself, which retracts the edges of the versions before it.  No micro-batch rescans a log.  The edge set is, per
    response, the record of its newest version with the newest answer version, if its User and exam Question nodes exist.
    """
    work = work or fresh_dir(spark, "stream-answers")
    responses = log_stream(spark, root, "users_questions", files_per_trigger=files_per_trigger).where(F.col("id").isNotNull()).select(
        F.col("id").alias("response_id"), F.col("sync_id").alias("response_version"), "answer_id", "user_id", "question_id", "score")
    answers = log_stream(spark, root, "answers", files_per_trigger=files_per_trigger).where(F.col("id").isNotNull()).select(
        F.col("id").alias("answer_id"), F.col("sync_id").alias("answer_version"), "writing")
    answered = responses.where(F.col("answer_id").isNotNull()).join(answers, "answer_id").drop("answer_id")
    records = answered.unionByName(responses.select("response_id", "response_version"), allowMissingColumns=True)
    log = EpochLog(spark, f"{work}/records", EDGE_RECORD)
    run_to_end(records.writeStream.foreachBatch(lambda df, epoch: log.write(df, epoch)), f"{work}/checkpoint")

    src = edu.Sources.read(spark, root, ("users", "papers", "questions"))
    graph = edu.load_question_nodes(edu.load_papers(edu.load_users(Graph(), src), src), src)
    users = graph.nodes["User"].select(F.col("id").alias("user_id")).distinct()
    questions = graph.nodes["Question"].where(F.col("paper_id").isNotNull()).select(
        F.col("id").alias("question_id")).distinct()
    versions = log.read().groupBy("response_id").agg(F.max("response_version").alias("response_version"))
    edges = log.read().where(F.col("answer_version").isNotNull()).join(versions, ["response_id", "response_version"])
    current = latest(edges, "response_id", "answer_version").select(
        F.col("response_id").cast("string").alias("id"), F.col("user_id").cast("string").alias("user_id"),
        F.col("question_id").cast("string").alias("question_id"),
        F.coalesce("writing", F.lit("")).alias("writing"), text_or("score", "0").alias("score"))
    return current.join(users, "user_id", "left_semi").join(questions, "question_id", "left_semi").select(
        "id", "user_id", "question_id", "writing", "score")


# --- attempt counts per status with retraction ---------------------------------------------------------

IDS_PER_STATE = 1000
_STATUS_STATE = "places array<int>, sync_ids array<long>, statuses array<int>"
_DELTA_SCHEMA = "status int, delta long"


def _status_deltas(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per range of attempt ids: where a newer version arrives, retract the attempt's old status and count its new one.

    The state holds the current version of each attempt in the range, by the attempt's place in it.
    """
    arrived = pd.concat(list(batches), ignore_index=True).astype({"status": "Int32"})
    if state.exists:
        places, sync_ids, statuses = state.get
        known = pd.DataFrame({"place": places, "sync_id": sync_ids, "status": pd.array(statuses, dtype="Int32")})
    else:
        known = arrived.iloc[:0]
    current = pd.concat([known, arrived], ignore_index=True).sort_values("sync_id").drop_duplicates("place", keep="last")
    state.update((current["place"].tolist(), current["sync_id"].tolist(),
                  [None if pd.isna(status) else int(status) for status in current["status"]]))
    deltas = pd.concat([known.assign(delta=-1), current.assign(delta=1)]).groupby("status", dropna=False)["delta"].sum()
    yield deltas[deltas != 0].reset_index()


def stream_attempt_status_counts(spark: SparkSession, root: str, work: str | None = None,
                                 files_per_trigger=None) -> DataFrame:
    """Number of current attempts per status, kept as the attempt log streams in.

    A stateful operator remembers each attempt's current version and emits +1 / -1 deltas
    when a newer version moves it between statuses; each micro-batch's deltas are summed per
    status before they are written, so the stored history has at most one row per status per
    micro-batch.  Calling Python costs far more than an attempt's update, so one call serves a
    range of ids.
    """
    work = work or fresh_dir(spark, "stream-status")
    attempts = log_stream(spark, root, "users_papers", files_per_trigger=files_per_trigger)
    place = F.pmod("id", F.lit(IDS_PER_STATE))  # null ids are one attempt in a range of its own
    stream = attempts.select((F.col("id") - place).alias("first_id"),
                             F.coalesce(place, F.lit(0)).cast("int").alias("place"), "sync_id", "status")
    deltas = stream.groupBy("first_id").applyInPandasWithState(
        _status_deltas, _DELTA_SCHEMA, _STATUS_STATE, "append", GroupStateTimeout.NoTimeout)
    schema = T.StructType([T.StructField("status", T.IntegerType()), T.StructField("delta", T.LongType())])
    log = EpochLog(spark, f"{work}/deltas", schema)
    writer = deltas.writeStream.outputMode("append").foreachBatch(
        lambda df, epoch: log.write(df.groupBy("status").agg(F.sum("delta").alias("delta")), epoch))
    run_to_end(writer, f"{work}/checkpoint")
    totals = log.read().groupBy("status").agg(F.sum("delta").cast("bigint").alias("attempts"))
    return totals.where(F.col("attempts") > 0)


# --- the state after the whole table has arrived, stated in SQL (DuckDB) ------------------------------


STREAM_LATEST_RESPONSES_SQL = f"SELECT * FROM {_l('users_questions')}"
STREAM_DAILY_RESPONSES_SQL = """
SELECT updated_at AS day, count(*) AS events, count(DISTINCT user_id) AS users
FROM users_questions WHERE updated_at IS NOT NULL GROUP BY updated_at
"""
STREAM_ATTEMPT_STATUS_COUNTS_SQL = f"SELECT status, count(*) AS attempts FROM {_l('users_papers')} GROUP BY status"
STREAM_EDGES_ANSWERS_SQL = EDGES_ANSWERS_SQL
