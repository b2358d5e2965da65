"""Incremental sync of source tables into version logs, driven by the configuration table.

Each configuration row is a feed: a source table, the columns to copy, a target log
and a cursor (``last_id``, ``last_fetch``).  A run extracts the rows new or changed
since the cursor, conforms them to the target schema, appends them as one batch with
fresh dense ``sync_id`` values, and then advances the cursor.  Only configuration
rows and one mark per batch reach the driver; extraction and numbering run on the
executors.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.functions import ntz_literal
from strata.operators.incremental import (advanced_last_id, conform, extract_changed, high_water_mark, upsert)
from strata.operators.quality import dangling_references, duplicate_keys, missing_parents
from strata.operators.sequence import sequenced
from strata.operators.snapshot import latest
from strata.plans.snapshots import latest_sql as _l
from strata.schemas import LOG_SCHEMAS, LOG_TABLES, source_schema, type_name
from strata.session import fresh_dir
from strata.sources.tables import has_table, read_table
from strata.sources.version_store import VersionStore

DEFAULT_RUN_TIME = dt.datetime(2023, 8, 1)


@dataclass(frozen=True)
class Feed:
    id: int
    source_db: str
    source_table_name: str
    source_columns: tuple[str, ...]
    target_table: str
    last_id: int | None
    last_fetch: dt.datetime | None


def configuration(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "configuration")


def read_feeds(spark: SparkSession, root: str) -> list[Feed]:
    """Feeds in id order.  The configuration has one row per feed, so it is small by nature."""
    rows = configuration(spark, root).orderBy("id").collect()
    return [Feed(r["id"], r["source_db"], r["source_table_name"], tuple(r["source_columns"]), r["target_table"],
                 r["last_id"], r["last_fetch"]) for r in rows]


# Reads a table by name from one source database.
Reader = Callable[[str], DataFrame]


def source_table(spark: SparkSession, root: str, feed: Feed, sources: dict[str, Reader] | None = None) -> DataFrame:
    """The feed's source rows (the source table is named by ``source_table_name``; no ``sync_id``).

    ``sources`` maps a ``source_db`` to its reader; a database that it doesn't name is the data folder.
    """
    reader = (sources or {}).get(feed.source_db)
    df = reader(feed.source_table_name) if reader else read_table(spark, root, feed.source_table_name)
    return df.drop("sync_id")


def feed_extract(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """Rows a run of ``feed`` extracts under its configured cursor, before projection to the feed's columns."""
    return extract_changed(source_table(spark, root, feed), feed.last_id, feed.last_fetch)


# --- the sync run -----------------------------------------------------------------------------------


class StopRequested(Exception):
    """Raised by a batch hook to stop a run between a batch's data write and its cursor write."""


def run_feeds(spark: SparkSession, root: str, store: VersionStore, run_time: dt.datetime = DEFAULT_RUN_TIME,
              on_batch_written=None, sources: dict[str, Reader] | None = None, transform=None) -> DataFrame:
    """Run every feed once, in id order; resume a run with the same ``run_time`` after a stop.

    Feeds of different targets write their batches at the same time; those of one target
    write in id order, as their sync_ids continue each other.  The cursors move together,
    once all batches are stored.  A run that is started again after a stop replaces the
    batches it had written, and one that has finished is only reported.

    Args:
        on_batch_written: called with each feed after its batch is written and before any cursor moves.
        sources: a reader per ``source_db``, as for ``source_table``.
        transform: called with each feed and its extracted rows; returns the rows to store.

    Returns one row per feed.
    """
    run_id = run_time.isoformat()
    runs = store.runs().collect()  # a row per feed and run
    feeds = [] if any(r["run_id"] == run_id for r in runs) else read_feeds(spark, root)
    cursors, tops = {}, {}
    for r in sorted(runs, key=lambda r: r["run_no"]):
        cursors[r["feed_id"]] = r["last_id"], r["last_fetch"]
        tops[r["target_table"]] = max(tops.get(r["target_table"], 0), r["last_sync_id"] or 0)
    written: dict[int, Future] = {feed.id: Future() for feed in feeds}

    def write_target(target: str) -> None:
        for feed in feeds:
            if feed.target_table == target:
                cursor = cursors.get(feed.id, (feed.last_id, feed.last_fetch))
                rows = extract_changed(source_table(spark, root, feed, sources), *cursor)
                try:
                    written[feed.id].set_result(_write_feed(
                        store, feed, transform(feed, rows) if transform else rows, cursor[0], tops, run_time))
                except Exception as error:
                    written[feed.id].set_exception(error)
                    return

    with ThreadPoolExecutor(max_workers=8) as pool:
        targets = {pool.submit(write_target, target): target for target in dict.fromkeys(f.target_table for f in feeds)}
        batches = []
        try:
            for feed in feeds:
                batches.append(written[feed.id].result())
                if on_batch_written is not None:
                    on_batch_written(feed)
        finally:
            for waiting in targets:
                waiting.cancel()
    if batches:
        store.finish_run(batches)
    result = store.runs().where(F.col("run_id") == run_id)
    return result.select("feed_id", "target_table", "rows_appended", "first_sync_id", "last_sync_id",
                         "last_id", "last_fetch")


def _write_feed(store: VersionStore, feed: Feed, extracted: DataFrame, last_id: int | None, tops: dict,
                run_time: dt.datetime) -> dict:
    """Number and write one feed's batch; returns what the log of runs says about it.

    The batch's marks are aggregated from the stored partition (only ``id`` and
    ``sync_id`` are read), so they describe exactly the rows written.
    """
    log_schema = LOG_SCHEMAS[feed.source_table_name]
    rows = conform(extracted.select(*feed.source_columns), source_schema(feed.source_table_name))
    store.ensure(feed.target_table, log_schema)
    batch = f"{run_time.strftime('%Y%m%dT%H%M%S')}-feed{feed.id}"
    with sequenced(rows, "id", "sync_id", start=int(tops.get(feed.target_table) or 0)) as numbered:
        store.write_batch(feed.target_table, batch, numbered.select(*log_schema.fieldNames()))
    mark = batch_marks(store.read_batch(feed.target_table, batch, log_schema))
    if mark["last"] is not None:
        tops[feed.target_table] = mark["last"]
    return {
        "feed_id": feed.id, "run_id": run_time.isoformat(), "target_table": feed.target_table, "batch": batch,
        "rows_appended": mark["n"], "first_sync_id": mark["first"], "last_sync_id": mark["last"],
        "last_id": max((i for i in (last_id, mark["max_id"]) if i is not None), default=None), "last_fetch": run_time,
    }


def batch_marks(batch: DataFrame) -> Row:
    """Greatest id, size, and first and last sync_id of a stored batch."""
    return batch.agg(F.max("id").alias("max_id"), F.count("*").alias("n"), F.min("sync_id").alias("first"),
                     F.max("sync_id").alias("last")).first()


def sync_all_feeds(spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                   store_root: str | None = None) -> DataFrame:
    """Run every configured feed once into a version store and report each feed's batch and new cursor."""
    store = VersionStore(spark, store_root or fresh_dir(spark, "sync"))
    return run_feeds(spark, root, store, run_time)


def sync_restart_after_stop(spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                            stop_at_feed: int = 3) -> DataFrame:
    """Stop a run after the n-th feed's data write, before its cursor write, then run again to completion.

    The second run replaces the batches of the first, so the result equals one
    uninterrupted run.
    """
    store = VersionStore(spark, fresh_dir(spark, "sync-restart"))
    seen = []

    def stop_once(feed: Feed) -> None:
        seen.append(feed.id)
        if len(seen) == stop_at_feed:
            raise StopRequested(f"stopped after the data write of feed {feed.id}")

    try:
        run_feeds(spark, root, store, run_time, on_batch_written=stop_once)
    except StopRequested:
        pass
    return run_feeds(spark, root, store, run_time)


# --- single steps -------------------------------------------------------------------------------------


def sync_config_scan(spark: SparkSession, root: str) -> DataFrame:
    """The feeds with their definitions and cursors, in id order."""
    return configuration(spark, root).orderBy("id")


SOURCE_SCAN_FEED = ("REPORTING_DB", "users_papers")


def source_scan(spark: SparkSession, root: str, source_db: str = SOURCE_SCAN_FEED[0],
                table: str = SOURCE_SCAN_FEED[1]) -> DataFrame:
    """Every row of a feed's source table, projected to the feed's columns in their listed order."""
    feed = next(f for f in read_feeds(spark, root) if f.source_db == source_db and f.source_table_name == table)
    return source_table(spark, root, feed).select(*feed.source_columns)


EXTRACT_LAST_ID = 5000
EXTRACT_LAST_FETCH = dt.datetime(2022, 6, 30)


def incremental_extract(spark: SparkSession, root: str, last_id: int | None = EXTRACT_LAST_ID,
                        last_fetch: dt.datetime | None = EXTRACT_LAST_FETCH) -> DataFrame:
    """Attempts new (id above the cursor) or changed (updated after the cursor time)."""
    source = read_table(spark, root, "users_papers").drop("sync_id")
    return extract_changed(source, last_id, last_fetch)


ID_ONLY_LAST_ID = 20000


def incremental_extract_id_only(spark: SparkSession, root: str, last_id: int = ID_ONLY_LAST_ID) -> DataFrame:
    """Taggings have no updated_at, so only rows with an id above the cursor are extracted."""
    source = read_table(spark, root, "taggings").drop("sync_id")
    return extract_changed(source, last_id, None)


CONFORM_TARGET = "users_contacts"


def conform_schema(spark: SparkSession, root: str, target: str = CONFORM_TARGET) -> DataFrame:
    """Rows of a feed's source, projected to its columns and fitted to the target log schema."""
    feed = next(f for f in read_feeds(spark, root) if f.target_table == target)
    rows = source_table(spark, root, feed).select(*feed.source_columns)
    return conform(rows, source_schema(feed.source_table_name))


def ensure_table(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Create every configured target absent from the data set, empty, with its source's log schema.

    Returns one row per column of each created table, read back from storage.
    """
    store = VersionStore(spark, store_root or fresh_dir(spark, "targets"))
    created = []
    for feed in read_feeds(spark, root):
        if has_table(spark, root, feed.target_table) or feed.target_table in created:
            continue
        store.ensure(feed.target_table, LOG_SCHEMAS[feed.source_table_name])
        created.append(feed.target_table)
    rows = []
    for table in created:
        schema = spark.read.parquet(store.log_path(table)).drop("batch").schema
        rows += [(table, i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "target_table string, position int, column_name string, data_type string")


APPEND_SINCE = "2023-06-01"


def append_versions(spark: SparkSession, root: str, since: str = APPEND_SINCE,
                    store_root: str | None = None) -> DataFrame:
    """Append a batch to the responses log with sync_ids continuing the log's sequence in id order.

    The batch is the latest version per id among rows updated since ``since``.  The store records
    it, so the next batch continues after it; appending the same batch again replaces it.
    """
    log = read_table(spark, root, "users_questions")
    batch = latest(log.where(F.col("updated_at") >= F.lit(since).cast("date"))).drop("sync_id")
    schema = LOG_SCHEMAS["users_questions"]
    store = VersionStore(spark, store_root or fresh_dir(spark, "append"))
    name = f"since-{since}"
    earlier = store.runs().where((F.col("target_table") == "users_questions") & (F.col("batch") != name))
    tops = log.agg(F.max("sync_id")).first()[0], earlier.agg(F.max("last_sync_id")).first()[0]
    with sequenced(batch, "id", "sync_id", start=max(top or 0 for top in tops)) as numbered:
        store.write_batch("users_questions", name, numbered.select(*schema.fieldNames()))
    written = store.read_batch("users_questions", name, schema)
    mark = batch_marks(written)
    store.finish_run([{"run_id": name, "target_table": "users_questions", "batch": name, "rows_appended": mark["n"],
                       "first_sync_id": mark["first"], "last_sync_id": mark["last"]}])
    return written


def batch_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Greatest id and size of the incremental extract of attempts."""
    return high_water_mark(incremental_extract(spark, root))


def feed_marks(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: the mark (greatest non-NULL id, 0 if none) of its extract under its current cursor."""
    parts = [
        high_water_mark(feed_extract(spark, root, feed)).select(F.lit(feed.id).cast("bigint").alias("feed_id"),
                                                                 F.col("max_id").alias("mark"))
        for feed in read_feeds(spark, root)
    ]
    return reduce(DataFrame.unionByName, parts)


def advance_cursor(spark: SparkSession, root: str, run_time: dt.datetime = DEFAULT_RUN_TIME,
                   cursor_log: str | None = None) -> DataFrame:
    """New cursors of all feeds after a run: last_id never moves backwards, last_fetch becomes the run time.

    The cursors are appended to a cursor log and read back from it.
    """
    config = configuration(spark, root)
    marks = feed_marks(spark, root)
    cursors = config.join(marks, config["id"] == marks["feed_id"], "left").select(
        "id", "source_db", "source_table_name",
        advanced_last_id(F.col("last_id"), F.coalesce("mark", F.lit(0))).alias("last_id"),
        ntz_literal(run_time).alias("last_fetch"),
    )
    path = cursor_log or f"{fresh_dir(spark, 'cursors')}/log"
    cursors.withColumn("run_id", F.lit(run_time.isoformat())).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("run_id") == run_time.isoformat()).drop("run_id")


def feed_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows its next run would extract, and the newest update among them."""
    parts = []
    for feed in read_feeds(spark, root):
        extracted = feed_extract(spark, root, feed)
        newest = F.max("updated_at") if "updated_at" in extracted.columns else F.lit(None).cast("date")
        parts.append(extracted.agg(
            F.lit(feed.id).cast("bigint").alias("feed_id"), F.lit(feed.source_table_name).alias("source_table_name"),
            F.count(F.lit(1)).alias("pending_rows"), newest.cast("date").alias("newest_update"),
        ))
    return reduce(DataFrame.unionByName, parts)


UPSERT_SPLIT = "2023-01-01"


def upsert_by_key(spark: SparkSession, root: str, split: str = UPSERT_SPLIT) -> DataFrame:
    """Merge the users changed since ``split`` into the snapshot of users before it, keyed by id."""
    users = read_table(spark, root, "users")
    day = F.lit(split).cast("date")
    target = latest(users.where(F.col("updated_at") < day))
    batch = latest(users.where(F.col("updated_at") >= day))
    return upsert(target, batch, "id")


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """sync_id values repeated in any log and ids repeated in the question bank."""
    parts = [duplicate_keys(read_table(spark, root, t), "sync_id", t) for t in LOG_TABLES]
    parts.append(duplicate_keys(read_table(spark, root, "question_bank"), "id", "question_bank"))
    return reduce(DataFrame.unionByName, parts)


FOREIGN_KEYS = (  # child table, reference column, parent table
    ("questions", "paper_id", "papers"),
    ("users_questions", "user_id", "users"),
    ("users_questions", "question_id", "questions"),
    ("users_questions", "users_paper_id", "users_papers"),
    ("users_questions", "answer_id", "answers"),
    ("users_questions", "correction_id", "answers"),
    ("users_papers", "user_id", "users"),
    ("users_papers", "paper_id", "papers"),
    ("school_users", "school_id", "schools"),
    ("school_users", "user_id", "users"),
)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows of latest snapshots whose reference points at no row of the parent's latest snapshot.

    A snapshot has every id of its log, so parents are looked up in the logs.  References of older versions are looked up along
    with the current ones, and only rows of the snapshots are reported.
    """
    parts = []
    for table in dict.fromkeys(child for child, _, _ in FOREIGN_KEYS):
        log = read_table(spark, root, table)
        parents = {fk: parent for child, fk, parent in FOREIGN_KEYS if child == table}
        missing = [missing_parents(log, fk, read_table(spark, root, parent)) for fk, parent in parents.items()]
        parts.append(dangling_references(latest(log), reduce(DataFrame.unionByName, missing), list(parents), table))
    return reduce(DataFrame.unionByName, parts)


def log_compaction(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Rewrite the responses log keeping each id's latest version, as a new table version.

    The compacted log goes to a new folder, so the old version stays readable until
    the new one is complete; readers switch by reading the new path.
    """
    target = dest or f"{fresh_dir(spark, 'compaction')}/users_questions/v1"
    latest(read_table(spark, root, "users_questions")).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# --- the same results stated in SQL (DuckDB), used by the tests --------------------------------------


SYNC_CONFIG_SCAN_SQL = "SELECT * FROM configuration ORDER BY id"
SOURCE_SCAN_SQL = "SELECT id, created_at, updated_at, user_id, paper_id, score, status FROM users_papers"
INCREMENTAL_EXTRACT_SQL = f"""
SELECT * EXCLUDE (sync_id) FROM users_papers
WHERE coalesce(id > {EXTRACT_LAST_ID}, false)
   OR coalesce(CAST(updated_at AS TIMESTAMP) > TIMESTAMP '{EXTRACT_LAST_FETCH:%Y-%m-%d %H:%M:%S}', false)
"""
INCREMENTAL_EXTRACT_ID_ONLY_SQL = f"SELECT * EXCLUDE (sync_id) FROM taggings WHERE id > {ID_ONLY_LAST_ID}"
CONFORM_SCHEMA_SQL = """
SELECT id, email, name, CAST(NULL AS VARCHAR) AS phone, CAST(NULL AS DATE) AS promote_activated,
       CAST(NULL AS VARCHAR) AS school, CAST(NULL AS VARCHAR) AS school_region, CAST(NULL AS VARCHAR) AS grade,
       CAST(NULL AS VARCHAR) AS career, CAST(NULL AS VARCHAR) AS industry, CAST(NULL AS VARCHAR) AS banbie,
       CAST(NULL AS VARCHAR) AS remark, CAST(NULL AS DATE) AS created_at, updated_at
FROM users
"""
BATCH_HIGH_WATER_MARK_SQL = f"SELECT coalesce(max(id), 0) AS max_id, count(*) AS row_count FROM ({INCREMENTAL_EXTRACT_SQL})"
APPEND_VERSIONS_SQL = f"""
WITH b AS (
  SELECT u.* EXCLUDE (sync_id) FROM users_questions u JOIN (
    SELECT id, max(sync_id) AS _s FROM users_questions WHERE updated_at >= DATE '{APPEND_SINCE}' GROUP BY id
  ) l ON u.sync_id = l._s
)
SELECT (SELECT max(sync_id) FROM users_questions) + row_number() OVER (ORDER BY id NULLS LAST) AS sync_id, b.* FROM b
"""
UPSERT_BY_KEY_SQL = f"""
WITH t AS (SELECT u.* FROM users u JOIN (SELECT id, max(sync_id) AS _s FROM users
                                         WHERE updated_at < DATE '{UPSERT_SPLIT}' GROUP BY id) l ON u.sync_id = l._s),
     b AS (SELECT u.* FROM users u JOIN (SELECT id, max(sync_id) AS _s FROM users
                                         WHERE updated_at >= DATE '{UPSERT_SPLIT}' GROUP BY id) l ON u.sync_id = l._s)
SELECT * FROM b UNION ALL SELECT * FROM t WHERE id IS NULL OR id NOT IN (SELECT id FROM b WHERE id IS NOT NULL)
"""
CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'sync_id' AS key_column, CAST(sync_id AS VARCHAR) AS key_value, count(*) AS occurrences "
     f"FROM {t} WHERE sync_id IS NOT NULL GROUP BY sync_id HAVING count(*) > 1" for t in LOG_TABLES]
    + ["SELECT 'question_bank', 'id', id, count(*) FROM question_bank WHERE id IS NOT NULL GROUP BY id "
       "HAVING count(*) > 1"]
)
CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS child_table, '{fk}' AS fk_column, c.id AS child_id, c.{fk} AS fk_value FROM {_l(child)} c "
    f"WHERE c.{fk} IS NOT NULL AND c.{fk} NOT IN (SELECT id FROM {_l(parent)} p WHERE p.id IS NOT NULL)"
    for child, fk, parent in FOREIGN_KEYS
)
LOG_COMPACTION_SQL = f"SELECT * FROM {_l('users_questions')}"
