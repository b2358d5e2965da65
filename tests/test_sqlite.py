"""Reading SQLite tables: exact values, several tasks, and only the rows that a cursor lets pass."""

from __future__ import annotations

import datetime as dt
import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

import oracle
from strata.operators.incremental import extract_changed
from strata.plans.database import column_figures, load_database
from strata.plans.sync import run_feeds
from strata.schemas import LOG_SCHEMAS, type_name
from strata.sources.sqlite import SqliteReader, read_sqlite
from strata.sources.tables import read_table
from strata.sources.version_store import VersionStore

TABLES = ("users_papers", "answers", "taggings")


@pytest.fixture(scope="module")
def database(spark, data_dir, tmp_path_factory):
    """A database file with three of the odd tables, dates and decimals stored as text."""
    path = str(tmp_path_factory.mktemp("db") / "school's.sqlite")
    with closing(sqlite3.connect(path)) as db:
        for table in TABLES:
            schema = LOG_SCHEMAS[table]
            kinds = {f.name: type_name(f.dataType) for f in schema}
            db.execute(f"CREATE TABLE {table} ({', '.join(f'{n} {k if k != 'string' else 'TEXT'}' for n, k in kinds.items())})")
            rows = read_table(spark, f"{data_dir}/odd", table).select(
                *[F.col(n).cast("string") if k.startswith(("date", "decimal")) else F.col(n) for n, k in kinds.items()])
            db.executemany(f"INSERT INTO {table} VALUES ({', '.join('?' * len(kinds))})", map(tuple, rows.collect()))
        db.execute("CREATE TABLE no_rows (id BIGINT)")
        db.commit()
    return path


def test_rows_are_those_of_the_source(spark, odd, database):
    for table in TABLES:
        found = read_sqlite(spark, database, table, rows_per_task=200)
        want = read_table(spark, odd, table)
        assert found.dtypes == want.dtypes and found.rdd.getNumPartitions() > 1
        assert oracle.spark_rows(found) == oracle.spark_rows(want)
    assert read_sqlite(spark, database, "no_rows").count() == 0
    with pytest.raises(Exception, match="no table"):
        read_sqlite(spark, database, "missing").count()


@pytest.mark.parametrize(("last_id", "last_fetch"), [(300, dt.datetime(2022, 6, 30)), (300, None), (None, dt.datetime(2022, 6, 30)),
                                                     (300, dt.datetime(2022, 6, 30, 0, 0, 1))])
def test_only_new_or_changed_rows_leave_the_database(spark, odd, database, last_id, last_fetch):
    for table in TABLES:
        want = extract_changed(read_table(spark, odd, table), last_id, last_fetch)
        assert oracle.spark_rows(read_sqlite(spark, database, table, last_id, last_fetch)) == oracle.spark_rows(want)
        options = {"path": database, "table": table, "lastid": last_id, "lastfetch": last_fetch and last_fetch.isoformat(sep=" ")}
        reader = SqliteReader({k: v for k, v in options.items() if v is not None}, LOG_SCHEMAS[table])
        assert sum(batch.num_rows for part in reader.partitions() for batch in reader.read(part)) == want.count()


def test_the_copy_has_the_figures_of_the_source(spark, odd, database, tmp_path):
    found = load_database(spark, database, str(tmp_path / "copy"), TABLES)
    want = [r for table in TABLES for r in column_figures(read_table(spark, odd, table), table).collect()]
    assert sorted(found.collect()) == sorted(want)


def test_columns_are_counted_one_by_one(spark):
    rows = spark.createDataFrame([(1, "a"), (1, ""), (None, None), (2, "a ")], "n int, s string")
    for table, want in ((rows, {("t", "n", "int", 4, 1, 2), ("t", "s", "string", 4, 1, 3)}),
                        (rows.limit(0), {("t", "n", "int", 0, 0, 0), ("t", "s", "string", 0, 0, 0)})):
        found = column_figures(table, "t")
        assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()  # it would repeat every row for each column
        assert {tuple(r) for r in found.collect()} == want


def test_a_feed_reads_its_rows_from_a_database(spark, odd, database, tmp_path):
    names = {r["source_db"] for r in spark.read.parquet(f"{odd}/configuration.parquet").collect()}
    tables = set(TABLES)

    def reader(table: str):
        return read_sqlite(spark, database, table) if table in tables else read_table(spark, odd, table)

    stores = [VersionStore(spark, str(tmp_path / n)) for n in ("a", "b")]
    from_database = run_feeds(spark, odd, stores[0], sources=dict.fromkeys(names, reader))
    assert oracle.spark_rows(from_database) == oracle.spark_rows(run_feeds(spark, odd, stores[1]))
