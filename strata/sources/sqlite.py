"""Reading tables of SQLite databases, which are files and need no server.

A table is split into ranges of its row numbers, one task each.  A sync cursor goes along with the query, so rows that the sync
already has never leave the database.  A database may also be a folder of files that each hold a part of its tables.  Every
executor opens the files itself, so on a cluster they lie on storage that is mounted everywhere.
"""

from __future__ import annotations

import datetime as dt
import os
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_type

ROWS_PER_TASK = 1_000_000
ROWS_PER_BATCH = 10_000


def _open(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(f"file:{quote(path)}?mode=ro", uri=True))


def _name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _columns(path: str, table: str) -> list[tuple[str, str]]:
    with _open(path) as db:
        return db.execute("SELECT name, type FROM pragma_table_info(?)", (table,)).fetchall()


def _files(path: str, table: str) -> list[str]:
    """The files that hold the table or a part of it."""
    paths = sorted(e.path for e in os.scandir(path) if e.name.endswith(".sqlite")) if os.path.isdir(path) else [path]
    found = [p for p in paths if _columns(p, table)]
    if not found:
        raise ValueError(f"no table {table!r} in {path}")
    return found


@dataclass
class RowRange(InputPartition):
    path: str
    first: int
    last: int


class SqliteReader(DataSourceReader):
    """Reads the rows of one table that are new or changed since a cursor, or all of them."""

    def __init__(self, options: dict[str, str], schema: T.StructType) -> None:
        self.path, self.table, self.schema = options["path"], options["table"], schema
        self.rows = int(options.get("rowspertask", ROWS_PER_TASK))
        self.condition, self.values = self._cursor(options.get("lastid"), options.get("lastfetch"))

    def _cursor(self, last_id: str | None, last_fetch: str | None) -> tuple[str, list]:
        """An open part of the cursor lets every row pass; a table without ``updated_at`` is read by id alone."""
        dated = "updated_at" in [name for name, _ in _columns(_files(self.path, self.table)[0], self.table)]
        if last_id is None or (dated and last_fetch is None):
            return "", []
        if not dated:
            return " AND id > ?", [int(last_id)]
        return " AND (id > ? OR updated_at || ' 00:00:00' > ?)", [int(last_id), last_fetch]

    def partitions(self) -> list[RowRange]:
        out = []
        for path in _files(self.path, self.table):
            with _open(path) as db:
                first, last = db.execute(f"SELECT min(rowid), max(rowid) FROM {_name(self.table)}").fetchone()
            if first is not None:
                out += [RowRange(path, start, min(start + self.rows - 1, last)) for start in range(first, last + 1, self.rows)]
        # A table without rows still needs a task, which finds none.
        return out or [RowRange(_files(self.path, self.table)[0], 0, -1)]

    def read(self, partition: RowRange) -> Iterator[pa.RecordBatch]:
        names = [field.name for field in self.schema]
        kinds = [to_arrow_type(field.dataType) for field in self.schema]
        query = (f"SELECT {', '.join(map(_name, names))} FROM {_name(self.table)} "
                 f"WHERE rowid BETWEEN ? AND ?{self.condition}")
        with _open(partition.path) as db:
            found = db.execute(query, [partition.first, partition.last, *self.values])
            while rows := found.fetchmany(ROWS_PER_BATCH):
                columns = [pa.array(column).cast(kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)


class SqliteSource(DataSource):
    """Options: ``path``, ``table`` and, for a part of the rows, ``lastId`` and ``lastFetch``; ``rowsPerTask`` sets the split."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> str:
        """The declared types, which name Spark's; dates and decimals are stored as text, which keeps them exact."""
        path, table = self.options["path"], self.options["table"]
        fields = _columns(_files(path, table)[0], table)
        return ", ".join(f"`{name}` {'string' if kind.upper() == 'TEXT' else kind}" for name, kind in fields)

    def reader(self, schema: T.StructType) -> SqliteReader:
        return SqliteReader(dict(self.options), schema)


def read_sqlite(spark: SparkSession, path: str, table: str, last_id: int | None = None, last_fetch: dt.datetime | None = None,
                rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """A table of the database at ``path``, or its rows that are new or changed since a cursor, as ``extract_changed`` keeps them."""
    spark.dataSource.register(SqliteSource)
    reader = spark.read.format("sqlite").option("table", table).option("rowsPerTask", rows_per_task)
    if last_id is not None:
        reader = reader.option("lastId", last_id)
    if last_fetch is not None:
        reader = reader.option("lastFetch", last_fetch.isoformat(sep=" "))
    return reader.load(path.removeprefix("file:"))
