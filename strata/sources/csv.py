"""Headed CSV hand-off that round-trips text exactly.

Spark's defaults trim white space, escape with a backslash and read an empty quoted
field as NULL.  Here fields are quoted and escaped with a double quote, white space is
kept, NULL is written as an empty unquoted field and the empty string as ``""``; the
reader takes a random text as ``nullValue``, so only the unquoted empty field becomes
NULL, and ``multiLine`` so quoted newlines (LF or CR LF) stay inside their field.
Multi-line files cannot be split, so files have a bounded number of rows.  NUL
characters are not supported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.incremental import conform

ROWS_PER_FILE = 1_000_000

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "lineSep": "\n",
}
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a headed CSV folder, replacing any previous one; returns the rows written."""
    rows = Observation()
    counted = df.observe(rows, F.count(F.lit(1)).alias("n"))
    counted.write.options(**WRITE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).mode("overwrite").csv(path)
    return rows.get["n"]


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV folder as text, columns named by the header.

    With ``schema``, columns are matched by name: missing ones are NULL, unknown ones
    dropped and values cast to the declared types.
    """
    df = spark.read.options(**READ_OPTIONS, nullValue=uuid.uuid4().hex).csv(path)
    return df if schema is None else conform(df, schema)
