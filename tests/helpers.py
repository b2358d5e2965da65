"""Building small version logs for tests from a few hand-written rows."""

from __future__ import annotations

import datetime as dt

from strata.plans import education as edu
from strata.schemas import LOG_SCHEMAS, LOG_TABLES


def log(spark, table: str, rows: list[dict]):
    """A version log of ``table`` from dict rows; unspecified columns are NULL, sync_ids default to 1, 2, ..."""
    schema = LOG_SCHEMAS[table]
    data = []
    for i, row in enumerate(rows, start=1):
        row = {"sync_id": i, **row}
        data.append(tuple(row.get(f.name) for f in schema.fields))
    return spark.createDataFrame(data, schema)


def sources(spark, **tables) -> edu.Sources:
    """Education sources with the given logs; every other log is empty."""
    return edu.Sources(**{t: log(spark, t, tables.get(t, [])) for t in LOG_TABLES})


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def shuffled_rows(df) -> int:
    """Rows that ``df`` sends through shuffles, as its executed plan counts them."""
    df.collect()

    def walk(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(node.plan())
        written = node.metrics().get("shuffleRecordsWritten")
        below = [node.children().apply(i) for i in range(node.children().size())]
        return (written.get().value() if written.isDefined() else 0) + sum(map(walk, below))

    return walk(df._jdf.queryExecution().executedPlan())
