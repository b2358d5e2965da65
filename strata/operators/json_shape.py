"""The shape of JSON held as text: which members occur, with which types, and in how many rows.

Values are unfolded level by level.  A member outside arrays has one value a row, so it is counted where it is read; only values
within arrays are first reduced to one of each type a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import variant_kind
from strata.session import accept_repeated_members, shared_root


def json_shape(rows: DataFrame, column: str, key: str) -> DataFrame:
    """``(path, type, row_count)`` of all values in a column of JSON text, where ``key`` is unique and never null.

    ``path`` lists the member names that lead to a value, ``*`` standing for any place in an array; it is empty for the whole.
    ``type`` is object, array, string, number, boolean or null.  Text that isn't valid JSON only counts as ``invalid``, null as
    ``absent``.  Of repeated members the last counts.
    """
    spark = rows.sparkSession
    shared_root(spark)  # checkpoints need a folder
    accept_repeated_members(spark)
    value = F.try_parse_json(F.col(column))
    level = rows.select(F.col(key).alias("key"), F.array().cast("array<string>").alias("path"), value.alias("value"), F.lit(False).alias("listed"),
                        F.when(F.col(column).isNull(), "absent").otherwise(F.coalesce(variant_kind(value), F.lit("invalid"))).alias("type"))
    counts = []
    while True:
        single = level.where("not listed").groupBy("path", "type").agg(F.count("*").alias("row_count"))
        listed = level.where("listed").select("key", "path", "type").distinct().groupBy("path", "type").agg(F.count("*").alias("row_count"))
        counts.append(single.unionByName(listed).checkpoint())
        inner = level.where("type in ('object', 'array')")
        inner = inner.lateralJoin(spark.tvf.variant_explode(F.col("value").outer()).toDF("pos", "name", "member"))
        level = inner.select("key", F.array_append("path", F.coalesce("name", F.lit("*"))).alias("path"), F.col("member").alias("value"),
                             (F.col("listed") | F.col("name").isNull()).alias("listed"), variant_kind(F.col("member")).alias("type")).checkpoint()
        if level.isEmpty():
            return reduce(DataFrame.unionByName, counts).groupBy("path", "type").agg(F.sum("row_count").alias("row_count"))
