"""Seeded draws of several different choices for every row, heavier choices more often.

The weight of a choice is the number of its tickets.  All tickets are numbered, those of one choice in a row, and a draw takes a
number.  Later draws count past the tickets of choices that the row has already, so nothing is drawn in vain, and a choice
is found by an equi-join on the number: no row is paired with all choices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import seeded_bucket
from strata.operators.sequence import sequenced
from strata.session import fresh_dir


def weighted_draws(rows: DataFrame, tickets: DataFrame, count: int, seed: str) -> DataFrame:
    """``rows`` with ``position`` (from 1) and ``choice``: up to ``count`` different choices each, in drawing order.

    ``rows`` has a text column ``key``, on which alone its draws depend; ``tickets(choice)`` has a row for each unit of weight.
    Every draw takes one of the choices that the row lacks, with a probability in proportion to weight.  A null choice is
    never drawn.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, "tickets")
    with sequenced(tickets.select("choice").where("choice is not null"), "choice", "number", start=-1) as numbered:
        numbered.write.parquet(path)
    numbered = spark.read.schema("choice string, number bigint").parquet(path)
    blocks = numbered.groupBy("choice").agg(F.min("number").alias("first"), F.count("*").alias("weight"))
    tickets = numbered.join(blocks, "choice").select("number", F.struct("first", "weight", "choice").alias("block"))
    totals = blocks.agg(F.count("*").alias("choices"), F.sum("weight").alias("tickets")).first()

    drawn = rows.select(F.struct("*").alias("row"), F.array().cast("array<struct<first:bigint,weight:bigint,choice:string>>").alias("drawn"))
    for position in range(1, min(count, totals["choices"]) + 1):
        left = F.lit(totals["tickets"]) - F.aggregate("drawn", F.lit(0).cast("bigint"), lambda held, block: held + block["weight"])
        number = F.aggregate(F.array_sort("drawn"), seeded_bucket(seed, F.concat("row.key", F.lit(f":{position}")), left),
                             lambda at, block: F.when(at >= block["first"], at + block["weight"]).otherwise(at))
        drawn = drawn.withColumn("number", number).join(tickets, "number").select(
            "row", F.concat("drawn", F.array("block")).alias("drawn"))
    return drawn.select("row", F.posexplode("drawn").alias("place", "block")).select(
        "row.*", (F.col("place") + 1).alias("position"), F.col("block.choice").alias("choice"))
