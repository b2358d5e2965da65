"""Names that are nearly the same, found without comparing all pairs.

Two names at most ``d`` edits apart become equal once up to ``d`` characters are deleted from each.  So every name is listed under
all that such deletions leave of it, and only names that meet there are compared.  Unlike a search by shared parts, this
doesn't pair all names that begin alike.  The list grows with the square of a name's length for names of 8 characters or more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import WHITE_SPACE, stripped

MAX_DISTANCE = 2
CHARACTERS_PER_EDIT = 5  # a pair may differ in one edit for every so many characters of its longer name


def compared_name(name: str | Column) -> Column:
    """A name in lower case, with single blanks between its words and none around them."""
    return F.lower(F.regexp_replace(stripped(name), WHITE_SPACE, " "))


def _without_one(names: DataFrame) -> DataFrame:
    """``names`` with each of its ``rest`` replaced by all that one deletion leaves of it."""
    places = names.withColumn("place", F.explode(F.sequence(F.lit(1), F.length("rest"))))
    shorter = F.concat(F.expr("substring(rest, 1, place - 1)"), F.expr("substring(rest, place + 1)"))
    return places.withColumn("rest", shorter).drop("place").distinct()


def similar_names(names: DataFrame) -> DataFrame:
    """``(label, name_a, name_b, distance)`` for pairs of different names of one label that are probably the same name.

    ``names`` has ``label`` and ``name``; repeated rows count once, null and blank names not at all.  ``distance`` counts the
    inserted, deleted or replaced characters between the names as ``compared_name`` gives them: at most ``MAX_DISTANCE``, and one
    for every ``CHARACTERS_PER_EDIT`` characters of the longer name.  ``name_a`` is the first in byte order.
    """
    names = names.select("label", "name", compared_name("name").alias("text")).where("text != ''").distinct()
    listed = rest = names.select("label", "text", F.col("text").alias("rest")).distinct()
    for edits in range(1, MAX_DISTANCE + 1):
        # The other name of a pair may be longer by all the edits.
        rest = _without_one(rest.where(F.length("text") >= CHARACTERS_PER_EDIT * edits - edits))
        listed = listed.unionByName(rest)
    listed = listed.select("label", "text", F.xxhash64("rest").alias("rest"))
    met = listed.join(listed.withColumnRenamed("text", "other"), ["label", "rest"]).where("text <= other").select(
        "label", "text", "other").distinct()
    allowed = F.least(F.lit(MAX_DISTANCE), F.floor(F.greatest(F.length("text"), F.length("other")) / CHARACTERS_PER_EDIT))
    pairs = met.withColumn("distance", F.levenshtein("text", "other")).where(F.col("distance") <= allowed)
    pairs = pairs.join(names.withColumnRenamed("name", "a"), ["label", "text"]).join(
        names.select("label", F.col("text").alias("other"), F.col("name").alias("b")), ["label", "other"])
    return pairs.where("text != other or a < b").select("label", F.least("a", "b").alias("name_a"), F.greatest("a", "b").alias("name_b"),
                                                        "distance")
