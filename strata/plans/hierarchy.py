"""The external question bank as a hierarchy: TextBook -> Chapter -> SubChapter -> Concept -> Question.

Each bank row files one question under a catalogue path.  Level names are cumulative
(``version-textbook``, then ``-chapter``, then ``-subchapter``); concepts are named by
the knowledge point alone, so one concept can sit under many subchapters and the
hierarchy is a DAG.  A row with a NULL in any of its nine fields contributes nothing.
Names are used exactly, so a part containing the separator can make two paths share
a name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import path_name, seeded_bucket
from strata.operators.graph import Direct, Graph, element_counts, merge_edges, merge_nodes
from strata.operators.sequence import with_sequence
from strata.schemas import QUESTION_BANK_COLUMNS
from strata.session import fresh_dir
from strata.sources.graph_store import GraphStore
from strata.sources.tables import read_table

LEVELS = ("TextBook", "Chapter", "SubChapter", "Concept")
BANK_QUESTION_PROPS = ("id", "content", "question_type", "difficulty")
HIERARCHY_EDGES = (  # edge type, source level, target level
    ("chapters", "TextBook", "Chapter"),
    ("subchapters", "Chapter", "SubChapter"),
    ("concepts", "SubChapter", "Concept"),
    ("questions", "Concept", "Question"),
)


def filed_rows(bank: DataFrame, sep: str = "-") -> DataFrame:
    """Qualifying bank rows with their level names: tb, ch, sc (cumulative paths) and kp (concept)."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in QUESTION_BANK_COLUMNS])
    tb = path_name("textbook_version", "textbook", sep=sep)
    rows = bank.where(complete).select(
        "id", F.col("problem").alias("content"), "question_type", "difficulty",
        tb.alias("tb"), F.col("chapter"), F.col("subchapter"), F.col("knowledge_point").alias("kp"),
    )
    rows = rows.withColumn("ch", path_name("tb", "chapter", sep=sep))
    rows = rows.withColumn("sc", path_name("ch", "subchapter", sep=sep))
    return rows.select("id", "content", "question_type", "difficulty", "tb", "ch", "sc", "kp")


_LEVEL_COLUMN = {"TextBook": "tb", "Chapter": "ch", "SubChapter": "sc", "Concept": "kp"}


def _endpoint(level: str) -> Direct:
    if level == "Question":
        return Direct("Question", BANK_QUESTION_PROPS, "id")
    col = _LEVEL_COLUMN[level]
    return Direct(level, ("name",), col, columns=(col,))


def load_bank_nodes(graph: Graph, bank: DataFrame, sep: str = "-") -> Graph:
    """Merge the bank's TextBook, Chapter, SubChapter, Concept and Question nodes."""
    rows = filed_rows(bank, sep)
    for level in LEVELS:
        graph = merge_nodes(graph, level, rows.select(F.col(_LEVEL_COLUMN[level]).alias("name")), ("name",))
    return merge_nodes(graph, "Question", rows, BANK_QUESTION_PROPS)


def load_bank_edges(graph: Graph, bank: DataFrame, sep: str = "-") -> Graph:
    """Merge the four level edges; both endpoints are computed from the row, so no lookup is needed."""
    rows = filed_rows(bank, sep)
    for etype, src, dst in HIERARCHY_EDGES:
        graph = merge_edges(graph, etype, rows, _endpoint(src), _endpoint(dst))
    return graph


def load_bank(graph: Graph, bank: DataFrame, sep: str = "-") -> Graph:
    """Merge the bank's hierarchy nodes, its Question nodes and the four level edges into ``graph``."""
    return load_bank_edges(load_bank_nodes(graph, bank, sep), bank, sep)


def bank_graph(spark: SparkSession, root: str, graph: Graph | None = None) -> Graph:
    return load_bank(graph or Graph(), read_table(spark, root, "question_bank"))


# --- jobs -----------------------------------------------------------------------------------------


def hierarchy_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (label, name) of the TextBook, Chapter, SubChapter and Concept nodes."""
    graph = bank_graph(spark, root)
    return reduce(DataFrame.unionByName,
                  [graph.nodes[level].select(F.lit(level).alias("label"), "name") for level in LEVELS])


def bank_question_nodes(spark: SparkSession, root: str) -> DataFrame:
    """Question nodes of the bank: one per distinct (id, content, question_type, difficulty)."""
    return bank_graph(spark, root).nodes["Question"].select(*BANK_QUESTION_PROPS)


def hierarchy_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges between adjacent levels, named by their endpoints (question id for Question targets)."""
    graph = bank_graph(spark, root)
    return reduce(DataFrame.unionByName, [
        graph.edges[etype].select(F.lit(etype).alias("edge_type"), F.col("src_key").alias("src"),
                                  F.col("dst_key").alias("dst"))
        for etype, _, _ in HIERARCHY_EDGES
    ])


def hierarchy_question_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct catalogue path a bank question was filed under."""
    rows = filed_rows(read_table(spark, root, "question_bank"))
    return rows.select(F.col("id").alias("question_id"), "content", F.col("tb").alias("textbook"),
                       F.col("ch").alias("chapter"), F.col("sc").alias("subchapter"),
                       F.col("kp").alias("concept")).distinct()


def question_bank_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct bank lines, flagging ids that carry more than one distinct line."""
    distinct = read_table(spark, root, "question_bank").select(*QUESTION_BANK_COLUMNS).distinct()
    conflicts = (distinct.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
                 .where("_n > 1").select("id", F.lit(True).alias("_conflict")))
    joined = distinct.join(conflicts, "id", "left")
    return joined.select(*QUESTION_BANK_COLUMNS, F.coalesce("_conflict", F.lit(False)).alias("id_conflict"))


def concept_question_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per concept: distinct parent subchapters and distinct bank questions filed under it."""
    graph = bank_graph(spark, root)
    parents = graph.edges["concepts"].groupBy(F.col("dst").alias("vid")).agg(
        F.countDistinct("src").alias("subchapters"))
    questions = graph.edges["questions"].groupBy(F.col("src").alias("vid")).agg(
        F.countDistinct("dst").alias("questions"))
    concepts = graph.nodes["Concept"].select("vid", F.col("name").alias("concept"))
    return (concepts.join(parents, "vid", "left").join(questions, "vid", "left")
            .select("concept", F.coalesce("subchapters", F.lit(0)).cast("bigint").alias("subchapters"),
                    F.coalesce("questions", F.lit(0)).cast("bigint").alias("questions")))


def _reach(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend (origin, node) pairs by one forward edge, keeping distinct pairs."""
    return pairs.join(edges.select(F.col("src").alias("node"), F.col("dst").alias("_next")), "node") \
        .select("origin", F.col("_next").alias("node")).distinct()


def _question_counts(concepts: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct questions below each origin of the (origin, node) pairs ``concepts``.

    Most questions are filed under one concept and can't be met twice, so their counts per concept add up.  Only
    questions under several concepts are paired with the origins.
    """
    filed = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("concepts"), F.min("src").alias("node"))
    alone = filed.where("concepts = 1").groupBy("node").agg(F.count(F.lit(1)).alias("questions"))
    shared = edges.join(filed.where("concepts > 1").select("dst"), "dst", "left_semi")
    parts = concepts.join(alone, "node").select("origin", "questions").unionByName(
        _reach(concepts, shared).select("origin", F.lit(1).cast("bigint").alias("questions")))
    return parts.groupBy("origin").agg(F.sum("questions").alias("questions"))


def textbook_outline_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per textbook: distinct chapters, subchapters, concepts and questions reachable by forward edges."""
    graph = bank_graph(spark, root)
    chapters = graph.edges["chapters"].select(F.col("src").alias("origin"), F.col("dst").alias("node")).distinct()
    subchapters = _reach(chapters, graph.edges["subchapters"])
    concepts = _reach(subchapters, graph.edges["concepts"])
    counts = [
        level.groupBy("origin").agg(F.count(F.lit(1)).alias(name))
        for level, name in ((chapters, "chapters"), (subchapters, "subchapters"), (concepts, "concepts"))
    ]
    counts.append(_question_counts(concepts, graph.edges["questions"]))
    books = graph.nodes["TextBook"].select(F.col("vid").alias("origin"), F.col("name").alias("textbook"))
    out = reduce(lambda a, b: a.join(b, "origin", "left"), counts, books)
    return out.select("textbook", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("chapters", "subchapters", "concepts", "questions")])


QUESTIONS_PER_LOT = 10_000


def _below_concepts(filed: DataFrame, above: DataFrame) -> DataFrame:
    """``(label, ancestor, node, depth)`` of every question, from ``filed(concept, question)`` and the concepts' ``above``.

    Most questions are filed under one concept and meet each ancestor once, so only pairs of the others are compared.
    The pairs far outnumber both inputs, so the questions of a common concept are dealt in lots, which go to several tasks.
    """
    rows = filed.groupBy("question").agg(F.collect_set("concept").alias("concepts")).select(
        "question", (F.size("concepts") > 1).alias("shared"), F.explode("concepts").alias("concept"))
    lots = rows.groupBy("concept").agg(F.ceil(F.count(F.lit(1)) / QUESTIONS_PER_LOT).cast("int").alias("lots"))
    questions = rows.join(lots, "concept").withColumn("lot", F.pmod(F.hash("question"), F.col("lots"))).drop("lots")
    above = above.withColumnRenamed("node", "concept").join(lots, "concept").withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))).drop("lots")

    def pairs(part: DataFrame) -> DataFrame:
        return part.join(above, ["concept", "lot"]).select("label", "ancestor", F.col("question").alias("node"),
                                                           (F.col("depth") + 1).alias("depth"))

    return pairs(questions.where(~F.col("shared"))).unionByName(pairs(questions.where("shared")).distinct())


def hierarchy_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every (ancestor, descendant) pair joined by a forward path, with its depth.

    The levels are fixed, so the ancestors of each level come from those of the level above by one equi-join; no
    iteration to a fixpoint is needed.  Edges carry the names of their ends, by which all nodes are told apart here.
    """
    graph = bank_graph(spark, root)
    parts, above = [], None  # above: label, ancestor, node, depth, with every node as its own ancestor at depth 0
    for etype, src, dst in HIERARCHY_EDGES:
        edges = graph.edges[etype].select(F.col("src_key").alias("node"), F.col("dst_key").alias("_next")).distinct()
        own = edges.select(F.lit(src).alias("label"), F.col("node").alias("ancestor"), "node", F.lit(0).alias("depth")).distinct()
        above = own if above is None else above.unionByName(own)
        if dst == "Question":
            above = _below_concepts(edges.toDF("concept", "question"), above)
        else:
            above = edges.join(above, "node").select("label", "ancestor", F.col("_next").alias("node"),
                                                     (F.col("depth") + 1).alias("depth")).distinct()
        parts.append(above.select(F.col("label").alias("ancestor_label"), "ancestor", F.lit(dst).alias("descendant_label"),
                                  F.col("node").alias("descendant"), "depth"))
    return reduce(DataFrame.unionByName, parts)


def question_bank_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge the bank into the stored graph and count the stored elements per label and edge type."""
    store = GraphStore(spark, store_root or fresh_dir(spark, "bank"))
    store.write(load_bank_nodes(store.read(), read_table(spark, root, "question_bank")))
    store.write(load_bank_edges(store.read(), read_table(spark, root, "question_bank")))
    return element_counts(store.read())


ASSIGNMENT_SEED = "17"


def assign_concepts(questions: DataFrame, concepts: DataFrame, seed: str = ASSIGNMENT_SEED) -> DataFrame:
    """Give every question key one reproducible pseudo-random concept.

    ``questions`` has a text column ``key``; ``concepts`` a column ``concept``.
    Concepts are numbered 0..n-1 in byte order with a distributed dense rank; each
    question picks number ``seeded_bucket(seed, key, n)`` and an equi-join on that
    number fetches the name.  No candidate list is collected anywhere.
    """
    names = concepts.select("concept").distinct()
    numbered = with_sequence(names, "concept", "_number", start=-1)
    n = numbered.count()
    if n == 0:
        return questions.select("key", F.lit(None).cast("string").alias("concept")).limit(0)
    picks = questions.withColumn("_number", seeded_bucket(seed, "key", F.lit(n)))
    return picks.join(numbered, "_number").drop("_number")


# --- the same results stated in SQL (DuckDB), used by the tests --------------------------------------

FILED_SQL = """(
  SELECT id, problem AS content, question_type, difficulty,
         textbook_version || '-' || textbook AS tb,
         textbook_version || '-' || textbook || '-' || chapter AS ch,
         textbook_version || '-' || textbook || '-' || chapter || '-' || subchapter AS sc,
         knowledge_point AS kp
  FROM question_bank
  WHERE id IS NOT NULL AND textbook_version IS NOT NULL AND textbook IS NOT NULL AND chapter IS NOT NULL
    AND subchapter IS NOT NULL AND knowledge_point IS NOT NULL AND problem IS NOT NULL
    AND question_type IS NOT NULL AND difficulty IS NOT NULL
)"""
HIERARCHY_NODES_SQL = f"""
SELECT DISTINCT 'TextBook' AS label, tb AS name FROM {FILED_SQL}
UNION SELECT DISTINCT 'Chapter', ch FROM {FILED_SQL}
UNION SELECT DISTINCT 'SubChapter', sc FROM {FILED_SQL}
UNION SELECT DISTINCT 'Concept', kp FROM {FILED_SQL}
"""
BANK_QUESTION_NODES_SQL = f"SELECT DISTINCT id, content, question_type, difficulty FROM {FILED_SQL}"
HIERARCHY_EDGES_SQL = f"""
SELECT DISTINCT 'chapters' AS edge_type, tb AS src, ch AS dst FROM {FILED_SQL}
UNION ALL SELECT DISTINCT 'subchapters', ch, sc FROM {FILED_SQL}
UNION ALL SELECT DISTINCT 'concepts', sc, kp FROM {FILED_SQL}
UNION ALL SELECT 'questions', kp, id FROM (SELECT DISTINCT kp, id, content, question_type, difficulty FROM {FILED_SQL})
"""
HIERARCHY_QUESTION_PATHS_SQL = f"""
SELECT DISTINCT id AS question_id, content, tb AS textbook, ch AS chapter, sc AS subchapter, kp AS concept
FROM {FILED_SQL}
"""
QUESTION_BANK_DEDUP_SQL = """
WITH d AS (SELECT DISTINCT * FROM question_bank)
SELECT d.*, coalesce(c.n > 1, false) AS id_conflict
FROM d LEFT JOIN (SELECT id, count(*) AS n FROM d WHERE id IS NOT NULL GROUP BY id) c ON c.id = d.id
"""
CONCEPT_QUESTION_COUNTS_SQL = f"""
SELECT kp AS concept, count(DISTINCT sc) AS subchapters,
       count(DISTINCT (id, content, question_type, difficulty)) AS questions
FROM {FILED_SQL} GROUP BY kp
"""
TEXTBOOK_OUTLINE_COUNTS_SQL = f"""
WITH f AS {FILED_SQL},
tc AS (SELECT DISTINCT tb, ch FROM f),
ts AS (SELECT DISTINCT tc.tb, e.sc FROM tc JOIN (SELECT DISTINCT ch, sc FROM f) e ON e.ch = tc.ch),
tk AS (SELECT DISTINCT ts.tb, e.kp FROM ts JOIN (SELECT DISTINCT sc, kp FROM f) e ON e.sc = ts.sc),
tq AS (SELECT DISTINCT tk.tb, e.id, e.content, e.question_type, e.difficulty FROM tk
       JOIN (SELECT DISTINCT kp, id, content, question_type, difficulty FROM f) e ON e.kp = tk.kp)
SELECT b.tb AS textbook,
       (SELECT count(*) FROM tc WHERE tc.tb = b.tb) AS chapters,
       (SELECT count(*) FROM ts WHERE ts.tb = b.tb) AS subchapters,
       (SELECT count(*) FROM tk WHERE tk.tb = b.tb) AS concepts,
       (SELECT count(*) FROM tq WHERE tq.tb = b.tb) AS questions
FROM (SELECT DISTINCT tb FROM f) b
"""
HIERARCHY_CLOSURE_SQL = f"""
WITH f AS {FILED_SQL},
e1 AS (SELECT DISTINCT tb, ch FROM f), e2 AS (SELECT DISTINCT ch, sc FROM f),
e3 AS (SELECT DISTINCT sc, kp FROM f), e4 AS (SELECT DISTINCT kp, id FROM f)
SELECT DISTINCT 'TextBook' AS ancestor_label, e1.tb AS ancestor, 'Chapter' AS descendant_label, e1.ch AS descendant,
       1 AS depth FROM e1
UNION SELECT 'Chapter', ch, 'SubChapter', sc, 1 FROM e2
UNION SELECT 'SubChapter', sc, 'Concept', kp, 1 FROM e3
UNION SELECT 'Concept', kp, 'Question', id, 1 FROM e4
UNION SELECT 'TextBook', e1.tb, 'SubChapter', e2.sc, 2 FROM e1 JOIN e2 ON e1.ch = e2.ch
UNION SELECT 'Chapter', e2.ch, 'Concept', e3.kp, 2 FROM e2 JOIN e3 ON e2.sc = e3.sc
UNION SELECT 'SubChapter', e3.sc, 'Question', e4.id, 2 FROM e3 JOIN e4 ON e3.kp = e4.kp
UNION SELECT 'TextBook', e1.tb, 'Concept', e3.kp, 3 FROM e1 JOIN e2 ON e1.ch = e2.ch JOIN e3 ON e2.sc = e3.sc
UNION SELECT 'Chapter', e2.ch, 'Question', e4.id, 3 FROM e2 JOIN e3 ON e2.sc = e3.sc JOIN e4 ON e3.kp = e4.kp
UNION SELECT 'TextBook', e1.tb, 'Question', e4.id, 4
  FROM e1 JOIN e2 ON e1.ch = e2.ch JOIN e3 ON e2.sc = e3.sc JOIN e4 ON e3.kp = e4.kp
"""
QUESTION_BANK_LOAD_SQL = f"""
WITH f AS {FILED_SQL}
SELECT 'TextBook' AS element, 'node' AS kind, count(DISTINCT tb) AS count FROM f
UNION ALL SELECT 'Chapter', 'node', count(DISTINCT ch) FROM f
UNION ALL SELECT 'SubChapter', 'node', count(DISTINCT sc) FROM f
UNION ALL SELECT 'Concept', 'node', count(DISTINCT kp) FROM f
UNION ALL SELECT 'Question', 'node', count(DISTINCT (id, content, question_type, difficulty)) FROM f
UNION ALL SELECT 'chapters', 'edge', count(DISTINCT (tb, ch)) FROM f
UNION ALL SELECT 'subchapters', 'edge', count(DISTINCT (ch, sc)) FROM f
UNION ALL SELECT 'concepts', 'edge', count(DISTINCT (sc, kp)) FROM f
UNION ALL SELECT 'questions', 'edge', count(DISTINCT (kp, id, content, question_type, difficulty)) FROM f
"""
