"""Laws that hold for any input: idempotence, partition independence, and brute-force agreement."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import oracle
from strata.operators import pairs
from strata.operators.components import connected_components
from strata.operators.graph import Graph, merge_nodes
from strata.operators.pairs import shared_item_pairs
from strata.operators.sequence import with_sequence
from strata.operators.snapshot import latest
from strata.plans import estimates, graph_jobs, traversal
from strata.plans.estimates import sample_rows

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
small_ids = st.one_of(st.none(), st.integers(min_value=-3, max_value=6))


@SETTINGS
@given(st.lists(st.tuples(small_ids, st.text(max_size=3)), max_size=25), st.integers(1, 5))
def test_latest_is_idempotent_and_partition_independent(spark, rows, parts):
    data = [(i + 1, key, text) for i, (key, text) in enumerate(rows)]
    df = spark.createDataFrame(data, "sync_id long, id long, v string")
    once = Counter(latest(df.repartition(parts)).collect())
    assert once == Counter(latest(df.coalesce(1)).collect())
    assert once == Counter(latest(latest(df)).collect())
    assert len(once) == len({key for _, key, _ in data})


@SETTINGS
@given(st.lists(small_ids, max_size=40), st.integers(1, 6), st.integers(0, 100))
def test_sequence_is_dense_ordered_and_partition_independent(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    got = sorted((r["seq"], r["id"]) for r in with_sequence(df.repartition(parts), "id", "seq", start=start,
                                                            num_partitions=parts).collect())
    assert [s for s, _ in got] == list(range(start + 1, start + len(keys) + 1))
    order = [k for _, k in got]
    assert order == sorted(keys, key=lambda k: (k is None, k if k is not None else 0))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["1", "2"]), st.sampled_from(["a", "b", None])), max_size=12))
def test_merging_twice_equals_merging_once(spark, rows):
    df = spark.createDataFrame(rows, "id string, name string")
    once = merge_nodes(Graph(), "N", df, ("id", "name"))
    twice = merge_nodes(once, "N", df, ("id", "name"))
    assert Counter(once.nodes["N"].collect()) == Counter(twice.nodes["N"].collect())


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: min(y for y in parent if find(y) == find(x)) for x in parent}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "u long, v long")
    got = {r["vertex"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 8), st.integers(0, 6)), max_size=60), st.integers(1, 4))
def test_shared_item_pairs_match_brute_force(spark, rows, t):
    df = spark.createDataFrame(rows, "e long, i long")
    items = {}
    for e, i in rows:
        items.setdefault(e, set()).add(i)
    want = {(a, b, len(items[a] & items[b])) for a in items for b in items
            if a < b and len(items[a] & items[b]) >= t}
    got = {tuple(r) for r in shared_item_pairs(df, "e", "i", t).collect()}
    assert got == want


def test_shared_item_pairs_are_counted_in_blocks_without_joining_pairs(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ENTITIES_PER_BLOCK", 5)
    items = {f"e{e:02}": {i for i in range(12) if (e * 7 + i * i) % 5 < 3} for e in range(23)}
    df = spark.createDataFrame([(e, i) for e in items for i in items[e]] * 2 + [(None, 1), ("e00", None)], "e string, i long")
    found = shared_item_pairs(df, "e", "i", 4)
    want = {(a, b, len(items[a] & items[b])) for a in items for b in items if a < b and len(items[a] & items[b]) >= 4}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_components_query_agrees_with_union_find(spark, sf001):
    users_papers = spark.read.parquet(f"{sf001}/users_papers.parquet")
    up = latest(users_papers).where("user_id IS NOT NULL AND paper_id IS NOT NULL").collect()
    labels = _union_find([(("u", r["user_id"]), ("p", r["paper_id"])) for r in up])
    smallest = {}
    for (kind, uid), root in labels.items():
        if kind == "u":
            smallest[root] = min(smallest.get(root, uid), uid)
    want = {uid: smallest[labels[("u", uid)]] for (kind, uid) in labels if kind == "u"}
    got = {r["user_id"]: r["component"] for r in traversal.user_paper_components(spark, sf001).collect()}
    assert got == want


def test_k_hop_agrees_with_breadth_first_search(spark, sf001):
    src = traversal.edu.Sources.read(spark, sf001)
    graph = Graph()
    for load in (traversal.edu.load_users, traversal.edu.load_schools, traversal.edu.load_papers,
                 traversal.edu.load_questions, traversal.edu.load_study_at, traversal.edu.load_takes,
                 traversal.edu.load_answers):
        graph = load(graph, src)
    label_of, adjacency = {}, {}
    for label, nodes in graph.nodes.items():
        for r in nodes.select("vid", "id").collect():
            label_of[r["vid"]] = (label, r["id"])
    for t in ("study_at", "takes", "answers"):
        for r in graph.edges[t].select("src", "dst").collect():
            adjacency.setdefault(r["src"], set()).add(r["dst"])
            adjacency.setdefault(r["dst"], set()).add(r["src"])
    start = [v for v, (label, i) in label_of.items() if label == "User" and i == traversal.K_HOP_START_ID]
    hops = {v: 0 for v in start}
    frontier = list(start)
    for h in (1, 2):
        frontier = [n for v in frontier for n in adjacency.get(v, ()) if n not in hops]
        for n in frontier:
            hops.setdefault(n, h)
    want = {}
    for v, h in hops.items():
        key = label_of[v]
        want[key] = min(want.get(key, h), h)
    got = {(r["label"], r["node_id"]): r["hops"] for r in traversal.k_hop_neighbors(spark, sf001).collect()}
    assert got == want


def test_approximate_distinct_students_within_bound(spark, sf001):
    got = {r["paper_id"]: r["students"] for r in estimates.approx_distinct_students_per_paper(spark, sf001).collect()}
    exact = oracle.duck(sf001).execute(estimates.APPROX_DISTINCT_STUDENTS_EXACT_SQL).fetchall()
    want = dict(exact)
    assert set(got) == set(want)
    for paper, n in want.items():
        assert abs(got[paper] - n) <= max(0.05 * n, 2)


def test_approximate_quantiles_within_rank_bound(spark, sf001):
    from strata.plans.snapshots import latest_sql

    rows = oracle.duck(sf001).execute(
        f"SELECT paper_id, score FROM {latest_sql('users_papers')} WHERE paper_id IS NOT NULL AND score IS NOT NULL"
    ).fetchall()
    scores = {}
    for paper, score in rows:
        scores.setdefault(paper, []).append(score)
    got = {r["paper_id"]: (r["p50"], r["p90"]) for r in estimates.approx_score_quantiles(spark, sf001).collect()}
    assert set(got) == set(scores)
    for paper, values in scores.items():
        values.sort()
        n = len(values)
        for q, value in zip((0.5, 0.9), got[paper]):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sample_is_reproducible_uniform_and_seeded(spark, sf001):
    population = latest(spark.read.parquet(f"{sf001}/users_questions.parquet"))
    n = population.count()
    one = sample_rows(population, 0.01, 1)
    assert Counter(one.collect()) == Counter(sample_rows(population.repartition(7), 0.01, 1).collect())
    k = one.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    other = sample_rows(population, 0.01, 2)
    assert set(r["sync_id"] for r in one.collect()) != set(r["sync_id"] for r in other.collect())
    assert one.exceptAll(population).count() == 0


def test_concept_assignment_repeats_across_runs(spark, sf001):
    a = Counter(graph_jobs.concept_assignment(spark, sf001).collect())
    b = Counter(graph_jobs.concept_assignment(spark, sf001).collect())
    assert a == b


@SETTINGS
@given(st.lists(st.sampled_from([1, 1, 1, 2, 3, None]), max_size=30), st.integers(1, 4))
def test_neighbour_join_equals_lag_and_lead(spark, keys, parts):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from strata.operators.sequence import with_neighbour

    df = spark.createDataFrame([(k, i + 1, f"v{i}") for i, k in enumerate(keys)], "id long, sync_id long, v string")
    w = Window.partitionBy("id").orderBy("sync_id")
    want = {(r["sync_id"], r["p"], r["n"]) for r in
            df.select("sync_id", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()}
    prev = with_neighbour(df.repartition(parts), "id", "sync_id", ["v"], -1, "p_")
    both = with_neighbour(prev, "id", "sync_id", ["v"], 1, "n_")
    got = {(r["sync_id"], r["p_v"], r["n_v"]) for r in both.collect()}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",),
                                                                     blacklist_characters="\x00"),
                                             max_size=12)), max_size=12))
def test_csv_round_trips_any_text(spark, values):
    import tempfile

    from strata.sources.csv import read_csv, write_csv

    df = spark.createDataFrame(list(enumerate(values)), "k int, t string")
    path = tempfile.mkdtemp(prefix="csv-law-") + "/out"
    write_csv(df.repartition(2), path)
    back = {int(r["k"]): r["t"] for r in read_csv(spark, path).collect()}
    assert back == dict(enumerate(values))
