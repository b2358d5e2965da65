"""A property graph held as DataFrames, with MERGE-style node and edge loads.

``Graph`` maps each node label to a node table and each edge type to an edge table.

* Node table: ``vid`` then one column per property.  ``vid`` is the MD5 of the
  canonical JSON of the label and the property values (NULL members omitted), so a
  node is identified by *all* its properties, as a MERGE on every listed property
  would match it; the business ``id`` is not an identity and two nodes of one label
  may share it.
* Edge table: ``src``, ``dst`` (vids), ``src_label``, ``dst_label``, ``src_key``,
  ``dst_key`` (the property the endpoint was found by) then the edge properties.

Merges are set unions: deduplicate the new elements by their identity hash, then
``left_anti`` join against the existing elements on that hash.  Both steps shuffle
on the same single column, so Spark reuses the partitioning.  Endpoint lookups are
equi-joins on the key property; a key matching several nodes fans out, a key
matching none drops the row.  AQE splits skewed join partitions (hot users).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDGE_COLUMNS = ("src", "dst", "src_label", "dst_label", "src_key", "dst_key")


def identity_hash(label: str | Column, props: Sequence[str] | Mapping[str, Column]) -> Column:
    """Stable identity of a labelled property map: MD5 of its canonical JSON.

    ``props`` lists property names read from same-named columns, or maps each property
    name to the column holding its value.
    """
    label_col = F.lit(label) if isinstance(label, str) else label
    values = dict(props) if isinstance(props, Mapping) else {p: F.col(p) for p in props}
    fields = [label_col.alias("~label")] + [values[p].alias(p) for p in sorted(values)]
    return F.md5(F.to_json(F.struct(*fields)))


def node_vid(label: str, props: Sequence[str] | Mapping[str, Column]) -> Column:
    return identity_hash(label, props)


@dataclass(frozen=True)
class Graph:
    """Immutable set of node tables (by label) and edge tables (by type)."""

    nodes: Mapping[str, DataFrame] = field(default_factory=dict)
    edges: Mapping[str, DataFrame] = field(default_factory=dict)

    def with_nodes(self, label: str, df: DataFrame) -> "Graph":
        return Graph({**self.nodes, label: df}, dict(self.edges))

    def with_edges(self, etype: str, df: DataFrame) -> "Graph":
        return Graph(dict(self.nodes), {**self.edges, etype: df})

    def node_table(self, label: str) -> DataFrame | None:
        return self.nodes.get(label)

    def edge_table(self, etype: str) -> DataFrame | None:
        return self.edges.get(etype)


def _drop_null_props(rows: DataFrame, props: Sequence[str], on_null: str) -> DataFrame:
    complete = F.lit(True)
    for p in props:
        complete = complete & F.col(p).isNotNull()
    if on_null == "drop":
        return rows.where(complete)
    if on_null == "error":
        # A guard inside a filter cannot be pruned away like an unused projected column.
        return rows.where(F.assert_true(complete, "NULL in a merged property").isNull())
    raise ValueError(f"on_null must be 'drop' or 'error', not {on_null!r}")


def merge_nodes(graph: Graph, label: str, rows: DataFrame, props: Sequence[str],
                on_null: str = "drop", key: Sequence[str] | None = None) -> Graph:
    """Add a node per distinct property tuple unless an equal node of ``label`` exists.

    ``rows`` must hold one column per property, already carrying any defaults.  A
    row with a NULL property adds nothing (``on_null='drop'``) or fails the job
    (``'error'``).  Merging the same rows twice changes nothing.

    With ``key`` (a subset of ``props``), nodes are matched on those properties only:
    an existing node whose key reappears is replaced by the new one, as in an upsert.
    """
    props = list(props)
    candidates = _drop_null_props(rows.select(*props), props, on_null)
    # vid is a function of the properties, so a distinct over all columns (a hash
    # aggregate with no buffer) deduplicates exactly like one keyed on vid.
    new = candidates.distinct().withColumn("vid", node_vid(label, props))
    existing = graph.node_table(label)
    if existing is None:
        return graph.with_nodes(label, new.select("vid", *props))
    if key:
        keys = new.select(*[F.col(k).alias(f"_k_{k}") for k in key]).distinct()
        cond = reduce(lambda a, b: a & b, [existing[k] == keys[f"_k_{k}"] for k in key])
        kept = existing.join(keys, cond, "left_anti")
        return graph.with_nodes(label, kept.unionByName(new.select("vid", *props), allowMissingColumns=True))
    added = new.join(existing.select("vid"), "vid", "left_anti")
    return graph.with_nodes(label, existing.unionByName(added.select("vid", *props), allowMissingColumns=True))


@dataclass(frozen=True)
class Lookup:
    """Find endpoint nodes of ``label`` whose property ``node_key`` equals ``row_col``.

    ``label`` may instead name a column of the rows (``label_col``) holding the label
    per row, for polymorphic links; ``labels`` then lists the candidate labels.
    ``require`` maps a label to a property its candidate nodes must have (non-NULL),
    for example exam questions only; nodes of a table without that property never match.
    """

    row_col: str
    label: str | None = None
    label_col: str | None = None
    labels: Sequence[str] = ()
    node_key: str = "id"
    require: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Direct:
    """An endpoint whose vid is computed from the row itself (a node merged from the same row).

    ``columns`` names the row column of each property when they differ from the
    property names.
    """

    label: str
    props: Sequence[str]
    key_col: str
    columns: Sequence[str] | None = None

    def vid(self) -> Column:
        cols = self.columns or self.props
        return node_vid(self.label, {p: F.col(c) for p, c in zip(self.props, cols)})


@dataclass(frozen=True)
class Known:
    """An endpoint whose vid is a column of the row, read from the graph before."""

    label: str
    vid_col: str
    key_col: str

    @property
    def columns(self) -> Sequence[str]:
        return (self.vid_col,)

    def vid(self) -> Column:
        return F.col(self.vid_col)


def _lookup_table(graph: Graph, lookup: Lookup) -> DataFrame | None:
    labels = [lookup.label] if lookup.label else list(lookup.labels)
    parts = []
    for label in labels:
        nodes = graph.node_table(label)
        if nodes is None or lookup.node_key not in nodes.columns:
            continue
        needed = lookup.require.get(label)
        if needed is not None:
            if needed not in nodes.columns:
                continue
            nodes = nodes.where(F.col(needed).isNotNull())
        parts.append(
            nodes.where(F.col(lookup.node_key).isNotNull()).select(
                F.lit(label).alias("_label"), F.col(lookup.node_key).alias("_key"), F.col("vid").alias("_vid")
            )
        )
    if not parts:
        return None
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table


def _resolve(graph: Graph, rows: DataFrame, end, side: str) -> DataFrame | None:
    vid, label, key = f"_{side}", f"_{side}_label", f"_{side}_key"
    if isinstance(end, Direct | Known):
        # The node is merged from these same columns, and a row with a NULL in them merges no node.
        for c in end.columns or end.props:
            rows = rows.where(F.col(c).isNotNull())
        return (rows.withColumn(vid, end.vid())
                .withColumn(label, F.lit(end.label))
                .withColumn(key, F.col(end.key_col)))
    table = _lookup_table(graph, end)
    if table is None:
        return None
    if end.label_col:
        cond = (rows[end.label_col] == table["_label"]) & (rows[end.row_col] == table["_key"])
    else:
        cond = rows[end.row_col] == table["_key"]
    joined = rows.join(table, cond, "inner")
    return (joined.withColumnRenamed("_vid", vid).withColumnRenamed("_label", label)
            .withColumn(key, F.col("_key")).drop("_key"))


def merge_edges(graph: Graph, etype: str, rows: DataFrame, src, dst, props: Sequence[str] = (),
                undirected: bool = False, on_null: str = "drop") -> Graph:
    """MERGE ``(src)-[etype {props}]->(dst)`` for every row.

    Endpoints are ``Lookup`` (match nodes by a property; no match drops the row,
    several fan out), ``Direct`` (the vid computed from the row) or ``Known`` (the vid in the row).  An edge is added
    unless one of ``etype`` with the same endpoints and equal properties exists; with
    ``undirected=True`` an existing edge in either direction counts, and new edges
    point from ``src`` to ``dst``.
    """
    props = list(props)
    rows = _drop_null_props(rows, props, on_null)
    resolved = _resolve(graph, rows, src, "src")
    if resolved is None:
        return graph if graph.edge_table(etype) is not None else graph.with_edges(etype, _empty_edges(rows, props))
    resolved = _resolve(graph, resolved, dst, "dst")
    if resolved is None:
        return graph if graph.edge_table(etype) is not None else graph.with_edges(etype, _empty_edges(rows, props))
    edges = resolved.select(
        F.col("_src").alias("src"), F.col("_dst").alias("dst"),
        F.col("_src_label").alias("src_label"), F.col("_dst_label").alias("dst_label"),
        F.col("_src_key").cast("string").alias("src_key"), F.col("_dst_key").cast("string").alias("dst_key"),
        *props,
    )
    edges = edges.withColumn("_eid", _edge_id(etype, props, undirected))
    if undirected:
        # Identical rows collapse first, so each edge id keeps at most its two directions;
        # when a batch holds both, keep the one from the smaller src.
        edges = edges.distinct().withColumn("_r", F.row_number().over(
            Window.partitionBy("_eid").orderBy("src"))
        ).where("_r = 1").drop("_r")
    else:
        # Every column is a function of (src, dst, props), so this equals a dedup on _eid.
        edges = edges.distinct()
    existing = graph.edge_table(etype)
    if existing is not None:
        existing_ids = existing.select(_edge_id(etype, props, undirected).alias("_eid"))
        edges = edges.join(existing_ids, "_eid", "left_anti")
        merged = existing.unionByName(edges.drop("_eid"), allowMissingColumns=True)
    else:
        merged = edges.drop("_eid")
    return graph.with_edges(etype, merged)


def _edge_id(etype: str, props: Sequence[str], undirected: bool) -> Column:
    a, b = F.col("src"), F.col("dst")
    if undirected:
        a, b = F.least(a, b), F.greatest(a, b)
    fields = [F.lit(etype).alias("~type"), a.alias("~a"), b.alias("~b")] + [F.col(p).alias(p) for p in sorted(props)]
    return F.md5(F.to_json(F.struct(*fields)))


def _empty_edges(rows: DataFrame, props: Sequence[str]) -> DataFrame:
    cols = [F.lit(None).cast("string").alias(c) for c in EDGE_COLUMNS]
    return rows.select(*cols, *props).limit(0)


def create_nodes(graph: Graph, label: str, rows: DataFrame, id_col: str = "node_id") -> Graph:
    """Insert every row as a new node without deduplication (bulk CREATE).

    ``rows`` must already carry a unique ``id_col`` (see ``strata.operators.sequence``);
    the node's vid is derived from it, so equal property maps still give distinct nodes.
    """
    new = rows.withColumn("vid", F.md5(F.concat(F.lit(f"{label}#"), F.col(id_col).cast("string"))))
    existing = graph.node_table(label)
    merged = new if existing is None else existing.unionByName(new, allowMissingColumns=True)
    return graph.with_nodes(label, merged)


def one_hop(graph: Graph, start_label: str, start_prop: str, value, etype: str, return_prop: str,
            alias: str | None = None) -> DataFrame:
    """``MATCH (a:start_label)-[:etype]->(f) WHERE a.start_prop = value RETURN f.return_prop``.

    One row per edge followed (duplicates kept); the reached node may have any label.
    Returns a DataFrame, so hops can be chained.
    """
    out = alias or return_prop
    starts = graph.node_table(start_label)
    edges = graph.edge_table(etype)
    if starts is None or edges is None:
        return _empty_result(graph, out)
    start_vids = starts.where(F.col(start_prop) == F.lit(value)).select(F.col("vid").alias("src"))
    followed = edges.where(F.col("src_label") == start_label).join(start_vids, "src").select("dst", "dst_label")
    targets = None
    for label, nodes in graph.nodes.items():
        if return_prop not in nodes.columns:
            continue
        part = nodes.select(F.col("vid").alias("dst"), F.lit(label).alias("dst_label"), F.col(return_prop).alias(out))
        targets = part if targets is None else targets.unionByName(part)
    if targets is None:
        return _empty_result(graph, out)
    return followed.join(targets, ["dst", "dst_label"]).select(out)


def _empty_result(graph: Graph, out: str) -> DataFrame:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([], f"{out} string")


def element_counts(graph: Graph) -> DataFrame:
    """One row per node label (kind 'node') and edge type (kind 'edge') with its element count.

    Counts are aggregated on the executors; labels or types with no element are omitted.
    """
    parts = [df.select(F.lit(label).alias("element"), F.lit("node").alias("kind")) for label, df in graph.nodes.items()]
    parts += [df.select(F.lit(t).alias("element"), F.lit("edge").alias("kind")) for t, df in graph.edges.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("element", "kind").agg(F.count(F.lit(1)).alias("count"))


def dangling_edges(graph: Graph) -> DataFrame:
    """Edges whose ``src`` or ``dst`` vid is in no node table of its label (an anti join per end).

    One row per missing end: edge_type, the end (``src`` or ``dst``), its label and key.
    Merges never remove nodes and loads only link nodes they found, so a healthy graph
    yields no rows; a graph assembled from separately written tables might not.
    """
    node_vids = reduce(DataFrame.unionByName, [
        df.select(F.col("vid").alias("_vid"), F.lit(label).alias("_label")) for label, df in graph.nodes.items()
    ]).distinct()
    parts = []
    for etype, edges in graph.edges.items():
        for end in ("src", "dst"):
            missing = edges.join(node_vids, (edges[end] == node_vids["_vid"]) &
                                 (edges[f"{end}_label"] == node_vids["_label"]), "left_anti")
            parts.append(missing.select(F.lit(etype).alias("edge_type"), F.lit(end).alias("end"),
                                        F.col(f"{end}_label").alias("label"), F.col(f"{end}_key").alias("key")))
    return reduce(DataFrame.unionByName, parts)
