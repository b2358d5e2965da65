"""Versioned Parquet storage for property graphs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from strata.operators.graph import Graph
from strata.session import list_dir, path_exists


class GraphStore:
    """Versioned graph storage: ``v<n>/nodes/<label>``, ``v<n>/edges/<type>`` and ``v<n>/complete``, written last.

    The current graph is the newest complete version, so whatever stops a build, the version before it stays readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        return sorted(int(n[1:]) for n in list_dir(self.spark, self.root) if n.startswith("v") and n[1:].isdigit())

    def current(self) -> int | None:
        return next((n for n in reversed(self.versions()) if path_exists(self.spark, f"{self.root}/v{n}/complete/_SUCCESS")), None)

    def read(self, version: int | None = None) -> Graph:
        version = self.current() if version is None else version
        if version is None:
            return Graph()
        base = f"{self.root}/v{version}"
        nodes = {label: self.spark.read.parquet(f"{base}/nodes/{label}") for label in list_dir(self.spark, f"{base}/nodes")}
        edges = {t: self.spark.read.parquet(f"{base}/edges/{t}") for t in list_dir(self.spark, f"{base}/edges")}
        return Graph(nodes, edges)

    def next_version(self) -> int:
        versions = self.versions()
        return (max(versions) + 1) if versions else 1

    def write_tables(self, version: int, graph: Graph, nodes: bool = True, edges: bool = True) -> None:
        """Write the tables of one version; independent tables are submitted as concurrent jobs."""
        base = f"{self.root}/v{version}"
        jobs = []
        if nodes:
            jobs += [(df, f"{base}/nodes/{label}") for label, df in graph.nodes.items()]
        if edges:
            jobs += [(df, f"{base}/edges/{etype}") for etype, df in graph.edges.items()]
        if not jobs:
            return
        with ThreadPoolExecutor(max_workers=min(8, len(jobs))) as pool:
            for future in [pool.submit(df.write.mode("errorifexists").parquet, path) for df, path in jobs]:
                future.result()

    def publish(self, version: int) -> None:
        """Mark a fully written version as complete, which makes it the current one."""
        self.spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/v{version}/complete")

    def write(self, graph: Graph) -> int:
        """Write ``graph`` as the next version, then make it current."""
        version = self.next_version()
        self.write_tables(version, graph)
        self.publish(version)
        return version
