"""strata: version-log snapshots, incremental sync and property graphs on Spark.

Operational tables are synced into append-only version logs; snapshots take the
latest version of every business id; node and edge tables of a property graph are
merged from the snapshots and from an external question bank.  Everything is
expressed with the DataFrame API so Catalyst and AQE plan the work.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
