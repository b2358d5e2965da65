"""DataFrame operators: snapshots, sequences, graph merges, checks and analytics."""
