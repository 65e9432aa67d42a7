"""The archive's four leaderboards: current rankings, history and cardinality estimates."""
