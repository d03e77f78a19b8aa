"""Per-bar features, computed in a full pass or incrementally on top of stored history."""
