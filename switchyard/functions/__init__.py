"""Column-level building blocks: the alarm catalogue, period labels, rating parsing and
metric names."""
