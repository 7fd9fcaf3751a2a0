"""DataFrame-to-DataFrame operators shared by the jobs: ordered per-key sequences in slices,
ledgers, scores and alarm profiles, period comparisons, extremes and top-k, threshold
alarms, reading pivots, relational helpers and bounded broadcasts."""
