"""Jobs and queries: the summary store, daily jobs, restarts and checks."""
