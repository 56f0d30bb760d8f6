"""DataFrame operators: workload, grids, run logs, statistics and data quality."""
