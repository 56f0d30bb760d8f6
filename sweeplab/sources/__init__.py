"""Table sources and sinks: stored tables, generated ids, literal tables and CSV result files."""
