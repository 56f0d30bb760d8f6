"""Jobs over the stored sweep tables: each takes (spark, base_dir) and returns a DataFrame.

Each module also holds reference SQL (DuckDB dialect, tables registered as
views under their names) for the jobs whose result SQL can state exactly.
"""
