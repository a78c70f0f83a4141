"""The jobs, one function of (spark, tables_dir) each, grouped by area."""
