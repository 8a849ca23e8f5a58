"""League queries and load jobs, each a function of (spark, tables_dir, **params)."""
