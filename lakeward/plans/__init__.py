"""Jobs: each function takes (spark, root) where ``root`` is the folder
holding the raw Parquet tables, reads what it needs and returns the result
DataFrame (lazily, except where the job's purpose is to write)."""
