"""Jobs bound to stored tables: each ``name(spark, tables_dir)`` reads the
platform's tables from a folder and returns the job's result DataFrame."""
