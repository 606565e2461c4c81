"""Ready-made jobs over a folder of Parquet tables: one function
``(spark, tables_dir) -> DataFrame`` per job, with DuckDB SQL stating the
same result wherever SQL can."""
