"""tessera: link analysis, word graphs, interaction streams, click prediction,
cluster-log analysis and sparse linear algebra as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames.  Subpackages:

* ``functions`` -- column expressions shared by the operators (tokenising,
  strict integer text, stable hashing, sigmoid).
* ``sources``   -- readers and writers for the raw text formats.
* ``operators`` -- the relational and iterative operators.
* ``streaming`` -- Structured Streaming forms of the interaction jobs and the
  online model.
* ``plans``     -- ready-made jobs over a folder of Parquet tables, one
  function ``(spark, tables_dir) -> DataFrame`` per job.
"""

__version__ = "0.1.0"
