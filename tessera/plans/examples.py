"""Jobs over training examples (``sparse_examples``, ``dense_lines``) and the
sparse matrix (``matrix_entries``), with DuckDB SQL for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import stable_bucket
from tessera.operators import examples, linalg
from tessera.operators.numbering import number_within
from tessera.runtime import scratch_path
from tessera.sources.tables import read_table

TRAIN_SHARDS = (0, 21)
TEST_SHARD = 22


def _sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sparse_examples")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training shards with index and value arrays of equal length."""
    lo, hi = TRAIN_SHARDS
    return (_sparse(spark, tables_dir)
            .where(F.col("shard").between(lo, hi) & examples.well_formed()))


def test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test shard, arrays of equal length."""
    return _sparse(spark, tables_dir).where((F.col("shard") == TEST_SHARD) & examples.well_formed())


def convert_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """+1/-1 example labels as 0/1."""
    return examples.convert_labels(_sparse(spark, tables_dir))


def validate_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples flagged when their index and value arrays differ in length."""
    return examples.validate_sparse(_sparse(spark, tables_dir))


def feature_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width of the feature space: largest index plus one."""
    return examples.feature_dimension(_sparse(spark, tables_dir))


def to_dense_vectors(spark: SparkSession, tables_dir: str, size: int = 13) -> DataFrame:
    """The first size feature positions of each example as a zero-filled array."""
    return examples.to_dense(_sparse(spark, tables_dir), size)


def assign_batches(spark: SparkSession, tables_dir: str, shards: int = 5,
                   batch_size: int = 100, seed: int = 42) -> DataFrame:
    """Deal training rows to workers by a hash of ``example_id`` and the seed,
    shuffle each worker's rows by a second hash and cut them into batches."""
    lo, hi = TRAIN_SHARDS
    rows = _sparse(spark, tables_dir).where(F.col("shard").between(lo, hi))
    return batches_for(rows, shards, batch_size, seed)


def batches_for(rows: DataFrame, shards: int = 5, batch_size: int = 100,
                seed: int = 42, id_col: str = "example_id") -> DataFrame:
    """``(example_id, worker, batch)`` plus the input columns."""
    unit = (F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(1 << 53)).cast("double")
            / F.lit(float(1 << 53)))
    staged = rows.select("*", stable_bucket(F.col(id_col), shards, seed).cast("int").alias("worker"),
                         unit.alias("_u"))
    numbered = number_within(staged, ["worker"], "_u", id_col)
    return (numbered.withColumn("batch", F.floor((F.col("rn") - 1) / batch_size).cast("bigint"))
            .drop("_u", "rn"))


def assign_batches_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker and mini-batch of each training example."""
    return assign_batches(spark, tables_dir).select("example_id", "worker", "batch")


def export_training_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write well-formed examples partitioned by split and load them back."""
    rows = (_sparse(spark, tables_dir).where(examples.well_formed())
            .select("example_id",
                    F.when(F.col("shard") == TEST_SHARD, F.lit("test"))
                    .otherwise(F.lit("train")).alias("split"),
                    examples.label01(F.col("label")).alias("label"), "index", "value"))
    path = scratch_path(spark, "training-dataset")
    export_dataset(rows, path)
    return load_dataset(spark, path)


def export_dataset(rows: DataFrame, path: str) -> None:
    """Materialise ``(example_id, split, label, index, value)`` partitioned by split."""
    rows.write.partitionBy("split").parquet(path)


def load_dataset(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Load an exported dataset, optionally one split (read by partition pruning)."""
    df = spark.read.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select("example_id", "split", "label", "index", "value")


def _dense(spark: SparkSession, tables_dir: str):
    return examples.parse_dense_lines(read_table(spark, tables_dir, "dense_lines"))


def read_dense_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed dense examples; malformed lines are written aside with their ids."""
    parsed, rejected = _dense(spark, tables_dir)
    rejected.write.parquet(scratch_path(spark, "dense-rejects"))
    return parsed


def impute_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense examples with the missing marker replaced by per-feature means."""
    parsed, _ = _dense(spark, tables_dir)
    return examples.impute_mean(parsed)


def ordered_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 25 dense examples by id for training and the next 5 for testing."""
    parsed, _ = _dense(spark, tables_dir)
    return examples.ordered_split(parsed, "sample_id", 25, 5)


def _matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linalg.entries(read_table(spark, tables_dir, "matrix_entries"))


def matrix_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored sparse matrix multiplied by itself."""
    a = _matrix(spark, tables_dir)
    return linalg.matmul(a, a)


def trace_of_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace of the stored matrix times itself, without forming the product."""
    return linalg.trace_of_product(_matrix(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB SQL

CONVERT_LABELS_SQL = """
SELECT example_id, CAST(CASE WHEN label = 1 THEN 1 WHEN label = -1 THEN 0 END AS INTEGER) AS label01
FROM sparse_examples"""

VALIDATE_SPARSE_SQL = """
SELECT example_id, CAST(len(index) AS INTEGER) AS n_indices, CAST(len(value) AS INTEGER) AS n_values,
       len(index) = len(value) AS ok
FROM sparse_examples"""

FEATURE_DIMENSION_SQL = """
SELECT coalesce(max(coalesce(list_max(index), -1)), -1) + 1 AS n FROM sparse_examples"""

TO_DENSE_VECTORS_SQL = """
SELECT example_id,
       CASE WHEN len(index) = len(value) THEN
         list_transform(range(13), lambda k: coalesce(
           list_filter(list_zip(index, value), lambda z: z[1] = k)[1][2]::DOUBLE, 0.0))
       END AS features
FROM sparse_examples"""

_DENSE_CTE = r"""
dt AS (SELECT sample_id, regexp_replace(line, '^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$', '', 'g') AS t
       FROM dense_lines),
dp AS (SELECT sample_id, string_split(regexp_extract(t, '^\[(.*)\]$', 1), ',') AS parts
       FROM dt WHERE regexp_matches(t, '^\[.*\]$')),
good AS (SELECT sample_id, list_transform(parts, lambda p: trim(p)::DOUBLE) AS n FROM dp
         WHERE len(parts) = 22
           AND len(list_filter(parts, lambda p: NOT regexp_matches(p,
               '^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$'))) = 0),
parsed AS (SELECT sample_id, n[1:21] AS features, CAST(n[22] AS INTEGER) AS label FROM good)"""

READ_DENSE_LINES_SQL = f"WITH {_DENSE_CTE}\nSELECT * FROM parsed"

IMPUTE_MEAN_SQL = f"""WITH {_DENSE_CTE},
cells AS (SELECT sample_id, label, unnest(features) AS v, generate_subscripts(features, 1) AS k
          FROM parsed),
means AS (SELECT k, avg(v) FILTER (WHERE v <> 999) AS m FROM cells GROUP BY k),
fixed AS (SELECT c.sample_id, c.label, c.k, CASE WHEN c.v = 999 THEN m.m ELSE c.v END AS v
          FROM cells c JOIN means m USING (k))
SELECT sample_id, list(v ORDER BY k) AS features, label FROM fixed GROUP BY sample_id, label"""

ORDERED_SPLIT_SQL = f"""WITH {_DENSE_CTE},
o AS (SELECT sample_id, row_number() OVER (ORDER BY sample_id) AS pos FROM parsed)
SELECT sample_id, CASE WHEN pos <= 25 THEN 'train' ELSE 'test' END AS split FROM o WHERE pos <= 30"""

EXPORT_TRAINING_DATASET_SQL = """
SELECT example_id, CASE WHEN shard = 22 THEN 'test' ELSE 'train' END AS split,
       CAST(CASE WHEN label = 1 THEN 1 WHEN label = -1 THEN 0 END AS INTEGER) AS label,
       index, value
FROM sparse_examples WHERE len(index) = len(value)"""

_ENTRIES = "(SELECT DISTINCT i, j, v FROM matrix_entries)"

MATRIX_SQUARE_SQL = f"""
SELECT a.i, b.j, sum(a.v * b.v) AS v FROM {_ENTRIES} a JOIN {_ENTRIES} b ON a.j = b.i
GROUP BY a.i, b.j"""

TRACE_OF_SQUARE_SQL = f"""
SELECT coalesce(sum(a.v * b.v), 0.0) AS trace
FROM {_ENTRIES} a JOIN {_ENTRIES} b ON a.i = b.j AND a.j = b.i"""
