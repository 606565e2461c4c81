"""Sparse and dense training examples: validation, labels, widths, dense
expansion, parsing of bracketed dense lines, mean imputation and splits.

Sparse examples are ``(example_id, label, index array<bigint>, value
array<float|double>)`` with zero-based indices; labels are +1/-1 on the way in
and 0/1 inside models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MISSING_DENSE = 999.0


def label01(label: Column) -> Column:
    """+1 -> 1, -1 -> 0, anything else NULL."""
    return F.when(label == 1, F.lit(1)).when(label == -1, F.lit(0))


def label_pm1(label: Column) -> Column:
    """The inverse mapping: 1 -> +1, 0 -> -1, anything else NULL."""
    return F.when(label == 1, F.lit(1)).when(label == 0, F.lit(-1))


def convert_labels(examples: DataFrame, id_col: str = "example_id") -> DataFrame:
    """``(example_id, label01)`` from +1/-1 labels."""
    return examples.select(id_col, label01(F.col("label")).alias("label01"))


def well_formed(index: str = "index", value: str = "value") -> Column:
    """True when the index and value arrays have the same length."""
    return F.size(index) == F.size(value)


def validate_sparse(examples: DataFrame, id_col: str = "example_id") -> DataFrame:
    """``(example_id, n_indices, n_values, ok)``."""
    return examples.select(id_col, F.size("index").alias("n_indices"),
                           F.size("value").alias("n_values"),
                           well_formed().alias("ok"))


def feature_dimension(examples: DataFrame) -> DataFrame:
    """``(n)``: largest zero-based index plus one; empty rows count as -1."""
    top = F.max(F.coalesce(F.array_max("index"), F.lit(-1)))
    return examples.agg((F.coalesce(top, F.lit(-1)) + 1).cast("bigint").alias("n"))


def to_dense(examples: DataFrame, size: int = 13, id_col: str = "example_id") -> DataFrame:
    """``(example_id, features)``: the first ``size`` positions as a zero-filled array.

    Indices at or above ``size`` are dropped; rows whose arrays differ in
    length get NULL.  Work per row is bounded by ``size`` times the kept pairs.
    """
    pairs = F.filter(F.arrays_zip(F.col("index").alias("i"), F.col("value").alias("v")),
                     lambda z: z["i"] < size)
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda k: F.coalesce(
            F.get(F.filter(pairs, lambda z: z["i"] == k), 0)["v"].cast("double"),
            F.lit(0.0)))
    return examples.select(id_col, F.when(well_formed(), dense).alias("features"))


# -------------------------------------------------------------- dense lines

_NUMBER = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"


def parse_dense_lines(lines: DataFrame, n_features: int = 21, id_col: str = "sample_id",
                      line_col: str = "line"):
    """Split bracketed ``[f1, ..., fn, label]`` lines into good rows and rejects.

    Returns ``(parsed, rejected)``: ``parsed`` is ``(sample_id, features
    array<double>, label int)`` and ``rejected`` is ``(sample_id, line)`` for
    empty, short, cut-off or otherwise malformed lines.  Numbers keep every
    digit; 999 stays 999.0.
    """
    text = F.regexp_replace(F.col(line_col), r"^[ \t\r\n\x0B\f]+|[ \t\r\n\x0B\f]+$", "")
    inner = F.regexp_extract(text, r"^\[(.*)\]$", 1)
    bracketed = text.rlike(r"^\[.*\]$")
    parts = F.split(inner, ",", -1)
    numeric = F.forall(parts, lambda p: p.rlike("^" + _NUMBER + "$"))
    ok = bracketed & (F.size(parts) == n_features + 1) & numeric
    staged = lines.select(F.col(id_col), F.col(line_col), ok.alias("ok"), parts.alias("parts"))
    nums = F.transform("parts", lambda p: F.btrim(p).cast("double"))
    parsed = (staged.where("ok")
              .select(id_col, nums.alias("n"))
              .select(id_col, F.slice("n", 1, n_features).alias("features"),
                      F.col("n")[n_features].cast("int").alias("label")))
    rejected = staged.where(~F.col("ok")).select(id_col, line_col)
    return parsed, rejected


def feature_means(rows: DataFrame, n_features: int, missing: float = MISSING_DENSE) -> list:
    """Mean of each array position over values other than ``missing``.

    One aggregation; only ``n_features`` numbers reach the driver.
    """
    aggs = [F.avg(F.when(F.col("features")[k] != missing, F.col("features")[k])).alias(f"m{k}")
            for k in range(n_features)]
    row = rows.agg(*aggs).first()
    return [row[f"m{k}"] for k in range(n_features)]


def impute_mean(rows: DataFrame, n_features: int = 21, missing: float = MISSING_DENSE,
                means: list | None = None) -> DataFrame:
    """Replace ``missing`` at each position by that position's mean.

    ``means`` defaults to :func:`feature_means` of ``rows``; pass training
    means to impute test rows with them.  A position without present values
    yields NULL.
    """
    if means is None:
        means = feature_means(rows, n_features, missing)
    table = F.array(*[F.lit(m).cast("double") for m in means])
    fixed = F.transform("features", lambda v, k: F.when(v == missing, table[k]).otherwise(v))
    return rows.withColumn("features", fixed)


def ordered_split(rows: DataFrame, order_col: str, n_train: int = 25, n_test: int = 5) -> DataFrame:
    """``(order_col, split)``: the first ``n_train`` rows train, the next ``n_test`` test.

    A distributed top-k keeps only ``n_train + n_test`` rows before numbering.
    """
    head = rows.orderBy(order_col).limit(n_train + n_test)
    pos = F.row_number().over(Window.orderBy(order_col))
    return (head.select(order_col, pos.alias("pos"))
            .select(order_col, F.when(F.col("pos") <= n_train, F.lit("train"))
                    .otherwise(F.lit("test")).alias("split")))


def to_vector(examples: DataFrame, size: int, id_col: str = "example_id") -> DataFrame:
    """``(example_id, features)`` as MLlib sparse vectors of ``size``.

    Only for handing examples to MLlib estimators: the conversion is a
    per-row Python function (MLlib's vector type has no built-in constructor
    from index and value arrays).  Indices at or above ``size`` are dropped;
    rows whose arrays differ in length get NULL.
    """
    from pyspark.ml.linalg import SparseVector, VectorUDT

    def build(index, value):
        if index is None or value is None or len(index) != len(value):
            return None
        pairs = {}
        for k, v in zip(index, value):
            if 0 <= k < size:
                pairs[int(k)] = float(v)
        return SparseVector(size, sorted(pairs.items()))

    make = F.udf(build, VectorUDT())
    return examples.select(id_col, make("index", "value").alias("features"))
