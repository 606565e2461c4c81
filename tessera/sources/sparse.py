"""Reader and writer for sparse examples as text: ``label idx:val idx:val ...``
with spaces or commas between fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.sources.clicks import numbered_lines


def read_sparse_text(spark: SparkSession, path: str, sep: str = " ",
                     index_base: int = 1) -> DataFrame:
    """``(row_no, label, indices array<bigint>, values array<double>)``.

    ``sep`` is ``" "`` (any run of white space) or ``","``; indices are
    shifted by ``index_base`` to start at zero; explicit zeros are kept and a
    line without pairs gives empty arrays.
    """
    lines = numbered_lines(spark, path)
    if sep == " ":
        parts = tokens("value")
    else:
        parts = F.filter(F.transform(F.split("value", sep, -1), lambda p: F.btrim(p)),
                         lambda p: p != "")
    staged = lines.select("row_no", parts.alias("t"))
    pairs = F.filter(F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))),
                     lambda p: p.contains(":"))
    return staged.where(F.size("t") >= 1).select(
        "row_no",
        F.col("t")[0].try_cast("int").alias("label"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("bigint")
                    - F.lit(index_base)).alias("indices"),
        F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double"))
        .alias("values"))


def sparse_lines(examples: DataFrame, sep: str = " ", index_base: int = 1,
                 order_col: str = "example_id") -> DataFrame:
    """``value``: one ``label idx:val ...`` line per example in ``order_col`` order.

    Labels +1/-1 are written as 1/0; when the arrays differ in length only
    the pairs that exist are written.
    """
    pairs = F.transform(
        F.arrays_zip(F.col("index").alias("i"), F.col("value").alias("v")),
        lambda z: F.concat((z["i"] + index_base).cast("string"), F.lit(":"),
                           z["v"].cast("string")))
    pairs = F.filter(pairs, lambda p: p.isNotNull())
    label = F.when(F.col("label") == 1, F.lit("1")).otherwise(F.lit("0"))
    return examples.orderBy(order_col).select(
        F.concat_ws(sep, F.concat(F.array(label), pairs)).alias("value"))
