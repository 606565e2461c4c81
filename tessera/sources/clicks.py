"""Reader and writer for the 40-column tab-separated click log:
label, integer features ``i1..i13``, hashed categories ``c1..c26``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import integer_text
from tessera.operators.clicks import CAT_COLS, INT_COLS
from tessera.operators.numbering import running_total

N_FIELDS = 1 + len(INT_COLS) + len(CAT_COLS)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(row_no, value)``: text lines numbered from 1 in file order.

    Lines are ordered by file, split offset and position inside the split;
    the numbering is a range-partitioned running count.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_f"),
        F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_m"),
        F.lit(1).cast("bigint").alias("_one"))
    numbered = running_total(lines, ["_f", "_b", "_m"], "_one", "row_no", "_cnt")
    return numbered.select(F.col("row_no").cast("bigint").alias("row_no"), "value")


def read_clicks(spark: SparkSession, path: str):
    """Parse click lines into ``(good, rejected)``.

    ``good`` has ``row_no, label, i1..i13 (bigint), c1..c26 (string)``;
    empty fields are NULL and integer text that is not an integer (such as
    ``NA``) is NULL.  ``rejected`` keeps ``(row_no, value)`` of lines without
    exactly 40 fields.
    """
    lines = numbered_lines(spark, path)
    staged = lines.select("row_no", "value", F.split("value", "\t", -1).alias("f"))
    ok = F.size("f") == N_FIELDS
    good = staged.where(ok).select(
        "row_no",
        F.col("f")[0].try_cast("int").alias("label"),
        *[integer_text(F.col("f")[1 + k]).alias(c) for k, c in enumerate(INT_COLS)],
        *[F.nullif(F.col("f")[1 + len(INT_COLS) + k], F.lit("")).alias(c)
          for k, c in enumerate(CAT_COLS)])
    rejected = staged.where(~ok).select("row_no", "value")
    return good, rejected


def click_lines(log: DataFrame, order_col: str = "click_id") -> DataFrame:
    """``value``: one tab-separated line per row (NULL as empty), in ``order_col`` order."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ["label", *INT_COLS, *CAT_COLS]]
    return log.orderBy(order_col).select(F.concat_ws("\t", *fields).alias("value"))
