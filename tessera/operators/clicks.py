"""Click-log feature preparation.

A click row has a label, integer count features ``i1..i13`` stored as raw
text and hashed categories ``c1..c26``.  Missing is spelled as an empty
string, ``NA`` or NULL.  Every transformation is a single projection or an
aggregation over the *unpivoted* ``(row, feature, value)`` form, so the 26
category columns share one shuffle instead of 26 joins.

Scale design
------------
Category dictionaries grow with the data (up to millions of values per
feature), so codes and frequency indexes are numbered with a range-partitioned
sort (:func:`tessera.operators.numbering.rank_within`) instead of a window
over a whole feature.  Encoding joins the unpivoted rows with the dictionary
on ``(feature, value)`` by hash: a task holds its part of the dictionary, where each
value stands once, and the rows pass by unsorted, so a value that most rows share
costs no memory.  The number of tasks follows the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import stable_unit
from tessera.functions.text import integer_text, is_present_text
from tessera.operators.numbering import rank_within
from tessera.runtime import partitions_for

INT_COLS = [f"i{k}" for k in range(1, 14)]
CAT_COLS = [f"c{k}" for k in range(1, 27)]
MISSING_CODE = 99999
NA_TOKEN = "NA"


def cast_numeric(df: DataFrame, cols=INT_COLS) -> DataFrame:
    """Each column cast from itself to double; missing or bad text is NULL."""
    return df.withColumns({c: integer_text(c).cast("double") for c in cols})


def fill_categories(df: DataFrame, cols=CAT_COLS, token: str = NA_TOKEN) -> DataFrame:
    """NULL or empty categories become ``token``; other values are unchanged."""
    return df.withColumns({c: F.when(is_present_text(c), F.col(c)).otherwise(F.lit(token))
                           for c in cols})


def fill_numeric(df: DataFrame, cols=INT_COLS, sentinel: int = MISSING_CODE) -> DataFrame:
    """Integer text to bigint, anything missing or malformed becoming ``sentinel``."""
    return df.withColumns({c: F.coalesce(integer_text(c), F.lit(sentinel).cast("bigint"))
                           for c in cols})


def present(c: str) -> Column:
    """Presence of a raw click column: integer text for ``i*``, non-empty for ``c*``."""
    return integer_text(c).isNotNull() if c.startswith("i") else is_present_text(c)


def drop_incomplete(df: DataFrame, required=("i1",)) -> DataFrame:
    """Rows whose ``required`` columns are all present."""
    cond = F.lit(True)
    for c in required:
        cond = cond & present(c)
    return df.where(cond)


def unpivot_categories(df: DataFrame, id_col: str = "click_id", cols=CAT_COLS) -> DataFrame:
    """``(id, feature, value)``: one row per row and category column."""
    return df.unpivot([id_col], list(cols), "feature", "value")


def build_dictionary(df: DataFrame, cols=CAT_COLS) -> DataFrame:
    """``(feature, value, code)``: present values numbered from 0 in byte order per feature."""
    values = (df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                      F.col(c).alias("value")) for c in cols]))
                        .alias("fv"))
              .select("fv.feature", "fv.value")
              .where(is_present_text("value"))
              .distinct())
    coded = rank_within(values, "feature", ["value"], "rn", parts=partitions_for(df.sparkSession, df.count()))
    return coded.select("feature", "value", (F.col("rn") - 1).cast("int").alias("code"))


def save_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write a dictionary partitioned by feature, so one feature loads alone."""
    dictionary.write.partitionBy("feature").parquet(path)


def load_dictionary(spark, path: str, feature: str | None = None) -> DataFrame:
    """Read a saved dictionary, optionally one feature (partition pruning)."""
    df = spark.read.parquet(path)
    if feature is not None:
        df = df.where(F.col("feature") == feature)
    return df.select("feature", "value", F.col("code").cast("int").alias("code"))


def encode_categories(df: DataFrame, dictionary: DataFrame, id_col: str = "click_id",
                      cols=CAT_COLS, unknown: int = MISSING_CODE) -> DataFrame:
    """``(id, c1..c26)`` as dictionary codes; missing or unseen values get ``unknown``."""
    parts = partitions_for(df.sparkSession, df.count())
    long = unpivot_categories(df.select(id_col, *cols), id_col, cols)
    coded = (long.join(dictionary.repartition(parts, "feature", "value").hint("shuffle_hash"),
                       ["feature", "value"], "left")
             .select(id_col, "feature",
                     F.coalesce(F.col("code"), F.lit(unknown)).cast("int").alias("code"))
             # The join spreads the codes of a row over all tasks.  Unless they are brought
             # together first, every task would build up a result row for nearly every id.
             .repartition(parts, id_col))
    return (coded.groupBy(id_col)
            .agg(*[F.max(F.when(F.col("feature") == c, F.col("code"))).alias(c) for c in cols]))


def frequency_index(df: DataFrame, cols=CAT_COLS, token: str = NA_TOKEN) -> DataFrame:
    """``(feature, value, n, index)``: values by descending count, ties by value.

    NULL and empty count as ``token``.  The most frequent value gets 0, as a
    frequency-ordered string indexer does.
    """
    filled = fill_categories(df.select(*cols), cols, token)
    counts = (filled.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"),
                                                          F.col(c).alias("value"))
                                                 for c in cols])).alias("fv"))
              .groupBy("fv.feature", "fv.value")
              .agg(F.count(F.lit(1)).alias("n")))
    ranked = rank_within(counts, "feature", [F.col("n").desc(), F.col("value")], "rn")
    return ranked.select("feature", "value", "n", (F.col("rn") - 1).cast("int").alias("index"))


def one_hot(df: DataFrame, index: DataFrame, id_col: str = "click_id", cols=CAT_COLS,
            token: str = NA_TOKEN) -> DataFrame:
    """``(id, feature, size, active)``: indicator vectors dropping the last category.

    ``size`` is the number of values minus one; ``active`` is the row's index,
    or NULL for the last index (the all-zero vector) and for unseen values.
    """
    sizes = index.groupBy("feature").agg((F.count(F.lit(1)) - 1).cast("int").alias("size"))
    long = unpivot_categories(fill_categories(df.select(id_col, *cols), cols, token), id_col, cols)
    # One row per category column: the size table is as small as the schema.
    hit = long.join(index.select("feature", "value", "index").hint("shuffle_hash"), ["feature", "value"], "left")
    return (hit.join(F.broadcast(sizes), "feature")
            .select(id_col, "feature", "size",
                    F.when(F.col("index") < F.col("size"), F.col("index")).alias("active")))


def assemble(df: DataFrame, dictionary: DataFrame, id_col: str = "click_id",
             label_col: str = "label") -> DataFrame:
    """``(id, label, features array<double>)``: filled integers then category codes."""
    ints = fill_numeric(df.select(id_col, label_col, *INT_COLS))
    codes = encode_categories(df, dictionary, id_col)
    joined = ints.join(codes, id_col)
    feats = F.array(*[F.col(c).cast("double") for c in INT_COLS + CAT_COLS])
    return joined.select(id_col, label_col, feats.alias("features"))


def random_split(df: DataFrame, id_col: str = "click_id", weight: float = 0.5,
                 seed: int = 42) -> DataFrame:
    """Add ``split``: ``train`` when a hash of (seed, id) falls below ``weight``.

    Membership depends only on the id and the seed, never on partitioning.
    """
    return df.withColumn("split", F.when(stable_unit(F.col(id_col), seed) < weight,
                                         F.lit("train")).otherwise(F.lit("test")))


def split_sql_expr(id_col: str = "click_id", weight: float = 0.5, seed: int = 42) -> str:
    """The DuckDB expression equal to :func:`random_split`."""
    return (f"CASE WHEN ('0x' || substr(md5('{seed}:' || CAST({id_col} AS VARCHAR)), 1, 8))::BIGINT"
            f" / 4294967296.0 < {weight} THEN 'train' ELSE 'test' END")
