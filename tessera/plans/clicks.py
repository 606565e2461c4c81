"""Click-log feature jobs over ``click_log`` (``click_id, label, i1..i13,
c1..c26``), with DuckDB SQL for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import bayes, clicks
from tessera.operators.clicks import CAT_COLS, INT_COLS
from tessera.runtime import scratch_path
from tessera.sources.tables import read_table


def click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click_log table."""
    return read_table(spark, tables_dir, "click_log")


def cast_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer feature text as doubles; missing or malformed text is NULL."""
    return clicks.cast_numeric(click_log(spark, tables_dir).select("click_id", *INT_COLS))


def fill_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing categories replaced by the token NA."""
    return clicks.fill_categories(click_log(spark, tables_dir).select("click_id", *CAT_COLS))


def fill_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer features as bigints, missing or malformed ones as 99999."""
    return clicks.fill_numeric(click_log(spark, tables_dir).select("click_id", *INT_COLS))


def drop_incomplete(spark: SparkSession, tables_dir: str, required=("i1",)) -> DataFrame:
    """Click rows whose required columns are all present."""
    return clicks.drop_incomplete(click_log(spark, tables_dir), required).select("click_id", "label")


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the dictionary, save it partitioned by feature, and return what
    a later job loads back."""
    return save_load_dictionary(spark, tables_dir)


def save_load_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category dictionary saved partitioned by feature and loaded back."""
    path = scratch_path(spark, "category-dictionary")
    clicks.save_dictionary(clicks.build_dictionary(click_log(spark, tables_dir)), path)
    return clicks.load_dictionary(spark, path)


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories replaced by dictionary codes, missing or unseen ones by 99999."""
    log = click_log(spark, tables_dir)
    coded = clicks.encode_categories(log, clicks.build_dictionary(log))
    return coded.select("click_id", *CAT_COLS)


def index_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values indexed by descending frequency per column."""
    return clicks.frequency_index(click_log(spark, tables_dir))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator-vector size and active position per click and category column."""
    log = click_log(spark, tables_dir)
    return clicks.one_hot(log, clicks.frequency_index(log))


def assembled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(click_id, label, features)``: the 39 filled and coded features."""
    log = click_log(spark, tables_dir)
    return clicks.assemble(log, clicks.build_dictionary(log))


def stored_examples(rows: DataFrame) -> DataFrame:
    """``rows`` written once and read back, for jobs that go over coded features more than once."""
    stored = scratch_path(rows.sparkSession, "coded-clicks")
    rows.write.parquet(stored)
    return rows.sparkSession.read.parquet(stored)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 39 filled integer and coded category features of each click."""
    return assembled(spark, tables_dir)


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 50/50 train/test membership from a hash of the click id."""
    return clicks.random_split(click_log(spark, tables_dir).select("click_id"))


def gaussian_naive_bayes_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian naive Bayes priors, means and variances over all clicks."""
    return bayes.fit_gaussian_nb(stored_examples(assembled(spark, tables_dir)))


def cross_validated_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stratified three-fold accuracy of Gaussian naive Bayes on the clicks."""
    return bayes.cross_validate_gaussian_nb(stored_examples(assembled(spark, tables_dir)), "click_id")


# ---------------------------------------------------------------- DuckDB SQL

def _int_sql(c: str) -> str:
    return (f"TRY_CAST(nullif(regexp_extract({c}, "
            r"'^[ \t\r\n\x0B\f]*([+-]?[0-9]+)[ \t\r\n\x0B\f]*$', 1), '') AS BIGINT)")


def _cat_present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


CAST_NUMERIC_SQL = ("SELECT click_id, "
                    + ", ".join(f"{_int_sql(c)}::DOUBLE AS {c}" for c in INT_COLS)
                    + " FROM click_log")

FILL_CATEGORIES_SQL = ("SELECT click_id, "
                       + ", ".join(f"CASE WHEN {_cat_present_sql(c)} THEN {c} ELSE 'NA' END AS {c}"
                                   for c in CAT_COLS)
                       + " FROM click_log")

FILL_NUMERIC_SQL = ("SELECT click_id, "
                    + ", ".join(f"coalesce({_int_sql(c)}, 99999) AS {c}" for c in INT_COLS)
                    + " FROM click_log")

DROP_INCOMPLETE_SQL = f"SELECT click_id, label FROM click_log WHERE {_int_sql('i1')} IS NOT NULL"

_LONG_CATS = ("(UNPIVOT (SELECT click_id, " + ", ".join(CAT_COLS) + " FROM click_log) "
              "ON " + ", ".join(CAT_COLS) + " INTO NAME feature VALUE value)")

_DICT_CTE = f"""
dict AS (SELECT feature, value,
                CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
         FROM (SELECT DISTINCT feature, value FROM {_LONG_CATS} WHERE value <> ''))"""

CATEGORY_DICTIONARY_SQL = f"WITH {_DICT_CTE}\nSELECT feature, value, code FROM dict"

_CODES_CTE = _DICT_CTE + """,
codes AS (SELECT l.click_id, l.feature, coalesce(d.code, 99999) AS code
          FROM (SELECT click_id, feature, value FROM (SELECT click_id, """ + ", ".join(CAT_COLS) + """
                FROM click_log) UNPIVOT INCLUDE NULLS (value FOR feature IN (""" + ", ".join(CAT_COLS) + """))) l
          LEFT JOIN dict d ON d.feature = l.feature AND d.value = l.value),
coded AS (SELECT click_id, """ + ", ".join(
    f"CAST(max(code) FILTER (WHERE feature = '{c}') AS INTEGER) AS {c}" for c in CAT_COLS) + """
          FROM codes GROUP BY click_id)"""

ENCODE_CATEGORIES_SQL = f"WITH {_CODES_CTE}\nSELECT * FROM coded"

_ASSEMBLE_CTE = _CODES_CTE + """,
assembled AS (SELECT l.click_id, l.label, [""" + ", ".join(
    [f"coalesce({_int_sql('l.' + c)}, 99999)::DOUBLE" for c in INT_COLS]
    + [f"k.{c}::DOUBLE" for c in CAT_COLS]) + """] AS features
              FROM click_log l JOIN coded k USING (click_id))"""

ASSEMBLE_FEATURES_SQL = f"WITH {_ASSEMBLE_CTE}\nSELECT click_id, label, features FROM assembled"

_FILLED_LONG = ("(UNPIVOT (SELECT click_id, "
                + ", ".join(f"CASE WHEN {_cat_present_sql(c)} THEN {c} ELSE 'NA' END AS {c}"
                            for c in CAT_COLS)
                + " FROM click_log) ON " + ", ".join(CAT_COLS)
                + " INTO NAME feature VALUE value)")

_INDEX_CTE = f"""
idx AS (SELECT feature, value, n,
               CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) - 1 AS INTEGER) AS index
        FROM (SELECT feature, value, count(*) AS n FROM {_FILLED_LONG} GROUP BY feature, value))"""

INDEX_BY_FREQUENCY_SQL = f"WITH {_INDEX_CTE}\nSELECT feature, value, n, index FROM idx"

ONE_HOT_ENCODE_SQL = f"""WITH {_INDEX_CTE},
sizes AS (SELECT feature, CAST(count(*) - 1 AS INTEGER) AS size FROM idx GROUP BY feature)
SELECT l.click_id, l.feature, s.size, CASE WHEN i.index < s.size THEN i.index END AS active
FROM {_FILLED_LONG} l
LEFT JOIN idx i ON i.feature = l.feature AND i.value = l.value
JOIN sizes s ON s.feature = l.feature"""

RANDOM_SPLIT_SQL = f"SELECT click_id, {clicks.split_sql_expr()} AS split FROM click_log"

GAUSSIAN_NAIVE_BAYES_FIT_SQL = f"""WITH {_ASSEMBLE_CTE},
cells AS (SELECT label, unnest(features) AS x, generate_subscripts(features, 1) - 1 AS feature
          FROM assembled),
eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT feature, var_pop(x) AS v FROM cells GROUP BY feature)),
pri AS (SELECT label, count(*) / (SELECT count(*) FROM assembled) AS prior FROM assembled GROUP BY label)
SELECT c.label, CAST(c.feature AS INTEGER) AS feature, p.prior, avg(c.x) AS mean,
       var_pop(c.x) + (SELECT e FROM eps) AS variance
FROM cells c JOIN pri p USING (label) GROUP BY c.label, c.feature, p.prior"""

CROSS_VALIDATED_ACCURACY_SQL = f"""WITH {_ASSEMBLE_CTE},
ranked AS (SELECT click_id, label, features,
                  row_number() OVER (PARTITION BY label ORDER BY click_id) - 1 AS r,
                  count(*) OVER (PARTITION BY label) AS n
           FROM assembled),
folded AS (SELECT click_id, label, features,
                  CASE WHEN r < n // 3 + CASE WHEN n % 3 > 0 THEN 1 ELSE 0 END THEN 1
                       WHEN r < 2 * (n // 3) + least(2, n % 3) THEN 2 ELSE 3 END AS fold
           FROM ranked),
cells AS (SELECT f.fold AS row_fold, f.label, unnest(f.features) AS x,
                 generate_subscripts(f.features, 1) - 1 AS feature FROM folded f),
train AS (SELECT t.tf AS fold, c.label, c.feature, c.x
          FROM cells c JOIN (VALUES (1), (2), (3)) t(tf) ON t.tf <> c.row_fold),
eps AS (SELECT fold, 1e-9 * max(v) AS e
        FROM (SELECT fold, feature, var_pop(x) AS v FROM train GROUP BY fold, feature) GROUP BY fold),
stats AS (SELECT fold, label, feature, count(*) AS cnt, avg(x) AS mean, var_pop(x) AS var
          FROM train GROUP BY fold, label, feature),
tot AS (SELECT fold, sum(cnt) AS total FROM stats WHERE feature = 0 GROUP BY fold),
model AS (SELECT s.fold, s.label AS cand, s.feature, s.cnt / t.total AS prior, s.mean,
                 s.var + e.e AS variance
          FROM stats s JOIN tot t USING (fold) JOIN eps e USING (fold)),
test AS (SELECT click_id, label, fold, unnest(features) AS x,
                generate_subscripts(features, 1) - 1 AS feature FROM folded),
scores AS (SELECT t.click_id, t.label, t.fold, m.cand,
                  sum(-0.5 * ln(2 * pi() * m.variance) - (t.x - m.mean) ** 2 / (2 * m.variance))
                  + ln(any_value(m.prior)) AS score
           FROM test t JOIN model m ON m.fold = t.fold AND m.feature = t.feature
           GROUP BY t.click_id, t.label, t.fold, m.cand),
pred AS (SELECT click_id, label, fold, arg_max(cand, (score, -cand)) AS prediction
         FROM scores GROUP BY click_id, label, fold)
SELECT CAST(fold AS INTEGER) AS fold, count(*) AS n,
       count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM pred GROUP BY fold"""
