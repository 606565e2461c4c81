"""Word-graph jobs over ``word_sets (vertex_id, words)`` and
``word_edges (src, dst, words)``, with DuckDB SQL for each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import wordgraph
from tessera.sources.tables import read_table

# DuckDB spelling of the token pattern in tessera.functions.text.
_TOK = r"regexp_extract_all({c}, '[^ \t\r\n\x0B\f]+')"


def _tokens_sql(c: str) -> str:
    return _TOK.format(c=c)


N_WORDS_CTE = f"""
sizes AS (SELECT vertex_id AS id,
                 coalesce(len(list_distinct({_tokens_sql('words')})), 0) AS n_words
          FROM word_sets)"""

SHARED_EDGES_CTE = f"""
vw AS (SELECT DISTINCT id, word FROM (
         SELECT vertex_id AS id, unnest({_tokens_sql('words')}) AS word FROM word_sets)),
kept AS (SELECT word FROM vw GROUP BY word HAVING count(*) <= 20),
k AS (SELECT vw.id, vw.word FROM vw JOIN kept USING (word)),
built AS (SELECT a.id AS src, b.id AS dst, list_sort(list(a.word)) AS words
          FROM k a JOIN k b ON a.word = b.word AND a.id <> b.id
          GROUP BY a.id, b.id)"""

STORED_EDGE_AUDIT_SQL = f"""
WITH v AS (SELECT vertex_id AS id, list_distinct(flatten(list(coalesce({_tokens_sql('words')}, [])))) AS w
           FROM word_sets GROUP BY vertex_id),
e AS (SELECT src, dst, count(*) AS n_rows,
             list_distinct(flatten(list(coalesce({_tokens_sql('words')}, [])))) AS stored
      FROM word_edges GROUP BY src, dst),
t AS (SELECT e.*, a.id IS NOT NULL AND b.id IS NOT NULL AS known, r.src IS NOT NULL AS has_reverse,
             CASE WHEN a.id <> b.id THEN list_intersect(a.w, b.w) ELSE [] END AS shared
      FROM e LEFT JOIN v a ON a.id = e.src LEFT JOIN v b ON b.id = e.dst
      LEFT JOIN e r ON r.src = e.dst AND r.dst = e.src)
SELECT src, dst, n_rows, known, has_reverse,
       list_sort(list_filter(shared, lambda x: NOT list_contains(stored, x))) AS lost,
       list_sort(list_filter(stored, lambda x: NOT list_contains(shared, x))) AS stale
FROM t
"""

SHARED_WORD_EDGES_SQL = f"WITH {SHARED_EDGES_CTE}\nSELECT src, dst, words FROM built"

LARGER_SOURCE_EDGE_COUNT_SQL = f"""
WITH {N_WORDS_CTE}
SELECT count(*) FILTER (WHERE s.n_words > d.n_words) AS n
FROM word_edges e JOIN sizes s ON s.id = e.src JOIN sizes d ON d.id = e.dst
"""

MOST_POPULAR_VERTEX_SQL = f"""
WITH {N_WORDS_CTE},
deg AS (SELECT src AS id, count(*) AS out_degree FROM word_edges GROUP BY src)
SELECT id, out_degree, n_words FROM deg JOIN sizes USING (id)
ORDER BY out_degree DESC, n_words DESC, id LIMIT 1
"""

NEIGHBOR_MEAN_WORDS_SQL = f"""
WITH {N_WORDS_CTE}
SELECT e.dst AS id, avg(s.n_words) AS mean_words
FROM word_edges e JOIN sizes s ON s.id = e.src
GROUP BY e.dst HAVING avg(s.n_words) > 250.0
"""

EDGE_WORD_COUNTS_SQL = f"""
SELECT word, count(*) // 2 AS n
FROM (SELECT unnest({_tokens_sql('words')}) AS word FROM word_edges)
GROUP BY word
"""

TOP_SHARED_WORDS_SQL = f"""
SELECT word, n FROM ({EDGE_WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 10
"""

EDGE_TRIPLETS_SQL = f"""
SELECT e.src, e.dst, {_tokens_sql('e.words')} AS words,
       CASE WHEN s.vertex_id IS NULL THEN NULL
            ELSE coalesce({_tokens_sql('s.words')}, []) END AS src_words,
       CASE WHEN d.vertex_id IS NULL THEN NULL
            ELSE coalesce({_tokens_sql('d.words')}, []) END AS dst_words
FROM word_edges e
LEFT JOIN word_sets s ON s.vertex_id = e.src
LEFT JOIN word_sets d ON d.vertex_id = e.dst
"""

COUNT_LINES_CONTAINING_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(words, 'a')) AS n_rows,
       count(*) AS total_rows FROM word_sets
UNION ALL
SELECT 'b', count(*) FILTER (WHERE contains(words, 'b')), count(*) FROM word_sets
"""

WORD_GRAPH_REPORT_SQL = f"""
WITH {N_WORDS_CTE}, {SHARED_EDGES_CTE},
larger AS (SELECT count(*) FILTER (WHERE s.n_words > d.n_words) AS n_larger
           FROM built b JOIN sizes s ON s.id = b.src JOIN sizes d ON d.id = b.dst),
pop AS (SELECT g.id, g.deg FROM (SELECT src AS id, count(*) AS deg FROM built GROUP BY src) g
        JOIN sizes USING (id) ORDER BY g.deg DESC, sizes.n_words DESC, g.id LIMIT 1),
tw AS (SELECT word, count(*) // 2 AS n FROM (SELECT unnest(words) AS word FROM built)
       GROUP BY word ORDER BY n DESC, word LIMIT 1)
SELECT larger.n_larger, pop.id AS popular_id, coalesce(pop.deg, 0) AS popular_degree,
       tw.word AS top_word, coalesce(tw.n, 0) AS top_n
FROM larger LEFT JOIN pop ON true LEFT JOIN tw ON true
"""


def _vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_sets")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_edges")


def stored_edge_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges with words their endpoints don't share or lack, unknown ends
    and missing reverse edges."""
    return wordgraph.audit_edges(read_table(spark, tables_dir, "word_sets"),
                                 read_table(spark, tables_dir, "word_edges"))


def shared_word_edges(spark: SparkSession, tables_dir: str, max_df: int | None = 20) -> DataFrame:
    """Edges each way between word sets sharing a word found on at most max_df sets."""
    return wordgraph.shared_word_edges(_vertices(spark, tables_dir), max_df)


def larger_source_edge_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored edges whose source has more distinct words than its target."""
    return wordgraph.count_larger_source_edges(_vertices(spark, tables_dir),
                                               _edges(spark, tables_dir))


def most_popular_vertex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertex with most out-edges, then most words, then the smallest id."""
    return wordgraph.most_popular_vertex(_vertices(spark, tables_dir), _edges(spark, tables_dir))


def neighbor_mean_words(spark: SparkSession, tables_dir: str, above: float = 250.0) -> DataFrame:
    """Mean distinct-word count of each vertex's in-neighbours, kept above a threshold."""
    return wordgraph.neighbor_mean_words(_vertices(spark, tables_dir),
                                         _edges(spark, tables_dir), above)


def edge_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word on stored edges, halved for the two directions."""
    return wordgraph.edge_word_counts(_edges(spark, tables_dir))


def top_shared_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k words with the largest halved edge counts."""
    return wordgraph.top_shared_words(_edges(spark, tables_dir), k)


def edge_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored edge with the word lists of both endpoints."""
    return wordgraph.triplets(_vertices(spark, tables_dir), _edges(spark, tables_dir))


def count_lines_containing(spark: SparkSession, tables_dir: str,
                           needles=("a", "b")) -> DataFrame:
    """Rows of word text containing each needle, and all rows."""
    return wordgraph.count_containing(_vertices(spark, tables_dir), "words", needles)


def word_graph_report(spark: SparkSession, tables_dir: str, max_df: int | None = 20) -> DataFrame:
    """Statistics of the shared-word graph built from the word sets alone."""
    return wordgraph.word_graph_report(_vertices(spark, tables_dir), max_df)
