"""Link-analysis jobs over the ``links`` table (``src, dst``) and the
who-interacts-with-whom graph of ``interactions``.

Each job is a function ``(spark, tables_dir) -> DataFrame``.  The SQL
constants state the same results for DuckDB over the same tables (registered
as views under their table names); PageRank is unrolled into one CTE per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.runtime import scratch_path
from tessera.sources.tables import read_table
from tessera.sources.text import write_lines


def pagerank_sql(table: str = "links", src: str = "src", dst: str = "dst",
                 rounds: int = 10, mode: str = "all", distinct: bool = False,
                 id_name: str = "id") -> str:
    """DuckDB SQL for :func:`tessera.operators.graph.pagerank`, one CTE per round."""
    pick = "SELECT DISTINCT" if distinct else "SELECT"
    ctes = [
        f"e AS ({pick} {src} AS src, {dst} AS dst FROM {table})",
        "deg AS (SELECT src, count(*) AS d FROM e GROUP BY src)",
        "ew AS (SELECT e.src, e.dst, 1.0 / deg.d AS w FROM e JOIN deg USING (src))",
        "v AS (SELECT src AS id FROM e UNION SELECT dst AS id FROM e)",
    ]
    if mode == "reached":
        ctes.append("r0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM e)")
    else:
        start = "0.15" if mode == "reset" else "1.0"
        ctes.append(f"r0 AS (SELECT id, {start}::DOUBLE AS rank FROM v)")
    for k in range(1, rounds + 1):
        sent = (f"SELECT ew.dst AS id, sum(r.rank * ew.w) AS s FROM ew "
                f"JOIN r{k - 1} r ON r.id = ew.src GROUP BY ew.dst")
        if mode == "reached":
            ctes.append(f"r{k} AS (SELECT id, 0.15 + 0.85 * s AS rank FROM ({sent}) a)")
        else:
            ctes.append(f"r{k} AS (SELECT v.id, 0.15 + 0.85 * coalesce(a.s, 0.0) AS rank "
                        f"FROM v LEFT JOIN ({sent}) a ON a.id = v.id)")
    return ("WITH " + ",\n".join(ctes)
            + f"\nSELECT id AS {id_name}, rank FROM r{rounds}")


PAGERANK_ALL_SQL = pagerank_sql(rounds=10, mode="all")
PAGERANK_REACHED_SQL = pagerank_sql(rounds=10, mode="reached", distinct=True)
PAGERANK_RESET_SQL = pagerank_sql(rounds=20, mode="reset")
PAGERANK_ALL_DISTINCT_SQL = pagerank_sql(rounds=10, mode="all", distinct=True)
PAGERANK_SINGLE_PASS_SQL = pagerank_sql(rounds=1, mode="reached", distinct=True)
INTERACTION_GRAPH_PAGERANK_SQL = pagerank_sql(
    table="interactions", src="user_a", dst="user_b", rounds=10, mode="all", id_name="user_id")

TOP_RANKED_PAGES_SQL = f"""
WITH ranks AS ({PAGERANK_ALL_SQL})
SELECT CAST(row_number() OVER (ORDER BY round(rank, 6) DESC, id) AS INTEGER) AS position, id, rank
FROM ranks ORDER BY round(rank, 6) DESC, id LIMIT 10
"""

LINK_ADJACENCY_SQL = """
SELECT src, list_sort(list_distinct(list(dst))) AS neighbors FROM links GROUP BY src
"""

LINK_OUT_DEGREES_SQL = """
WITH v AS (SELECT src AS id FROM links UNION SELECT dst FROM links),
d AS (SELECT src, count(*) AS out_degree, count(DISTINCT dst) AS distinct_targets
      FROM links GROUP BY src)
SELECT v.id, coalesce(d.out_degree, 0) AS out_degree,
       coalesce(d.distinct_targets, 0) AS distinct_targets
FROM v LEFT JOIN d ON d.src = v.id
"""

TRANSITION_WEIGHTS_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM links),
n AS (SELECT src, count(*) AS n FROM p GROUP BY src)
SELECT p.src, p.dst, 1.0 / n.n AS weight FROM p JOIN n USING (src)
"""

DISTINCT_PAGES_SQL = "SELECT src AS id FROM links UNION SELECT dst FROM links"

IN_LINK_SUMMARY_SQL = """
WITH d AS (SELECT src, count(*) AS d FROM links GROUP BY src)
SELECT l.dst AS id, count(*) AS n_in, count(DISTINCT l.src) AS n_sources,
       sum(1.0 / d.d) AS in_weight
FROM links l JOIN d USING (src) GROUP BY l.dst
"""

READ_EDGE_LIST_SQL = "SELECT src, dst FROM links"


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "links").select("src", "dst")


def _write_rank_report(spark: SparkSession, ranks: DataFrame, name: str) -> str:
    path = scratch_path(spark, name)
    write_lines(graph.rank_lines(ranks), path)
    return path


def pagerank_all(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """All-mode PageRank of every page (repeats count, start 1.0); also
    writes the ``id:rank`` report under the checkpoint folder."""
    ranks = graph.pagerank(_links(spark, tables_dir), rounds, mode="all")
    _write_rank_report(spark, ranks, "pagerank-all")
    return ranks


def pagerank_reached(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Reached-mode PageRank: only pages that received rank last round stay ranked."""
    ranks = graph.pagerank(_links(spark, tables_dir), rounds, mode="reached")
    _write_rank_report(spark, ranks, "pagerank-reached")
    return ranks


def pagerank_reset(spark: SparkSession, tables_dir: str, rounds: int = 20) -> DataFrame:
    """PageRank whose ranks start at 0.15, for twenty rounds."""
    return graph.pagerank(_links(spark, tables_dir), rounds, mode="reset")


def pagerank_all_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-mode PageRank with repeated links collapsed."""
    return graph.pagerank(_links(spark, tables_dir), 10, mode="all", distinct=True)


def pagerank_single_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reached-mode exchange from unit ranks."""
    return graph.pagerank(_links(spark, tables_dir), 1, mode="reached")


def interaction_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-mode PageRank over ``user_a -> user_b`` interaction rows."""
    edges = read_table(spark, tables_dir, "interactions").select("user_a", "user_b")
    ranks = graph.pagerank(edges, 10, mode="all", src="user_a", dst="user_b")
    return ranks.select(F.col("id").alias("user_id"), "rank")


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k pages with the highest all-mode rank after ten rounds."""
    return graph.top_ranked(graph.pagerank(_links(spark, tables_dir), 10, mode="all"), k)


def rank_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all-mode ranks as ``id:rank`` lines and read them back."""
    ranks = graph.pagerank(_links(spark, tables_dir), 10, mode="all")
    path = _write_rank_report(spark, ranks, "rank-report")
    return graph.parse_rank_lines(spark.read.text(path))


def link_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's distinct link targets as a sorted list."""
    return graph.adjacency(_links(spark, tables_dir))


def link_out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outgoing links and distinct targets of every page, zero for sinks."""
    return graph.out_degrees(_links(spark, tables_dir))


def transition_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct link weighted one over its source's distinct targets."""
    return graph.transition_weights(_links(spark, tables_dir))


def distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page found at either end of a link."""
    return graph.distinct_vertices(_links(spark, tables_dir))


def in_link_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rows, distinct sources and first-round rank weight per page."""
    return graph.in_link_summary(_links(spark, tables_dir))
