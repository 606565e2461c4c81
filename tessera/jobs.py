"""Command-line jobs, for ``spark-submit`` or ``python -m tessera.jobs``.

Examples::

    python -m tessera.jobs pagerank --edges links.tsv --format text --rounds 10 \\
        --mode all --out /shared/ranks
    python -m tessera.jobs click-model --clicks /shared/train.tsv --out /shared/click-report
    python -m tessera.jobs window-counts --inbox /shared/inbox --checkpoint /shared/ckpt \\
        --out /shared/windows
    python -m tessera.jobs mention-export --inbox /shared/inbox --checkpoint /shared/ckpt2 \\
        --out /shared/mentions
    python -m tessera.jobs watched-counts --inbox /shared/inbox --users /shared/users.csv \\
        --checkpoint /shared/ckpt3 --out /shared/watched

Outputs are new folders; the jobs never overwrite an existing path.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera.operators import graph
from tessera.sources import text


def _pagerank(spark: SparkSession, args) -> None:
    if args.format == "text":
        edges = text.read_edge_list(spark, args.edges)
    else:
        edges = spark.read.parquet(args.edges).select("src", "dst")
    ranks = graph.pagerank(edges, args.rounds, mode=args.mode)
    text.write_lines(graph.rank_lines(ranks), args.out)


def _click_model(spark: SparkSession, args) -> None:
    from tessera.plans.models import click_logistic_training
    report = click_logistic_training(spark, "", path=args.clicks)
    report.write.json(args.out)


def _stream(spark: SparkSession, args) -> None:
    """Run one of the continuous queries until it is stopped."""
    from tessera.sources.interactions import read_interaction_stream, read_user_list
    from tessera.streaming import interactions as streams
    events = read_interaction_stream(spark, args.inbox)
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    if args.job == "window-counts":
        query = streams.start_window_counts(events, args.checkpoint, trigger=trigger, sink="snapshots", output=args.out)
    elif args.job == "mention-export":
        query = streams.start_mention_export(events, args.out, args.checkpoint, trigger)
    else:
        query = streams.start_watched_counts(events, read_user_list(spark, args.users), args.checkpoint, trigger=trigger,
                                             sink="snapshots", output=args.out)
    query.awaitTermination()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tessera.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("pagerank", help="rank the vertices of an edge list")
    p.add_argument("--edges", required=True)
    p.add_argument("--format", choices=("text", "parquet"), default="text")
    p.add_argument("--rounds", type=int, default=10)
    p.add_argument("--mode", choices=graph.MODES, default="all")
    p.add_argument("--out", required=True)
    c = sub.add_parser("click-model", help="train and evaluate the click model")
    c.add_argument("--clicks", required=True)
    c.add_argument("--out", required=True)
    for name, seconds, purpose in (("window-counts", 5, "continuous sliding-window interaction counts"),
                                 ("mention-export", 10, "continuous export of mentioned users"),
                                 ("watched-counts", 5, "continuous counts for the users on a list")):
        w = sub.add_parser(name, help=purpose)
        w.add_argument("--inbox", required=True)
        w.add_argument("--checkpoint", required=True)
        w.add_argument("--out", required=True)
        w.add_argument("--trigger-seconds", type=int, default=seconds)
        w.add_argument("--once", action="store_true", help="read what has arrived, then stop")
        if name == "watched-counts":
            w.add_argument("--users", required=True, help="headerless one-column CSV list")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    {"pagerank": _pagerank, "click-model": _click_model}.get(args.job, _stream)(spark, args)


if __name__ == "__main__":
    main()
