"""Packing token pieces into as few fixed-length sequences as possible."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import token_pieces
from tessera.operators.numbering import number_within
from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table


def _largest(counts: np.ndarray, most: int) -> int:
    """Largest length up to ``most`` that is left, or 0."""
    left = np.flatnonzero(counts[1:most + 1]) if most > 0 else []
    return int(left[-1]) + 1 if len(left) else 0


def fix_dominating(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Fix every set of pieces that no other filling of its sequence can beat.

    ``counts[n]`` pieces of length ``n`` are left, and the largest index is the
    capacity; fixed pieces are taken out of ``counts``.  Going from long to
    short, a piece and its partners are fixed when the partners fill the rest
    exactly, or when no more partners fit and each is at least as long as any
    that could take its place (the reduction of Martello and Toth).
    Returns ``(lengths in a sequence, number of such sequences)``.
    """
    capacity, fixed = len(counts) - 1, []
    for long in range(capacity, 0, -1):
        while counts[long] > 0:
            counts[long] -= 1
            room = capacity - long
            small = [n for n in np.flatnonzero(counts)[:3].tolist() for _ in range(min(3, counts[n]))][:3]
            first = _largest(counts, room)
            second = 0
            if first and first < room and sum(small[:2]) <= room and len(small) > 1:
                counts[first] -= 1
                second = _largest(counts, room - first)
                counts[first] += 1
                # Two partners at most, and none of a pair is shorter than
                # the shorter one of any other pair could be.
                if not second or (len(small) > 2 and sum(small) <= room) or second < _largest(counts, room // 2):
                    counts[long] += 1
                    break
            counts[long] += 1
            group = tuple(n for n in (long, first, second) if n)
            times = min(int(counts[n]) // group.count(n) for n in set(group))
            for n in group:
                counts[n] -= times
            fixed.append((group, times))
    return fixed


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing: the longest piece left goes where the least room
    remains that holds it.  Sequences filled alike are kept as one entry, so the
    work depends on the number of different lengths, not of pieces."""
    capacity = len(counts) - 1
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms = np.zeros(capacity + 1, dtype=bool)
    for long in range(capacity, 0, -1):
        left = int(counts[long])
        while left:
            fits = np.flatnonzero(rooms[long:])
            room = int(fits[0]) + long if len(fits) else capacity
            group, alike = by_room[room].pop() if len(fits) else ((), left)
            each = min(room // long, left)
            filled = min(alike, left // each)
            if len(fits) and alike > filled:
                by_room[room].append((group, alike - filled))
            rooms[room] = bool(by_room.get(room))
            rest = room - each * long
            by_room.setdefault(rest, []).append((group + (long,) * each, filled))
            rooms[rest] = True
            left -= each * filled
    return [entry for entries in by_room.values() for entry in entries]


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    ``pieces`` has a column ``length`` between 1 and ``capacity``; its other
    columns are kept.  Sequences hold at most ``capacity`` ids without gaps,
    from offset 0.

    The plan is made from the number of pieces of each length, at most
    ``capacity`` figures, whatever the size of the corpus: dominating sets are
    fixed first, the others are packed by best fit.  The pieces of each length
    are then numbered and find their place by that number.
    """
    spark = pieces.sparkSession
    pieces = reliable_checkpoint(pieces)
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots, sequence, taken = [], 0, np.zeros(capacity + 1, dtype=np.int64)
    for group, times in [*fix_dominating(counts), *best_fit(counts)]:
        offset = 0
        for length in group:
            slots.append((length, int(taken[length]), int(taken[length]) + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    places = spark.createDataFrame(slots, "length long, first long, beyond long, sequence long, offset long")
    key = F.xxhash64(*[c for c, kind in pieces.dtypes if not kind.startswith("map")])
    numbered = number_within(pieces.withColumn("_key", key)
                             .withColumn("_unit", F.pmod(F.col("_key"), F.lit(1 << 20)) / (1 << 20)),
                             ["length"], "_unit", "_key", buckets=64, out_col="_number")
    # The places depend on the different lengths alone, so they are few.
    at = F.col("_number") - 1
    return (numbered.join(F.broadcast(places.withColumnRenamed("length", "_length")),
                          (F.col("length") == F.col("_length")) & (at >= F.col("first")) & (at < F.col("beyond")))
            .withColumn("sequence_id", F.col("sequence") + at - F.col("first"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Every document's pieces with a checksum of their ids and their place."""
    pieces = token_pieces(documents, tokenizer_file, capacity)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def default_tokenizer() -> str:
    """The word tokenizer in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as token pieces packed into sequences of 4,096 ids."""
    return packed_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
