"""Aligning the tokens of two tokenizers by the bytes they cover, with corpus-wide counts
of the id pairs that meet."""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.perfect_hash import CountTable
from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table

#: Pairs counted in the broadcast table; those beyond are joined.
KNOWN_PAIRS = 1 << 22
#: Different words that a task remembers, characters it aligns at once, and those it counts at once.
KNOWN_WORDS, CHUNK_CHARS, COUNTED_CHARS = 300_000, 1 << 21, 1 << 25
#: Counts that travel together when vectors are summed, and vectors summed at first.
PIECE_COUNTS, TREE_WIDTH = 1 << 16, 64

#: Texts are cut before a space or line end that follows a character other than white space:
#: no token of either tokenizer spans such a place.  For Python alone, the characters 28 to
#: 31 are white space.
_WHITE, _OTHER_WHITE, _INK = r"[^\S\x1c-\x1f]", r"[^\S \n\x1c-\x1f]", r"[\S\x1c-\x1f]"
_WORD = re.compile(f"{_WHITE}*{_INK}+(?:{_OTHER_WHITE}{_WHITE}*{_INK}*)*|{_WHITE}+")


#: How a byte-level tokenizer of this kind parts a text before it merges bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level_bytes(tokenizer_file: str) -> dict[bytes, int]:
    """The entries of a byte-level vocabulary, which writes printable Latin-1 characters
    as they are and the other bytes, in order, as the characters from 256 on; special tokens
    are left out.  Ids must follow the order of the merges, as they then rank them."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = json.load(f)["model"]
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids don't follow the order of the merges")
    known = {*merged, *(model["vocab"][c] for c in value)}
    return {bytes(value[c] for c in entry): i for entry, i in model["vocab"].items() if i in known}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """Bytes of each piece: its text with spaces for their marks, or the byte it stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(re.search(r"[^\s▁][▁ \n]|^.+\n", p) for p in pieces):
        raise ValueError("a piece spans the end of a word, so words can't be aligned one by one")
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)]


class WordAligner:
    """Links and groups of words under both tokenizers; words begin with their white space."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        ranks = byte_level_bytes(byte_tokenizer)
        self.a = tiktoken.Encoding("a", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        a_bytes, b_bytes = {i: entry for entry, i in ranks.items()}, piece_bytes(self.b)
        self.bytes = [[a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)], b_bytes]
        self.sizes = [np.array([len(x) for x in known]) for known in self.bytes]
        self.pieces, self.space = len(b_bytes), self.b.piece_to_id("▁")
        #: Ids as text, with what follows them inside a group and at the end of their side.
        self.names = [[np.array([f"{i}{end}" for i in range(len(known))], dtype=object) for end in ends]
                      for known, ends in zip(self.bytes, (",|", ",;"))]

    def _ids(self, words: list[str]) -> tuple[np.ndarray, list]:
        """Which words both token sequences spell, and for A and B the ids of these words in
        a row with the number of ids of each word."""
        # The model puts a space before a text, but not before an empty one: it stands for
        # the word's own, or is dropped.
        spaced = [w[0] == " " for w in words]
        b = self.b.encode([w[s:] for w, s in zip(words, spaced)], num_threads=1)
        b = [x or [self.space] for x in b]
        ids = [list(map(self.a.encode_ordinary, words)),
               b if all(spaced) else [x if s else x[1:] for x, s in zip(b, spaced)]]
        spell = lambda side, tokens: b"".join(map(self.bytes[side].__getitem__, tokens))
        flat = [np.fromiter(chain.from_iterable(x), np.int64) for x in ids]
        counts = [np.fromiter(map(len, x), np.int64, len(x)) for x in ids]
        own = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
        ends = np.cumsum(own)
        stops = [np.cumsum(size[x]) for size, x in zip(self.sizes, flat)]
        if all(spell(side, flat[side].tolist()) == "".join(words).encode()
               and (stop[np.cumsum(n) - 1] == ends).all() for side, stop, n in zip((0, 1), stops, counts)):
            return np.ones(len(words), dtype=bool), list(zip(flat, counts))
        fits = np.array([spell(0, x) == spell(1, y) == w.encode() for w, x, y in zip(words, *ids)], dtype=bool)
        return fits, [(f[np.repeat(fits, n)], np.where(fits, n, 0)) for f, n in zip(flat, counts)]

    def align(self, words: list[str], with_groups: bool = True):
        """``(fits, pairs, word of each pair, groups, counts)``: whether both token sequences
        spell the word, all linked ids as ``a * pieces + b``, the groups as text, and the
        numbers of A tokens, B tokens and groups."""
        fits, sides = self._ids(words)
        (a, n_a), (b, n_b) = sides
        ends = [np.cumsum(size[ids]) for size, (ids, _) in zip(self.sizes, sides)]
        # Every stretch between two neighbouring token ends lies in one token of each side.
        stretch = np.sort(np.concatenate(ends), kind="stable")
        again = np.diff(stretch, prepend=-1) == 0
        both, stretch = stretch[again], stretch[~again]
        at = [np.searchsorted(e, stretch) for e in ends]
        owner = np.repeat(np.arange(len(words)), n_a)
        pairs, pair_owner = a[at[0]] * self.pieces + b[at[1]], owner[at[0]]
        last = [both[np.searchsorted(both, e)] == e for e in ends]
        counts = np.array([n_a, n_b, np.bincount(owner[last[0]], minlength=len(words))])
        return fits, pairs, pair_owner, self._groups(a, b, last, n_a + n_b) if with_groups else None, counts

    def _groups(self, a: np.ndarray, b: np.ndarray, last: list, tokens: np.ndarray) -> list[str]:
        """The groups of each word as text, from all ids and which of them end a group."""
        group = [np.cumsum(x) - x for x in last]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        texts = np.concatenate([np.where(x, names[1][ids], names[0][ids])
                                for x, names, ids in zip(last, self.names, (a, b))])[order].tolist()
        ends = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        whole, stops = "".join(texts), ends[np.cumsum(tokens)].tolist()
        return [whole[i:max(i, j - 1)] for i, j in zip([0, *stops], stops)]


def _words(text: str) -> list[str]:
    return _WORD.findall(" " + text) if text else []


class _KnownWords:
    """Words a task has aligned, with what they add to a text."""

    def __init__(self, aligner: WordAligner, table: CountTable, best: np.ndarray):
        self.aligner, self.table, self.best = aligner, table, best
        self.forget()

    def forget(self) -> None:
        self.slots, self.groups, self.rare, self.parts = {}, [], {}, []

    def learn(self, words: list[str]) -> None:
        words = [w for w in dict.fromkeys(words) if w not in self.slots]
        if not words:
            return
        fits, pairs, owner, groups, counts = self.aligner.align(words)
        place, n = self.table.place(pairs), len(words)
        known, first = place >= 0, len(self.slots)
        links = np.where(known, self.table.counts[place], 0) if len(self.table.keys) else np.zeros(len(place), dtype=np.int64)
        top = known & (links == self.best[pairs % self.aligner.pieces])
        add = lambda weights: np.bincount(owner, weights, n).astype(np.int64)
        self.parts.append(np.stack([~fits, *counts, np.bincount(owner, minlength=n), add(top), add(links)]))
        for word, pair in zip((owner[~known] + first).tolist(), pairs[~known].tolist()):
            self.rare.setdefault(word, []).append(pair)
        self.groups += groups
        self.slots.update(zip(words, range(first, first + n)))

    def add_up(self, texts: list[str]):
        """For each text: n_a, n_b, n_groups, n_links, n_best, count_sum, groups, rare pairs."""
        texts = [_words(t) for t in texts]
        if len(self.slots) > KNOWN_WORDS:
            self.forget()
        self.learn(list(chain.from_iterable(texts)))
        self.parts = [np.concatenate(self.parts, axis=1)] if self.parts else [np.zeros((7, 0), dtype=np.int64)]
        slots = [list(map(self.slots.__getitem__, words)) for words in texts]
        flat = np.fromiter(chain.from_iterable(slots), np.int64)
        sums = np.zeros((7, len(flat) + 1), dtype=np.int64)
        np.cumsum(self.parts[0][:, flat], axis=1, out=sums[:, 1:])
        totals = np.diff(sums[:, np.cumsum([0, *map(len, slots)])], axis=1)
        spelled = totals[0] == 0
        groups = [";".join(map(self.groups.__getitem__, s)) if fits else "" for s, fits in zip(slots, spelled)]
        rare = [[p for w in s if w in self.rare for p in self.rare[w]] if fits and self.rare else []
                for s, fits in zip(slots, spelled)]
        return [*(totals[1:] * spelled), groups, rare]


def _in_chunks(column: pa.Array):
    """Texts of a column in slices of bounded size: first row, texts."""
    some, size, first = [], 0, 0
    for text in column:
        some.append(text.as_py() or "")
        size += len(some[-1])
        if size >= CHUNK_CHARS:
            yield first, some
            some, size, first = [], 0, first + len(some)
    if some:
        yield first, some


def _partial_counts(files: tuple[str, str]):
    """Every task's linked pairs with their number of links, from counts of different words."""
    def count(batches):
        aligner, seen, texts, size = WordAligner(*files), Counter(), [], 0

        def flush():
            words = list(seen)
            fits, pairs, owner, _, _ = aligner.align(words, with_groups=False)
            if not fits.all():  # texts with such a word have no tokens, so none of their words count
                odd = {w for w, f in zip(words, fits) if not f}
                whole = Counter(chain.from_iterable(x for x in map(_words, texts) if odd.isdisjoint(x)))
                seen.update({w: whole[w] - n for w, n in seen.items()})
            times = np.fromiter((seen[w] for w in words), np.int64, len(words))
            codes, different = pd.factorize(pairs)
            return pa.RecordBatch.from_arrays([pa.array(different, pa.int64()), pa.array(
                np.bincount(codes, times[owner], len(different)).astype(np.int64))], ["pair", "n"])

        for batch in batches:
            for text in batch.column(0):
                texts.append(text.as_py() or "")
                seen.update(_words(texts[-1]))
                size += len(texts[-1])
                if len(seen) > KNOWN_WORDS or size > COUNTED_CHARS:
                    yield flush()
                    seen, texts, size = Counter(), [], 0
        if seen:
            yield flush()
    return count


def _count_known(partial: DataFrame, keys: np.ndarray) -> CountTable:
    """Counts of the pairs ``keys``: every task adds its share to a vector indexed by the
    perfect hash, and the vectors are summed in two steps, cut into pieces."""
    spark, table = partial.sparkSession, CountTable(keys)
    shared = spark.sparkContext.broadcast(table)

    def add(batches):
        counts = np.zeros(len(shared.value.keys), dtype=np.int64)
        for rows in batches:
            at = shared.value.place(rows["pair"].to_numpy())
            counts += np.bincount(at[at >= 0], rows["n"].to_numpy()[at >= 0], len(counts)).astype(np.int64)
        task = TaskContext.get().partitionId() % TREE_WIDTH
        for piece, begin in enumerate(range(0, len(counts), PIECE_COUNTS)):
            part = counts[begin:begin + PIECE_COUNTS]
            if part.any():
                yield pd.DataFrame({"piece": [piece], "branch": [task], "counts": [part.tobytes()]})

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        counts = sum(np.frombuffer(c, dtype=np.int64) for c in rows["counts"])
        return rows[:1].assign(counts=[counts.tobytes()])

    schema = "piece int, branch int, counts binary"
    summed = (partial.mapInPandas(add, schema).groupBy("piece", "branch").applyInPandas(total, schema)
              .groupBy("piece").applyInPandas(total, schema))
    for row in summed.toLocalIterator():
        part = np.frombuffer(row.counts, dtype=np.int64)
        table.counts[row.piece * PIECE_COUNTS:][:len(part)] = part
    shared.unpersist()
    return table


def aligned_documents(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Token alignment of ``documents (doc_id, text)`` under a byte-level tokenizer A and a
    piece model B: ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``.

    A encodes a space and the text, B the text, to which it adds that space; strings of
    special tokens are plain text.  Places where tokens of both end cut a text into groups,
    written as ``a1,a2|b1;a3|b2``.  A link is an A and a B token that share bytes, and a
    pair's count is its number of links in all documents: ``count_sum`` adds these up over the
    links, ``n_best`` counts links whose pair has the highest count of its B id.

    A first pass counts pairs.  The ``KNOWN_PAIRS`` that most tasks met are counted in a vector
    indexed by a minimal perfect hash, which the second pass looks up; others, if
    there are more, are summed and joined.

    A text that is null, empty or not spelled exactly by both has no tokens: zeros and
    an empty text.  Every row gives a row, repeated ones too; other columns are ignored.
    """
    spark, files = documents.sparkSession, (byte_tokenizer, piece_model)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    partial = reliable_checkpoint(texts.select("text").mapInArrow(_partial_counts(files), "pair long, n long"))

    spread = partial.groupBy("pair").agg(F.count(F.lit(1)).alias("tasks"), F.sum("n").alias("n"))
    power = F.floor(F.log2("tasks")).cast("int")
    least, total = 0, 0
    for row in spread.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        total += row["count"]
        if total > KNOWN_PAIRS:
            least = row["power"] + 1
            break
    keys = spread.filter(power >= least).select("pair").toPandas()["pair"].to_numpy(dtype=np.int64)
    table = _count_known(partial, keys)

    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    best = np.zeros(pieces, dtype=np.int64)
    np.maximum.at(best, table.keys % pieces, table.counts)
    rare = spread.filter(power < least).select("pair", "n", (F.col("pair") % pieces).alias("b"))
    if least:
        for b, n in rare.groupBy("b").agg(F.max("n")).toLocalIterator():  # at most one row for each piece
            best[b] = max(best[b], n)
    known = spark.sparkContext.broadcast((table, best))

    def align(batches):
        words = _KnownWords(WordAligner(*files), *known.value)
        for batch in batches:
            for first, some in _in_chunks(batch.column(1)):
                columns = [batch.column(0).slice(first, len(some)), *words.add_up(some)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) if i else c for i, (c, t) in enumerate(zip(columns, types))], names)

    types = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.int64())]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"]
    found = texts.mapInArrow(align, ", ".join(f"{n} long" for n in names[:7]) + ", groups string, rare array<long>")
    if not least:
        return found.drop("rare")

    # Documents with equal id and groups have the same rare pairs, so one of them stands for all.
    own = F.struct("doc_id", F.sha2("groups", 256).alias("groups"))
    highest = spark.createDataFrame(pd.DataFrame({"b": np.arange(pieces), "highest": best}))
    looked_up = rare.join(highest, "b").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("top"))
    more = (found.filter(F.size("rare") > 0).select(own.alias("own"), "rare").distinct()
            .select("own", F.explode("rare").alias("pair")).join(looked_up, "pair")
            .groupBy("own").agg(F.sum("top").alias("top"), F.sum("n").alias("n")))
    added = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return (found.withColumn("own", own).join(more, "own", "left")
            .select(*names[:5], added("n_best", F.col("top")), added("count_sum", F.col("n")), "groups"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document under ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of the
    folder in ``TOKENIZER_DIR``, with a SHA-256 in place of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    found = aligned_documents(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                              f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return found.select(*[c for c in found.columns if c != "groups"], digest.alias("groups_sha256"))
