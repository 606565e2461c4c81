"""Removing lines that repeat, exactly or up to a tenth of their words, across documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.skew import cell_of, hashed_cells, join_on_counted_key, likely_rows
from tessera.llm.wordhash import BYTE_VALUES, hash_spans, mix, text_chunks
from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table

#: Word pairs known as common, at most; one document in so many is counted for them.
COMMON_PAIRS, COUNTED_DOCUMENTS = 2_000, 20
#: Parts that word pairs are dealt to, many more than a cluster has cores.
PARTS = 2048
#: Values of bytes in words; spaces and line ends stand between words.
_VALUES = BYTE_VALUES.copy()
_VALUES[[10, 32]] = 0
_LINE_END = np.uint64(0x5851F42D4C957F2D)


def _words_by_line(texts: list[bytes], min_words: int):
    """Lines of at least ``min_words`` words: ``(text, no, n, first, words, sizes)``.

    The first three tell each line's text, number in it and count of words, ``first``
    where its words begin among ``words``, which are hashes, and ``sizes``, in bytes."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], np.flatnonzero((data == 10) | (data == 32))[:-1] + 1])
    words, sizes = hash_spans(data, starts, _VALUES), np.diff(starts, append=len(data)) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    first = np.searchsorted(starts, begins)
    n = np.diff(first, append=len(starts))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), begins, side="right")
    no = np.arange(len(text)) - np.searchsorted(text, text)
    long = (n >= min_words) & (np.add.reduceat(sizes, first) > 0)
    of_long = np.repeat(long, n)
    n = n[long]
    return text[long], no[long], n, np.cumsum(n) - n, words[of_long], sizes[of_long]


def _word_pairs(n: np.ndarray, first: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the pairs of neighbouring words, the last word standing with the end
    of the line.  Pairs of long words, which are rare, have the smaller numbers."""
    after, size = np.roll(words, -1), sizes + np.roll(sizes, -1)
    last = first + n - 1
    after[last], size[last] = _LINE_END, sizes[last]
    rank = (127 - np.minimum(size, 127)).astype(np.uint64) << np.uint64(55)
    return rank | (mix(mix(words) + after) >> np.uint64(9))


#: Lines from this length on have three more numbers of bits, as 64 are soon full.
MANY_WORDS = 90
_BITS = ["bits", "bits_1", "bits_2", "bits_3"]


def _bits_by_line(n: np.ndarray, first: np.ndarray, words: np.ndarray) -> dict[str, np.ndarray]:
    """The same as ``_word_bits`` for hashed words, with other hashes, and 192 more bits for
    lines of ``MANY_WORDS``."""
    hashed = mix(words)
    bit = np.uint64(1) << (hashed & np.uint64(63))
    out = {"bits": np.bitwise_xor.reduceat(bit, first)}
    bit, number = np.uint64(1) << (hashed >> np.uint64(58)), (hashed >> np.uint64(8)) % np.uint64(3)
    for i, name in enumerate(_BITS[1:]):
        some = np.bitwise_xor.reduceat(np.where(number == i, bit, np.uint64(0)), first)
        out[name] = np.where(n >= MANY_WORDS, some, np.uint64(0))
    return out


def _common_pairs(texts: DataFrame, min_words: int) -> np.ndarray:
    """The most frequent word pairs in a part of ``texts (doc, text)``, in order of their numbers."""
    def count(batches):
        for batch in batches:
            for _, some in text_chunks(batch["text"]):
                _, _, n, first, words, sizes = _words_by_line(some, min_words)
                if len(n):
                    keys, times = np.unique(_word_pairs(n, first, words, sizes), return_counts=True)
                    yield pd.DataFrame({"key": keys[times > 1].view(np.int64), "n": times[times > 1]})

    counted = (texts.filter(F.pmod(F.xxhash64("doc"), F.lit(COUNTED_DOCUMENTS)) == 0).select("text")
               .mapInPandas(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
               .filter("n > 2").orderBy(F.desc("n"), "key").limit(COMMON_PAIRS))
    return np.sort(np.array([r.key for r in counted.collect()], dtype=np.uint64))


def _rarest_pairs(texts: list[bytes], docs: np.ndarray, common: np.ndarray, min_words: int) -> dict[str, np.ndarray]:
    """Columns ``key, bits..., line, n, no, doc``: the word pairs by which lines of at least ``min_words`` words
    meet, those in ``common`` last, with the line each is from.  Of equal lines, only the earliest counts."""
    text, no, n, first, words, sizes = _words_by_line(texts, min_words)
    if not len(n):
        return {}
    place = np.arange(len(words)) - np.repeat(first, n)
    lines = np.add.reduceat(mix(words + (place.astype(np.uint64) + np.uint64(1)) * _LINE_END), first)
    earliest = np.lexsort((no, np.unique(docs, return_inverse=True)[1][text], lines))
    earliest = earliest[np.diff(lines[earliest], prepend=~lines[earliest[:1]]) != 0]
    keys = _word_pairs(n, first, words, sizes)
    if len(common):
        found = common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys
        keys |= found.astype(np.uint64) << np.uint64(62)
    wanted = np.zeros(len(n), dtype=np.int64)
    wanted[earliest] = 2 * np.maximum(n[earliest] // 10, 1) + (n[earliest] % 10 == 9) + 1
    owner = np.repeat(np.arange(len(n)), n)
    order = np.argsort(keys)
    by_line = np.sort(owner[order] << 32 | np.arange(len(keys)))  # and by key within a line
    keys = keys[order[by_line & 0xFFFFFFFF]]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    new[first] = True
    rank = np.cumsum(new)
    rare = new & (rank - np.repeat(rank[first], n) < np.repeat(wanted, n))
    keys, owner = keys[rare], owner[rare]
    bits = {name: some.view(np.int64)[owner] for name, some in _bits_by_line(n, first, words).items()}
    return {"key": mix(keys), **bits, "line": lines.view(np.int32)[::2][owner], "n": n[owner].astype(np.int32),
            "no": no[owner].astype(np.int32), "doc": docs[text[owner]]}


def _rare_pairs(texts: DataFrame, min_words: int) -> DataFrame:
    """``(part, key, bits..., line, n, no, doc)`` for lines of at least ``min_words`` words in ``texts (doc, text)``:
    so many of a line's word pairs, rare ones first, that lines within the bound of edits share one.
    Rows are placed by ``part``, which follows from the word pair.

    A word removed or replaced takes two pairs from a line at most, an added one takes one.  A
    line of n words has n / 10 edits to shorter lines, and one more only to lines that are
    longer by up to the tenth.  So of the first 2 n / 10 + 1 pairs, or one more if the next word makes another ten,
    in an order that is the same for all lines, two such lines have one in common.

    Pairs travel as arrays, which take half the room of rows."""
    common = _common_pairs(texts, min_words)

    def pairs(batches):
        for batch in batches:
            docs = batch["doc"].to_numpy()
            found = [_rarest_pairs(some, docs[at:at + len(some)], common, min_words) for at, some in text_chunks(batch["text"])]
            found = [f for f in found if f]
            if not found:
                continue
            columns = {name: np.concatenate([f[name] for f in found]) for name in found[0]}
            part = (columns["key"] % np.uint64(PARTS)).astype(np.int16)
            columns["key"] = (columns["key"] >> np.uint64(32)).astype(np.uint32).view(np.int32)
            order = np.lexsort((columns["n"], part))  # like lengths together take less room
            part = part[order]
            begins = np.flatnonzero(np.diff(part, prepend=-1))
            yield pd.DataFrame({"part": part[begins]} | {
                name: np.split(values[order], begins[1:]) for name, values in columns.items()})

    doc_type = texts.schema["doc"].dataType.simpleString()
    columns = {"key": "int", **dict.fromkeys(_BITS, "long"), "line": "int", "n": "int", "no": "int", "doc": doc_type}
    packed = texts.mapInPandas(pairs, "part int, " + ", ".join(f"{c} array<{t}>" for c, t in columns.items()))
    return packed.repartition("part").select("part", F.inline(F.arrays_zip(*columns)))


def _edits(n: str, m: str) -> Column:
    """How many words may differ between lines of ``n`` and ``m`` words."""
    return F.greatest(F.floor(F.greatest(n, m) / 10), F.lit(1)).cast("int")


def _may_be_within_a_tenth(n: str, bits: str, m: str, other_bits: str) -> Column:
    """False only for lines of ``n`` and ``m`` words that differ in more of them than they may."""
    edits = _edits(n, m)
    return (F.abs(F.col(n) - F.col(m)) <= edits) & (F.bit_count(F.col(bits).bitwiseXOR(F.col(other_bits))) <= 2 * edits)


def _word_bits(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the words falls on it.  An edited
    word changes two of them at most, while unrelated lines differ in about half."""
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(word), F.lit(64)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def _close() -> Column:
    """False only for lines, of ``n`` words and of ``m`` with ``other`` bits, that can't be near."""
    more = sum(F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}"))) for name in _BITS[1:])
    return (_may_be_within_a_tenth("n", "bits", "m", "other_bits")
            & ((F.least("n", "m") < MANY_WORDS) | (more <= 2 * _edits("n", "m"))))


def _as_letters(text: str, seed: int) -> Column:
    """A string with one letter for each word, out of a million, for ``levenshtein``."""
    letter = lambda word: F.lpad(F.hex((1 << 16) + F.pmod(F.xxhash64(word, F.lit(seed)), F.lit(1 << 20))), 8, "0")
    return F.decode(F.unhex(F.array_join(F.transform(F.split(text, " "), letter), "")), "UTF-32")


def _near(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``at`` of those ``pairs (at, other)`` of ``lines (at, n, text)`` whose word edit
    distance is within the bound."""
    pairs = reliable_checkpoint(pairs.distinct())
    used = pairs.select("at").union(pairs.select("other")).distinct()
    texts = reliable_checkpoint(likely_rows(lines, used, "at").join(used, "at", "left_semi")
                                .withColumn("bits", _word_bits(F.split("text", " "))))
    others = (pairs.groupBy("other").agg(F.count(F.lit(1)).alias("rows"))
              .join(texts.select(F.col("at").alias("other"), F.col("n").alias("m"),
                                 F.col("bits").alias("other_bits"), F.col("text").alias("other_text")), "other"))
    # Two words can have the same letter, but hardly in both spellings.
    near = lambda seed: F.call_function("levenshtein", _as_letters("text", seed), _as_letters("other_text", seed),
                                        _edits("n", "m")) >= 0
    return (join_on_counted_key(pairs, others, "other", "rows", max(pairs.count(), 1)).join(texts, "at")
            .filter(_may_be_within_a_tenth("n", "bits", "m", "other_bits")).filter(near(1)).filter(near(2)).select("at").distinct())


def _near_earlier_lines(texts: DataFrame, lines: DataFrame, min_words: int) -> DataFrame:
    """``at`` of those ``lines (at, n, text)`` of ``texts (doc, text)`` that an earlier, different one
    is near to.

    Lines that share a rare word pair are compared, first with the earliest line that
    has the pair, then those left with all earlier ones.  Only pairs that their lengths and
    ``_bits_by_line`` leave open need the words themselves."""
    group = Window.partitionBy("part", "key")
    met = (_rare_pairs(texts, min_words)
           .withColumn("first", F.first(F.struct("doc", "no", "line", "n", *_BITS)).over(group.orderBy("doc", "no")))
           .filter((F.col("line") != F.col("first.line")) | (F.col("bits") != F.col("first.bits")))
           .select("part", "key", "n", *_BITS, F.struct("doc", "no").alias("at"), F.struct("first.doc", "first.no").alias("other"),
                   F.col("first.n").alias("m"), *[F.col(f"first.{name}").alias(f"other_{name}") for name in _BITS])
           .withColumn("close", _close() & (F.col("other") < F.col("at")))
           .withColumn("others", F.count(F.lit(1)).over(group)).filter("close or others > 1"))
    met = reliable_checkpoint(met.select("part", "key", "n", *_BITS, "at", F.when(F.col("close"), F.col("other")).alias("other"), "others"))
    near = reliable_checkpoint(_near(met.filter("other is not null").select("at", "other"), lines))
    several = met.filter("others > 1").select("part", "key", "n", *_BITS, "at")
    earlier = several.select("part", "key", F.col("at").alias("other"), F.col("n").alias("m"),
                             *[F.col(name).alias(f"other_{name}") for name in _BITS])
    rest = (several.join(near, "at", "left_anti").join(earlier, ["part", "key"])
            .filter(F.col("other") < F.col("at")).filter(_close()).select("at", "other"))
    return near.unionByName(reliable_checkpoint(_near(rest, lines)))


def drop_repeated_lines(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """``documents`` with every line removed from ``text`` that an earlier line
    equals, or equals up to a few words added, removed or replaced: one, or a
    tenth of the words of the longer line if that is more.

    Earlier means a smaller ``doc_id``, or further up in the same text.  Words are
    what stands between single spaces.  Lines of fewer than ``min_words`` words go
    only if they repeat exactly (by a 64-bit hash), blank lines stay.  A document
    that loses its last line that isn't blank is dropped; one that had none is
    kept as it is, as are documents with a null text or id.  Rows that repeat an id
    have one set of removed lines: what is removed in one by line number is
    removed in all.  All columns stay, whatever their names.

    Lines that differ meet through their rarest word pairs, each of which is shuffled once.
    """
    texts = documents.select(F.col("doc_id").alias("doc"), "text").filter("doc is not null and text is not null")
    by_number = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("no", "text"))
    lines = by_number.filter(F.trim("text") != "").select("doc", "no", F.xxhash64("text").alias("line"))
    repeated = reliable_checkpoint(lines.groupBy("line").agg(
        F.min(F.struct("doc", "no")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    total = repeated.agg(F.sum("n")).first()[0] or 1
    equal = (join_on_counted_key(lines, repeated, "line", "n", total)
             .filter(F.struct("doc", "no") != F.col("first")).select("doc", "no"))

    words = F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) + 1
    long = by_number.select(F.struct("doc", "no").alias("at"), words.alias("n"), "text").filter(F.col("n") >= min_words)
    near = _near_earlier_lines(texts, long, min_words).select("at.*")
    removed = reliable_checkpoint(equal.unionByName(near).groupBy(F.col("doc").alias("_doc"))
                                  .agg(F.collect_set("no").alias("_removed")))
    kept = F.filter(F.split("text", "\n"), lambda line, no: ~F.array_contains("_removed", no))
    left = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    cells, own = hashed_cells(removed, "_doc"), cell_of("doc_id") == F.col("_cell")
    changed = (documents.join(cells, own, "left_semi").join(removed, F.col("doc_id") == F.col("_doc"), "left")
               .withColumn("text", left)
               .filter(F.col("_removed").isNull() | (F.trim(F.translate("text", "\n", " ")) != "")))
    return documents.join(cells, own, "left_anti").unionByName(changed.select(*documents.columns))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` without the lines that an earlier document or line has."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))
