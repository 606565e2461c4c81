"""Toxicity scores from how well two zstandard dictionaries compress a text."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import reliable_checkpoint
from tessera.sources.tables import read_table

#: Labelled texts of each class to learn from, at most.
SAMPLE_ROWS = 5_000
#: Stems in a dictionary, at most; bytes of a window, and those that neighbours share.
DICTIONARY_STEMS, WINDOW, OVERLAP = 400, 512, 32
#: Letters of a stem, and how surely it must stand out (in standard deviations).
STEM_LETTERS, LEAST_LEAD = (3, 8), 8.0
#: A stem that ends here is a whole word.
_END = "$"
_WORD = re.compile(r"\w+")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class StemCode(dict):
    """Words as bytes: two for each letter, which depend on all letters up to it, and two for the
    end.  So two words share bytes as far as they begin alike, and a match is never
    a syllable inside them."""

    def __missing__(self, word: str) -> bytes:
        if len(self) > 500_000:
            self.clear()
        state, code = 0, bytearray()
        for letter in (*word[:12], _END):
            state = zlib.crc32(letter.encode(), state)
            code += (state >> 3 & 0xFFFF).to_bytes(2, "big")
        self[word] = bytes(code)
        return self[word]

    def stem(self, stem: str) -> bytes:
        whole = self[stem.rstrip(_END)]
        return whole if stem.endswith(_END) else whole[:-2]


def class_stems(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Stems typical of ordinary and of toxic texts of ``sample (text, toxic)``, clearest first.

    A stem is a word or a beginning that many words share, as with inflected ones.  It
    counts once for each pair of neighbours a word has, so many copies of one text weigh as
    much as one.  Kept are stems at least four times as frequent in their class and beyond
    what chance allows, however rare against the clearest; of nested ones, the clearest."""
    def contexts(batches):
        for rows in batches:
            for text, toxic in zip(rows["text"], rows["toxic"]):
                words = ["", *_words(text), ""]
                seen = sorted(set(zip(words, words[1:], words[2:])))
                yield pd.DataFrame(seen, columns=["before", "word", "after"]).assign(toxic=toxic)

    shortest, longest = STEM_LETTERS
    beginnings = F.when(F.length("word") >= shortest, F.expr(
        f"transform(sequence({shortest}, least(length(word), {longest})), k -> left(word, k))"))
    stems = F.concat(F.coalesce(beginnings, F.array().cast("array<string>")), F.array(F.concat("word", F.lit(_END))))
    words = reliable_checkpoint(
        sample.select("text", "toxic")
        .mapInPandas(contexts, "toxic int, before string, word string, after string").distinct()
        .groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("n0"), F.count_if(F.col("toxic") == 1).alias("n1")))
    total = words.agg(F.sum("n0"), F.sum("n1")).first()
    if not total[0] or not total[1]:
        return [], []
    found = words.select(F.explode(stems).alias("stem"), "n0", "n1").groupBy("stem").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    part0, part1 = F.col("n0") / total[0], F.col("n1") / total[1]
    chance = F.sqrt((F.col("n0") + F.col("n1")) / (total[0] + total[1]) * (1 / total[0] + 1 / total[1]))
    picked = []
    for own, other in ((part0, part1), (part1, part0)):
        clear = (found.select("stem", ((own - other) / chance).alias("lead"), (own >= 4 * other).alias("typical"))
                 .filter((F.col("lead") >= LEAST_LEAD) & F.col("typical"))
                 .orderBy(F.desc("lead"), F.desc(F.length("stem")), "stem").limit(10 * DICTIONARY_STEMS))
        kept: list[str] = []
        for stem in (r.stem for r in clear.collect()):
            if not any(stem.startswith(k.rstrip(_END)) or k.startswith(stem) for k in kept):
                kept.append(stem)
        picked.append(kept[:DICTIONARY_STEMS])
    return picked[0], picked[1]


def _compressor(stems: list[str], code: StemCode) -> zstandard.ZstdCompressor:
    """A compressor that knows ``stems``, the first ones best, and matches three letters or more."""
    content = b"".join(code.stem(s) + b"\0" for s in stems[::-1]) + b" " * 8
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_BTOPT, min_match=6, target_length=64, search_log=6,
            write_content_size=False, write_checksum=False, write_dict_id=False))


def compression_features(texts, ordinary: list[str], toxic: list[str]) -> np.ndarray:
    """For each text, from the bytes a window saves with the toxic instead of the
    ordinary dictionary: their mean, and the share of windows saving a word or more."""
    code = StemCode()
    plain, harsh = _compressor(ordinary, code), _compressor(toxic, code)
    out = np.zeros((len(texts), 2))
    for at, text in enumerate(texts):
        data = b"".join(map(code.__getitem__, _words(text)))
        saved = np.array([len(plain.compress(data[i:i + WINDOW])) - len(harsh.compress(data[i:i + WINDOW]))
                          for i in range(0, len(data) or 1, WINDOW - OVERLAP)])
        # A match of three letters saves up to three bytes and is often chance.
        out[at] = np.sqrt(saved[saved >= 4].sum() / len(saved)), np.sqrt((saved >= 6).mean())
    return out


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and offset of a logistic fit with a small penalty on the weights."""
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-2] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ w)
        w -= step / max(1.0, np.abs(step).max() / 5)
    return w


def rank(x: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """Value of the logistic curve for each row of features."""
    return 1 / (1 + np.exp(-(x @ curve[:-1] + curve[-1])))


def _steps(raw: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve that turns a raw score into the share of toxic
    texts observed around it (pooling of adjacent violators)."""
    blocks: list[list[float]] = []  # toxic texts, all texts, lowest and highest raw score
    values, at, count = np.unique(raw, return_inverse=True, return_counts=True)
    for x, toxic, rows in zip(values, np.bincount(at, y), count):
        blocks.append([toxic, rows, x, x])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            toxic, rows, _, high = blocks.pop()
            blocks[-1] = [blocks[-1][0] + toxic, blocks[-1][1] + rows, blocks[-1][2], high]
    toxic, rows, low, high = np.array(blocks).T
    return np.stack([low, high], axis=1).ravel(), np.repeat(toxic / rows, 2)


def toxicity_scores(texts: DataFrame, labelled: DataFrame, text_col: str = "text",
                    threshold: float = 0.7) -> DataFrame:
    """``texts`` with ``score`` (0 to 1, higher: toxic is likelier) and
    ``predicted`` (1 where the score reaches ``threshold``, else 0).

    One zstandard dictionary is filled with the stems typical of toxic and one with those
    typical of ordinary texts of ``labelled (text, toxic)``, a bounded table such as
    ``learning_texts`` gives.  Every window of
    a text is compressed with both; a logistic fit ranks texts by the bytes
    saved, and the share of toxic texts observed at each rank is the score.

    A null or empty text scores as one without any toxic window.  Labelled rows
    with a null text or label are passed over; without labelled texts of both
    kinds every score is 0.  All other columns are kept; columns called
    ``score`` or ``predicted`` are replaced.
    """
    sample = reliable_checkpoint(labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
                                 .filter("text is not null and toxic in (0, 1)"))
    ordinary, toxic = class_stems(sample)

    def features(batches):
        for rows in batches:
            x = compression_features(rows["text"], ordinary, toxic)
            yield pd.DataFrame({"toxic": rows["toxic"], "mean": x[:, 0], "share": x[:, 1]})

    if toxic:
        fit = sample.mapInPandas(features, "toxic int, mean double, share double").toPandas()
        x, y = fit[["mean", "share"]].to_numpy(), fit["toxic"].to_numpy()
        curve = _calibrate(x, y)
        at, share = _steps(rank(x, curve), y)

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        if not toxic:
            return pd.Series(np.zeros(len(column)))
        raw = rank(compression_features(column, ordinary, toxic), curve)
        return pd.Series(0.98 * np.interp(raw, at, share) + 0.02 * raw)  # the last part orders ties

    return (texts.withColumn("score", score(F.col(text_col)))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def learning_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of labelled documents outside the held-out third, up to
    ``SAMPLE_ROWS`` of each class, picked by a hash of their ids."""
    marks = labels.filter(~is_held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    some = lambda toxic: marks.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS)
    return documents.select("doc_id", "text").join(F.broadcast(some(0).union(some(1))), "doc_id").select("text", "toxic")


def is_held_out(id_col: str):
    """Marks the third of ids whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    known = learning_texts(documents, read_table(spark, tables_dir, "labels"))
    return (toxicity_scores(documents, known)
            .select("doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"))
