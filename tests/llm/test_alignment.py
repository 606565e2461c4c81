"""Token alignment against a walk over all tokens; texts are made up for the test."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.alignment import aligned_documents, byte_level_bytes, piece_bytes
from tessera.llm.perfect_hash import CountTable, PerfectHash

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def corpus():
    r = random.Random(6)
    words = ["the", "House", "naïve", "Straße", "東京", "x1y2", "don't", "end.", "--", "ﬁ", "🙂", "e" * 40]
    gaps = [" ", " ", " ", " ", "\n", "  ", "\n\n", "\t", "\r\n", " \n ", " ", "    ", "\x1c", ";\r\n", "　 "]
    texts = ["".join(r.choice(words) + r.choice(gaps) for _ in range(r.randint(1, 60))) for _ in range(150)]
    return texts + [" lead", "tail ", "\n", "   ", "<|endoftext|> a", "</s>", "a▁b", "x ▁ y", "\x00", "word " * 20000, None, "", texts[0]]


def walk(texts):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of each text, byte range by byte range."""
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    spell = {i: entry for entry, i in byte_level_bytes(FILES[0]).items()}, piece_bytes(b)
    links, groups = [], []
    for text in texts:
        ids = [a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        if any(b"".join(s[i] for i in side) != (" " + text).encode() for s, side in zip(spell, ids) if text):
            ids = [[], []]
        i = j = at_a = at_b = 0
        found, parts, ga, gb = [], [], [], []
        while i < len(ids[0]) or j < len(ids[1]):
            from_a, from_b = at_a <= at_b, at_b <= at_a
            if from_a:
                at_a, i = at_a + len(spell[0][ids[0][i]]), i + 1
                ga.append(ids[0][i - 1])
            if from_b:
                at_b, j = at_b + len(spell[1][ids[1][j]]), j + 1
                gb.append(ids[1][j - 1])
            found.append((ids[0][i - 1], ids[1][j - 1]))
            if at_a == at_b:
                parts.append(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)))
                ga, gb = [], []
        links.append(found)
        groups.append((len(ids[0]), len(ids[1]), len(parts), len(found), ";".join(parts)))
    counts, best = Counter(p for found in links for p in found), Counter()
    for (_, piece), n in counts.items():
        best[piece] = max(best[piece], n)
    return [(*g[:4], sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), g[4])
            for g, found in zip(groups, links)]


@pytest.mark.parametrize("known", [1 << 22, 300, 0])
def test_same_as_a_walk_over_all_tokens(spark, monkeypatch, known):
    monkeypatch.setattr(alignment, "KNOWN_PAIRS", known)
    monkeypatch.setattr(alignment, "PIECE_COUNTS", 64)
    texts = corpus()
    ids = [None, 7, 7, *range(3, len(texts))]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in zip(ids, texts)], "doc_id long, text string, pair int, own string")
    got = aligned_documents(table.repartition(5), *FILES).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((i, *w) for i, w in zip(ids, walk(texts))), key=repr)


def test_no_documents(spark):
    assert aligned_documents(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0


def test_perfect_hash_is_minimal_and_tells_strangers():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**40, 50_000))
    assert sorted(PerfectHash(keys).find(keys).tolist()) == list(range(len(keys)))
    table = CountTable(keys[::2])
    assert (table.keys[table.place(keys[::2])] == keys[::2]).all() and (table.place(keys[1::2]) == -1).all()
    assert len(CountTable(keys[:0]).place(keys)) == len(keys)
