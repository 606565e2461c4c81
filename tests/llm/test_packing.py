"""Token pieces against the plain tokenizer, and packing without loss or gaps."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm.packing import best_fit, fix_dominating, pack_pieces, packed_documents
from tessera.llm.tokens import WordTokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Texts made up for this test.
TEXTS = ["", None, " \n ", "Don't stop, it's 12,5 . ., a.b ,c<|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y", "É́té .́ Σας x",
         "word " * 9000, "x" * 5000, "a,b.c" * 2000, "same text", "same text", "日本語 テキスト。"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab.,'sT <|>1\ńé \tÉ$", max_size=40), max_size=5))
def test_ids_are_those_of_the_tokenizer(texts):
    plain = Tokenizer.from_file(FILE)
    ids, ends = WORDS.encode([t.encode() for t in texts] or [b""])
    got = np.split(ids, ends[:-1])
    assert [g.tolist() for g in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts or [""]]


WORDS = WordTokens(FILE)


def test_documents_round_trip(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    got = packed_documents(spark.createDataFrame(rows, "doc_id long, text string, length string"), FILE, 512).collect()
    plain = Tokenizer.from_file(FILE)
    parts = {(r.doc_id, r.piece): r for r in got}
    assert len(parts) == len(got)
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        for p, s in enumerate(range(0, len(ids), 512)):
            r = parts.pop((i, p))
            assert (r.start, r.length, r.ids_crc32) == (s, len(ids[s:s + 512]), zlib.crc32(ids[s:s + 512].tobytes()))
    assert not parts
    check_sequences(got, 512)


def check_sequences(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_no_documents(spark):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_many_pieces_of_one_length(spark):
    rows = [(i, 40) for i in range(1000)] + [(i, 60) for i in range(900)] + [(7, 35)] * 3
    got = pack_pieces(spark.createDataFrame(rows, "doc long, length long"), 100).collect()
    assert len(got) == len(rows)
    assert check_sequences(got, 100) == 952  # 900 full ones, then 103 pieces of which two fit


def least_sequences(lengths, capacity):
    """Exact optimum by trying every place for each piece."""
    best = [len(lengths)]

    def put(at, rooms):
        if len(rooms) >= best[0]:
            return
        if at == len(lengths):
            best[0] = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= lengths[at]}.values():
            put(at + 1, rooms[:i] + [rooms[i] - lengths[at]] + rooms[i + 1:])
        put(at + 1, [*rooms, capacity - lengths[at]])

    put(0, [])
    return best[0]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
def test_fixing_keeps_the_optimum(lengths):
    lengths = sorted(lengths, reverse=True)
    counts = np.bincount(lengths, minlength=13)
    fixed = fix_dominating(counts)
    rest = [n for n in range(12, 0, -1) for _ in range(counts[n])]
    taken = [n for group, times in fixed for n in group * times]
    assert sorted(taken + rest) == sorted(lengths) and all(sum(g) <= 12 for g, _ in fixed)
    assert sum(t for _, t in fixed) + (least_sequences(rest, 12) if rest else 0) == least_sequences(lengths, 12)
    packed = best_fit(counts)
    assert sorted(n for g, t in packed for n in g * t) == sorted(rest) and all(sum(g) <= 12 for g, _ in packed)
