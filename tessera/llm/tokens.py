"""Token ids of whole texts, computed once for each different word of a batch."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.wordhash import BYTE_VALUES, hash_spans

#: Text handled at once, and words a task remembers before it starts over.
CHUNK_BYTES, KNOWN_WORDS = 1 << 21, 500_000

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 13, 32]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[44, 46]] = True
_VALUE = np.where(_BLANK, np.uint64(0), BYTE_VALUES)


class WordTokens:
    """Ids of texts under a tokenizer with a special token that never joins characters across white
    space, nor a letter with a following comma or full stop.

    Such a text's ids are those of its words one after another, so each
    different word is encoded once and remembered by a 64-bit hash."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.mark_id, self.mark = next((i, t.content) for i, t in
                                       self.tokenizer.get_added_tokens_decoder().items() if t.special)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.flat, self.start, self.length = (np.zeros(1 << 16, dtype=t) for t in ("u4", "i8", "i8"))
        self.used = 0

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        # Many words are encoded as one text, parted by a special token, as an
        # encoding costs more than a word; a word holding the token stands alone.
        alone = [i for i, w in enumerate(words) if self.mark in w]
        own = self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)
        for i in alone:
            words[i] = ""
        joined = [self.mark.join([*words[i:i + 256], ""]) for i in range(0, len(words), 256)]
        flat = np.concatenate([np.array(e.ids, dtype=np.uint32)
                               for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
        marks = np.flatnonzero(flat == self.mark_id)
        ids, flat = marks, np.delete(flat, marks)
        n, lengths = len(self.slots), np.diff(marks, prepend=-1) - 1
        if alone:
            parts = np.split(flat, np.cumsum(lengths)[:-1])
            for i, e in zip(alone, own):
                parts[i] = np.array(e.ids, dtype=np.uint32)
            flat, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
        grow = lambda a, need: a if need <= len(a) else np.concatenate([a, np.zeros(need, a.dtype)])
        self.flat = grow(self.flat, self.used + len(flat))
        self.start, self.length = grow(self.start, n + len(ids)), grow(self.length, n + len(ids))
        self.flat[self.used:self.used + len(flat)] = flat
        self.start[n:n + len(ids)] = self.used + np.cumsum(lengths) - lengths
        self.length[n:n + len(ids)] = lengths
        self.used += len(flat)
        self.slots.update(zip(hashes, range(n, n + len(ids))))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end."""
        if len(self.slots) > KNOWN_WORDS:
            self._forget()
        data = b"\n".join([*texts, b""])
        b = np.frombuffer(data, dtype=np.uint8)
        blank = _BLANK[b]
        cut = np.zeros(len(b), dtype=bool)
        cut[0] = True
        cut[1:] = blank[:-1] | (_STOP[b[1:]] & _LETTER[b[:-1]])
        starts = np.flatnonzero(cut & ~blank)
        ends = np.cumsum([len(t) + 1 for t in texts])
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        sizes = np.diff(starts, append=len(b))
        hashes = hash_spans(b, starts, _VALUE)
        codes, different = pd.factorize(hashes)
        keys = different.tolist()
        slots = np.array([self.slots.get(h, -1) for h in keys], dtype=np.int64)
        new = np.flatnonzero(slots < 0)
        if len(new):
            first = np.zeros(len(keys), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            at = first[new]
            words = [data[s:s + n].rstrip(b" \t\r\n").decode()
                     for s, n in zip(starts[at].tolist(), sizes[at].tolist())]
            slots[new] = np.arange(len(self.slots), len(self.slots) + len(new))
            self._learn([keys[i] for i in new], words)
        slots = slots[codes]
        lengths = self.length[slots]
        after = np.cumsum(lengths)
        at = np.repeat(self.start[slots] - after + lengths, lengths)
        at += np.arange(after[-1])
        ids = self.flat.take(at)
        return ids, np.concatenate([[0], after])[np.searchsorted(starts, ends)]


def token_pieces(documents: DataFrame, tokenizer_file: str, piece_tokens: int = 4096,
                 end_id: int = 1) -> DataFrame:
    """``(doc_id, piece, start, length, ids)`` of ``documents (doc_id, text)``.

    A document is the ids of its whole text, a null text counting as empty,
    and then ``end_id``.  It is cut every ``piece_tokens`` ids; ``start`` counts
    the ids before a piece.  ``ids`` holds unsigned 32-bit little-endian
    numbers.  Every row of ``documents`` gives its pieces, repeated ones too.
    """
    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        words = WordTokens(tokenizer_file)
        for batch in batches:
            texts, doc_ids = batch.column(1), batch.column(0).to_pylist()
            at = 0
            while at < len(texts):
                some, size, first = [], 0, at
                while at < len(texts) and (size < CHUNK_BYTES or not some):
                    text = texts[at].as_buffer()
                    some.append(text.to_pybytes() if text is not None else b"")
                    size += len(some[-1])
                    at += 1
                ids, ends = words.encode(some)
                rows, last = [], 0
                for doc, end in zip(doc_ids[first:at], ends.tolist()):
                    own = np.append(ids[last:end], np.uint32(end_id)).astype("<u4")
                    rows += [(doc, i, s, len(p), p.tobytes())
                             for i, s in enumerate(range(0, len(own), piece_tokens))
                             for p in (own[s:s + piece_tokens],)]
                    last = end
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(),
                                                                 pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))
