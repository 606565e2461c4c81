"""64-bit hashes of all words and word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pandas as pd

_PRIME = 0x9E3779B97F4A7C15
#: An odd number for each byte value.
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1

#: The same with letters in lower case, and 0 for what is neither letter nor digit.
WORD_VALUES = BYTE_VALUES.copy()
WORD_VALUES[65:91] = BYTE_VALUES[97:123]
WORD_VALUES[[i for i in range(128) if not chr(i).isalnum()]] = 0
#: The opposite: 0 for all but ASCII signs, whose runs are then the words.
SIGN_VALUES = np.where((WORD_VALUES == 0) & (np.arange(256) > 32), BYTE_VALUES, np.uint64(0))

#: Bytes of text handled at once.
CHUNK_BYTES = 1 << 21


def text_chunks(texts: pd.Series):
    """Positions of consecutive texts of about ``CHUNK_BYTES``, and the texts."""
    some, size, first = [], 0, 0
    for at, text in enumerate(texts):
        some.append((text or "").encode())
        size += len(some[-1])
        if size >= CHUNK_BYTES:
            yield first, some
            some, size, first = [], 0, at + 1
    if some:
        yield first, some


def hash_spans(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes from one start to the next; bytes of value 0
    at its end don't count."""
    sizes = np.diff(starts, append=len(data))
    within = np.arange(starts[0], len(data), dtype=np.int32)
    within -= np.repeat(starts.astype(np.int32), sizes)
    powers = np.full(sizes.max(), _PRIME, dtype=np.uint64)
    powers[0] = 1
    terms = np.cumprod(powers).take(within)
    terms *= values.take(data[starts[0]:])
    return np.add.reduceat(terms, starts - starts[0])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[bytes], words: int = 5,
             values: np.ndarray = WORD_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words of the texts, and the text of each.

    Words are runs of bytes whose ``values`` are not 0: letters and digits, whose
    case doesn't count for A to Z.  A text
    of fewer words is one shingle, a text without words has none."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    letter = values.take(data) != 0
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = hash_spans(data, starts, values)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    total = mix(hashes)
    for i in range(1, words):
        nxt = np.zeros_like(hashes)
        nxt[:-i] = np.where(text[i:] == text[:-i], hashes[i:], 0)
        total = mix(total * np.uint64(3) + nxt)
    whole = np.zeros(len(text), dtype=bool)
    whole[:len(text) - words + 1] = text[words - 1:] == text[:len(text) - words + 1]
    whole[0] |= True
    whole[1:] |= text[1:] != text[:-1]  # the first of each text, whatever its length
    return total[whole], text[whole]
