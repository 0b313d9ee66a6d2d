"""Vectorised hashing of words and word windows, over whole batches of texts.

All functions work on NumPy arrays of one Arrow batch, so their memory is
bounded by the batch. Hashes are 64-bit, depend on bytes alone and are the same
on every executor and in every run.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_FORWARD = _powers(_BASE, _CHUNK + 1)
_BACKWARD = _powers(_BASE_INVERSE, _CHUNK + 1)


def token_bounds(is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of True."""
    edges = np.flatnonzero(np.diff(is_word.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans hash alike wherever they lie.

    The spans must be in order and must not overlap. The bytes are worked
    through in pieces, so a batch of any length needs the same powers.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        first = int(starts[done])
        upto = max(int(np.searchsorted(ends, first + _CHUNK, side="right")), done + 1)
        last = int(ends[upto - 1])
        if last - first > _CHUNK:
            out[done] = _long_span(data[first:last])
        else:
            codes = _BYTE_CODES[data[first:last]] * _FORWARD[: last - first]
            sums = np.zeros(last - first + 1, dtype=np.uint64)
            np.cumsum(codes, out=sums[1:])
            s, e = starts[done:upto] - first, ends[done:upto] - first
            out[done:upto] = (sums[e] - sums[s]) * _BACKWARD[s]
        done = upto
    return mix(out ^ (ends - starts).astype(np.uint64))


def _long_span(data: np.ndarray) -> np.uint64:
    total, scale = np.uint64(0), np.uint64(1)
    with np.errstate(over="ignore"):
        for i in range(0, len(data), _CHUNK):
            piece = data[i : i + _CHUNK]
            total += np.sum(_BYTE_CODES[piece] * _FORWARD[: len(piece)], dtype=np.uint64) * scale
            scale *= _FORWARD[_CHUNK]
    return total


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * _BASE + words[i : i + n]
    return mix(total)


class TextBatch:
    """The words of a batch of texts as hashes, with each text's word range.

    A-Z count as a-z. `separators` is a table of 256 booleans: the bytes that
    end a word; a space must be one of them. NULL has no words.
    """

    def __init__(self, texts: list[bytes | None], separators: np.ndarray):
        texts = [t or b"" for t in texts]
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        data = np.frombuffer(b" ".join(texts).lower(), dtype=np.uint8)
        start, end = token_bounds(~separators[data])
        text_start = np.concatenate([[0], np.cumsum(sizes + 1)])
        self.words = span_hashes(data, start, end)
        self.first = np.searchsorted(start, text_start)

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, i: int) -> np.ndarray:
        """The word hashes of text i, in order."""
        return self.words[self.first[i] : self.first[i + 1]]

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first)


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The distinct hashes, sorted."""
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans that is True on the given inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII byte that is neither a digit nor a letter; with A-Z lowered first.
NOT_ALPHANUMERIC = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
