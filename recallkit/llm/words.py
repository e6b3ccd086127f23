"""Words of a text and stable hashes of them, shared by the Python-side operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: space and the ASCII controls tab to carriage return.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def split_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ``text`` in order; null has none.

    ``bytes.split`` separates at exactly the characters of ``WORD_GAP``.
    """
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_array(text: Column) -> Column:
    """The same words as a SQL array expression; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row.

    The optimizer may copy a column's expression to every place that reads it,
    even into a function that runs for each array element.  A lambda's argument
    is never copied.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


class Memo(dict):
    """Dictionary that computes missing values."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class BoundedMemo(Memo):
    """Memo of at most ``limit`` values, whatever the vocabulary of a long-running task.

    When half of them are new, the older half goes, except what was used since.
    """

    def __init__(self, compute, limit: int = 600_000):
        super().__init__(compute)
        self._half, self._older = limit // 2, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


# Bytes of text that are hashed at once.
PIECE = 1 << 16
# A random number for each byte, and the powers that its place in a word multiplies it with.
LETTERS = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
POWERS = np.cumprod(np.array([1] + [0xD6E8FEB86659FD93] * PIECE, np.uint64))


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a UTF-8 text starts and ends, in bytes."""
    data = np.frombuffer(text, np.uint8)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = (data == 32) | (data - np.uint8(9) < 5)
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each word of ``text`` in order, the same in every process.

    A word's hash is a polynomial of its bytes, taken from running sums over
    the text.  So no word becomes an object and none has to be remembered.
    """
    encoded = (text or "").encode("utf-8", "surrogatepass")
    data, (starts, ends) = np.frombuffer(encoded, np.uint8), word_bounds(encoded)
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        after = int(np.searchsorted(ends, first + PIECE, "right"))
        if after == at:  # a word longer than a piece
            out[at], at = xxhash.xxh3_64_intdigest(data[first:ends[at]]), at + 1
            continue
        part = data[first:ends[after - 1]]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(LETTERS[part] * POWERS[:len(part)], out=total[1:])
        begin = starts[at:after] - first
        # Every word is brought to the same power, wherever it stands.
        out[at:after] = (total[ends[at:after] - first] - total[begin]) * POWERS[PIECE - begin]
        at = after
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, by the run's first word."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    factor = 0x9E3779B97F4A7C15
    # Build runs of 1, 2, 4, ... words and append the powers of two that make up ``length``.
    power, span, total, done = hashes, 1, None, 0
    left = length
    while left:
        if left & 1:
            shift = np.uint64(pow(factor, span, 1 << 64))
            total = power if total is None else (
                total[: len(power) - done] * shift + power[done:]
            )
            done += span
        left >>= 1
        if left:
            shift = np.uint64(pow(factor, span, 1 << 64))
            power = power[: len(power) - span] * shift + power[span:]
            span *= 2
    total = total[: len(hashes) - length + 1]
    # Mix, so that any bits of the result are usable as a bucket.
    total = total ^ (total >> np.uint64(32))
    total = total * np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))
