"""Hashes of words and of runs of words, computed for whole Arrow columns of text at once.

Texts are handled as UTF-8 bytes. A table says for each byte whether it separates words, and
folds A to Z to lower case; bytes of non-ASCII characters always belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def separator_table(separators: list[int], zero: int = 0) -> np.ndarray:
    """A table of bytes that makes ``separators`` zero; a zero character becomes ``zero``."""
    table = _LOWER.copy()
    table[0] = zero
    table[separators] = 0
    return table


# Words between ASCII white space, and words of letters, digits and non-ASCII characters.
# A zero character belongs to a word between white space; it becomes 255, which UTF-8 never uses.
SPACED = separator_table([0x20, *range(0x09, 0x0E)], zero=255)
ALNUM = separator_table([b for b in range(128) if not chr(b).isalnum()])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}
CHUNK_BYTES = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a bijection, so it adds no collisions."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, step in (("up", _STEP), ("down", _BACK)):
            steps = np.full(size, step, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


class Words:
    """Words of a few texts: ``hashes``, byte spans ``starts`` and ``ends`` in ``data``, and
    ``first``, where text i has the words ``first[i]`` to ``first[i + 1]``. ``raw`` are the texts as they came."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, table: np.ndarray):
        self.raw, self.data = data, table[data]
        inside = self.data != 0
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        full = offsets[:-1] < offsets[1:]
        heads, tails = offsets[:-1][full], offsets[1:][full] - 1
        begins[heads] = inside[heads]
        finishes[tails] = inside[tails]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, offsets)
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.data * up[:len(data)], dtype=np.uint64, out=sums[1:])
        self.hashes = mixed((sums[self.ends] - sums[self.starts]) * down[self.starts] + (self.ends - self.starts).astype(np.uint64))

    def runs(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; those that pass the end of a text count for nothing."""
        n = max(len(self.hashes) - size + 1, 0)
        out = np.zeros(n, np.uint64)
        for k in range(size):
            out = out * _STEP + self.hashes[k:k + n]
        return mixed(out + np.uint64(size))

    def text(self, start: int, size: int) -> bytes:
        """``size`` words from word ``start`` on, as normalised and with single spaces."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.starts[start:start + size], self.ends[start:start + size]))


def word_chunks(column: pa.Array, table: np.ndarray) -> Iterator[tuple[int, Words]]:
    """The words of a text column, some texts at a time, each with the row of its first text.

    Null texts are empty. A chunk holds about a megabyte, or one longer text.
    """
    column = pa.concat_arrays([column.fill_null("").cast(pa.large_string())])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1, row + 1)
        yield row, Words(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], table)
        row = end
