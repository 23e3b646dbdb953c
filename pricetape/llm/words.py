"""Vectorised words and word shingles of whole text columns, straight from Arrow buffers.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``),
with A-Z lower-cased. Words and shingles are known by 64-bit hashes, so two
different words share one only with a chance of about ``n * n / 2**65``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE = 5

# Bytes of text that one vectorised step works on; a longer text is a step of its own.
STEP_BYTES = 512 << 10

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=_U) + _U(salt << 32)) * _U(0x9E3779B97F4A7C15))


BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE = seeds(256)[LOWER]
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, _U)
    out[0] = 1
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * _U(pow(base, done, 1 << 64))
        done += step
    return out


_POWERS: list[np.ndarray] = []


def _tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, STEP_BYTES) + 1
        _POWERS[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)]
    return _POWERS


@dataclass
class Texts:
    """Some rows' UTF-8 texts end to end; row ``i`` is ``data[starts[i]:starts[i + 1]]``."""

    data: np.ndarray
    starts: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.starts) - 1


def texts(column: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[Texts]:
    """The texts of a string column in steps of bounded size; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(starts, starts[row] + step_bytes, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(data[starts[row]:starts[end]], starts[row:end + 1] - starts[row], row)
        row = end


@dataclass
class Words:
    """Words of some texts in order; text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def words(t: Texts) -> Words:
    n = len(t.data)
    solid = ~BLANK[t.data]
    edge = np.zeros(n + 1, bool)
    edge[t.starts] = True
    before = np.concatenate(([False], solid[:-1])) if n else solid
    begin = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.concatenate((solid[1:], [False])) if n else solid
    end = np.flatnonzero(solid & (~after | edge[1:])) + 1
    up, down = _tables(n + 1)
    sums = np.zeros(n + 1, _U)
    np.cumsum(_BYTE[t.data] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(_U))
    return Words(hashes, begin, end, np.searchsorted(begin, t.starts))


def shingles(w: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs of ``size`` words inside a text, and where each text's begin.

    A text with fewer words, but at least one, has its whole word sequence as
    its one shingle. Text ``i`` has shingles ``first[i]`` to ``first[i + 1]``,
    in order and with repeats.
    """
    n = len(w.hashes)
    counts = np.diff(w.first)
    run = np.zeros(max(n - size + 1, 0), _U)
    for k in range(size):
        run = run * _U(0xD6E8FEB86659FD93) + w.hashes[k:n - size + 1 + k] if len(run) else run
    run = mix(run)
    long = counts >= size
    short = (counts > 0) & ~long
    made = np.where(long, counts - size + 1, short.astype(np.int64))
    first = np.concatenate(([0], np.cumsum(made)))
    out = np.empty(first[-1], _U)
    keep = np.ones(n, bool)
    # Runs that start in the last size - 1 words of a text would reach into the next one.
    for k in range(1, size):
        at = w.first[1:][counts >= k] - k
        keep[at] = False
    starts = np.flatnonzero(keep)
    is_short = np.zeros(len(out), bool)
    is_short[first[:-1][short]] = True
    out[~is_short] = run[starts]
    for i in np.flatnonzero(short):
        value = _U(counts[i])
        for h in w.hashes[w.first[i]:w.first[i + 1]]:
            value = _U((int(value) * 0xD6E8FEB86659FD93 + int(h) + 1) & 0xFFFFFFFFFFFFFFFF)
        out[first[i]] = mix(np.array([value]))[0]
    return out, first
