"""Words of whole Arrow batches as 64-bit hashes, without a Python object per word.

A word is a run of bytes other than the ASCII white space characters. Its hash
comes from running sums over the batch's UTF-8 buffer, so the cost is a few
vectorised passes however the text is cut into documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 21
SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]  # letters count as small


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have:have + more] = out[:more] * np.uint64(pow(base, have, 1 << 64))
        have += more
    return out


_TABLES = [np.empty(0, np.uint64), np.empty(0, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES[0]) < n:
        _TABLES[:] = _powers(FACTOR, n), _powers(INVERSE, n)
    return _TABLES[0], _TABLES[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def portions(batches: Iterator[pa.RecordBatch], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches of about ``size`` bytes, to bound what a task holds beside its input."""
    for batch in batches:
        rows = max(1, int(len(batch) * size / max(1, batch.nbytes)))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()  # else workers keep what their largest batch took


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)


def word_hashes(texts: pa.Array, parts: tuple[int, ...] = ()) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words in reading order, and each row's bounds among them.

    Row ``i`` has the words ``bounds[i]:bounds[i + 1]``. Capital ASCII letters
    count as small ones. The first array holds the hashes of whole words; one
    more follows for each number in ``parts``, with those of the words' first
    so many bytes or, for a negative number, last so many.
    """
    data, offsets = _buffers(texts)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # a row starts a new word even without white space before it
    found, places, at = [], [], 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        if end < len(data):  # cut at white space; a longer word makes a longer piece
            gaps = np.flatnonzero(~_IN_WORD[data[at:end]])
            while not len(gaps) and end < len(data):
                at_end, end = end, min(2 * end - at, len(data))
                gaps = np.flatnonzero(~_IN_WORD[data[at_end:end]]) + (at_end - at)
            end = at + int(gaps[-1]) + 1 if len(gaps) else end
        piece = data[at:end]
        inside = _IN_WORD[piece]
        breaks = first[at:end]
        before = np.concatenate([[False], inside[:-1]]) & ~breaks
        after = np.concatenate([inside[1:] & ~breaks[1:], [False]])
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        powers, inverses = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * powers[:len(piece)], out=sums[1:])
        cuts = [(starts, ends), *((starts, np.minimum(ends, starts + n)) if n > 0 else (np.maximum(starts, ends + n), ends)
                                  for n in parts)]
        found.append([mixed((sums[e] - sums[s]) * inverses[s]) for s, e in cuts])
        places.append(starts + at)
        at = end
    hashes = [np.concatenate(h) for h in zip(*found)] or [np.empty(0, np.uint64) for _ in (0, *parts)]
    starts = np.concatenate(places) if places else np.empty(0, np.int64)
    return hashes, np.searchsorted(starts, offsets)


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a row, and the rows' bounds among them."""
    length = len(hashes) - n + 1
    if length <= 0:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    out = np.zeros(length, np.uint64)
    for i in range(n):
        out = mixed(out + hashes[i:i + length] * np.uint64(2 * i + 1))
    keep = np.ones(length, bool)
    for back in range(1, n):  # runs that would cross the end of a row
        crossing = bounds[1:-1] - back
        keep[crossing[(crossing >= 0) & (crossing < length)]] = False
    kept = np.concatenate([[0], np.cumsum(keep)])
    return out[keep], kept[np.minimum(bounds, length)]


def _packed(counts: np.ndarray) -> bytes:
    """Compressed integers: all lowest bytes first, as the higher ones are mostly zero."""
    return zstandard.compress(counts.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]


def summed(frame: DataFrame, count: Callable[[pa.RecordBatch], np.ndarray], cells: int, part: int = 1 << 14,
           size: int = 8 << 20) -> np.ndarray:
    """The sum of ``count(batch)``, an array of ``cells`` integers, over all rows of ``frame`` in batches of about ``size`` bytes.

    Tasks add up what they read and send equal parts of their sums to the same
    task, which adds them one by one, so nothing grows with the input but the
    number of messages. The result has a fixed size.
    """
    schema = "part int, counts binary"

    def out(totals: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"part": pa.array(list(totals), pa.int32()),
                                           "counts": pa.array([_packed(t) for t in totals.values()], pa.binary())})

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in portions(batches, size):
            total += count(batch)
        if total.any():
            yield out({i // part: total[i:i + part] for i in range(0, cells, part)})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                totals[i] = totals.get(i, 0) + _unpacked(counts.as_buffer())
        if totals:
            yield out(totals)

    sums = np.zeros(cells, np.int64)
    for row in frame.mapInArrow(local, schema).repartition("part").mapInArrow(merge, schema).collect():
        sums[row.part * part:(row.part + 1) * part] = _unpacked(row.counts)
    return sums
