"""Exact k-mer matching of reads against a target genome.

A read position p matches when the k bases starting at p equal a k-mer of the
target or of its reverse complement; a window holding anything but A, C, G, T
never matches. ``covered`` counts read positions inside at least one matching
window. Bases are packed two bits each, so a 15-mer is a 30-bit integer, and a
table of one bit per possible k-mer (128 MiB) describes a target of any size.

The per-read work runs in an Arrow-batched pandas UDF: a batch of reads is
concatenated into one byte buffer, window codes are computed for the whole
buffer at once, and windows that cross from one read into the next are masked
out, so there is no Python loop over reads or bases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

K = 15

_CODE = np.full(256, 4, dtype=np.uint8)
for _i, _b in enumerate(b"ACGT"):
    _CODE[_b] = _i


def _window_codes(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """2-bit codes of every window of ``buf`` and whether the window is all ACGT."""
    codes = _CODE[buf]
    n = codes.shape[0]
    if n < K:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
    m = n - K + 1
    clean = np.ones(m, dtype=bool)
    bad = np.flatnonzero(codes > 3)
    for back in range(K):
        spoiled = bad - back
        clean[spoiled[(spoiled >= 0) & (spoiled < m)]] = False
    # 15 = 8 + 4 + 3 bases: build 4-mers, then 8-mers, then join the pieces
    v = (codes & 3).astype(np.uint32)
    c4 = (v[0:n - 3] << 6) | (v[1:n - 2] << 4) | (v[2:n - 1] << 2) | v[3:n]
    c8 = (c4[0:n - 7] << 8) | c4[4:n - 3]
    out = (c8[0:m] << 14) | (c4[8:8 + m] << 6) | (v[12:12 + m] << 4) | (v[13:13 + m] << 2) | v[14:14 + m]
    return out.astype(np.int64), clean


MAX_SLICE_BASES = 500_000  # scoring takes about 100 bytes a base
PAGE_BITS = 18  # k-mers of a page share their first bits


class KmerTable:
    """Which k-mers a target holds, one bit each.

    It travels as compressed pages, which take little room for a small target,
    and unpacks them when a process first asks.
    """

    def __init__(self, pages: dict[int, bytes]):
        self.pages, self._bits = pages, None

    def holds(self, codes: np.ndarray) -> np.ndarray:
        if self._bits is None:
            size = 1 << (PAGE_BITS - 3)
            self._bits = np.zeros(4 ** K // 8, dtype=np.uint8)
            for page, packed in self.pages.items():
                self._bits[page * size:(page + 1) * size] = np.frombuffer(zlib.decompress(packed), np.uint8)
        return ((self._bits[codes >> 3] >> (codes & 7).astype(np.uint8)) & 1).astype(bool)


def target_pages(seqs: Iterable[str]) -> dict[int, np.ndarray]:
    """The pages of a :class:`KmerTable` for all clean windows of ``seqs`` and their reverse complements."""
    pages: dict[int, np.ndarray] = {}
    for piece in _pieces(seqs):
        for strand in (piece, piece[::-1].translate(bytes.maketrans(b"ACGT", b"TGCA"))):
            codes, clean = _window_codes(np.frombuffer(strand, dtype=np.uint8))
            found = np.unique(codes[clean])
            numbers = found >> PAGE_BITS
            for page, own in zip(np.unique(numbers), np.split(found, np.flatnonzero(np.diff(numbers)) + 1)):
                if int(page) not in pages:
                    pages[int(page)] = np.zeros(1 << (PAGE_BITS - 3), np.uint8)
                at = own & ((1 << PAGE_BITS) - 1)
                np.bitwise_or.at(pages[int(page)], at >> 3, (1 << (at & 7)).astype(np.uint8))
    return pages


def _pieces(seqs: Iterable[str]) -> Iterator[bytes]:
    """Long sequences cut, and short ones joined by an ``N``, to about ``MAX_SLICE_BASES``; no window is lost or new."""
    waiting, size = [], 0
    for seq in seqs:
        for start in range(0, len(seq), MAX_SLICE_BASES):
            piece = seq[start:start + MAX_SLICE_BASES + K - 1].encode("ascii", "replace")
            if waiting and size + len(piece) > MAX_SLICE_BASES:
                yield b"N".join(waiting)
                waiting, size = [], 0
            waiting.append(piece)
            size += len(piece) + 1
    if waiting:
        yield b"N".join(waiting)


def packed_pages(pages: dict[int, np.ndarray]) -> dict[int, bytes]:
    return {page: zlib.compress(bits.tobytes(), 1) for page, bits in pages.items()}


def covered_bases(seqs: pd.Series, target: KmerTable) -> pd.Series:
    """Covered positions of each read in ``seqs``.

    The batch is cut into slices of at most ``MAX_SLICE_BASES`` bases (a
    longer read forms a slice of its own) so memory stays bounded for long
    reads; each slice is scored in one vectorised pass.
    """
    lengths = seqs.fillna("").str.len().to_numpy(dtype=np.int64)
    out = []
    start, acc = 0, 0
    for i, n in enumerate(lengths):
        if acc and acc + n > MAX_SLICE_BASES:
            out.append(_covered_slice(seqs.iloc[start:i], target))
            start, acc = i, 0
        acc += n
    out.append(_covered_slice(seqs.iloc[start:], target))
    return pd.Series(np.concatenate(out) if out else np.zeros(0, dtype=np.int32), index=seqs.index)


def _covered_slice(seqs: pd.Series, target: KmerTable) -> np.ndarray:
    filled = seqs.fillna("")
    lengths = filled.str.len().to_numpy(dtype=np.int64)
    buf = np.frombuffer("N".join(filled.tolist()).encode("latin-1", "replace"), dtype=np.uint8)
    codes, clean = _window_codes(buf)
    hits = np.flatnonzero(target.holds(codes) & clean)  # no window with the N between two reads is clean
    # a hit covers k positions, less those that the next one covers too
    covered = np.minimum(np.diff(hits, append=hits[-1:] + K), K)
    before = np.concatenate(([0], np.cumsum(covered)))
    starts = np.concatenate(([0], np.cumsum(lengths + 1)))
    return np.diff(before[np.searchsorted(hits, starts)]).astype(np.int32)


def covered_bases_slow(seq: str, kmer_set: set[str], k: int = K) -> int:
    """Plain-Python statement of the same measure, used to test the vectorised one."""
    hits = [p for p in range(len(seq) - k + 1) if seq[p:p + k] in kmer_set]
    covered = set()
    for p in hits:
        covered.update(range(p, p + k))
    return len(covered)


def target_kmer_strings(seq: str, k: int = K) -> set[str]:
    rc = seq[::-1].translate(str.maketrans("ACGT", "TGCA"))
    out = set()
    for s in (seq, rc):
        for p in range(len(s) - k + 1):
            w = s[p:p + k]
            if set(w) <= set("ACGT"):
                out.add(w)
    return out


def window_codes(seq: bytes) -> np.ndarray:
    """Codes of all clean windows of one sequence."""
    codes, clean = _window_codes(np.frombuffer(seq, dtype=np.uint8))
    return codes[clean]


def target_windows(seq: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a target's clean windows on both strands in ascending order, and where each starts on the forward strand."""
    forward = seq.encode("ascii", "replace")
    codes, clean = _window_codes(np.frombuffer(forward, dtype=np.uint8))
    back, back_clean = _window_codes(np.frombuffer(forward[::-1].translate(bytes.maketrans(b"ACGT", b"TGCA")), dtype=np.uint8))
    every = np.concatenate([codes[clean], back[back_clean]])
    places = np.concatenate([np.flatnonzero(clean), len(seq) - K - np.flatnonzero(back_clean)])
    order = np.argsort(every, kind="stable")
    return every[order], places[order]
