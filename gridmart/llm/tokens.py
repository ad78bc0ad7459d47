"""Words and word hashes of many texts at once, as numpy arrays over Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_LOWER = np.array([ord(chr(c).lower()) if c < 128 else c for c in range(256)], np.uint8)
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Words of some texts: the row each is from, its bytes within that row's text, and its hashes."""

    rows: np.ndarray
    pieces: np.ndarray  # words of one piece are neighbours in the text
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    stems: dict[int, np.ndarray]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _pieces(offsets: np.ndarray, data: np.ndarray, overlap: int) -> Iterator[tuple[int, int, int]]:
    """``(row, start, end)``: whole texts, and long ones cut between words into overlapping pieces."""
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while b - a > CHUNK_BYTES + overlap:
            end = a + CHUNK_BYTES + overlap
            gaps = np.flatnonzero(~_WORD[data[end - 4096:end]])
            end = end - 4096 + int(gaps[-1]) if len(gaps) else end
            yield row, a, end
            gaps = np.flatnonzero(~_WORD[data[end - overlap:end - overlap + 4096]])
            a = end - overlap + (int(gaps[0]) if len(gaps) else 0)
        yield row, a, b


def words(texts: pa.Array, overlap: int = 4096, stems: tuple[int, ...] = ()) -> Iterator[Words]:
    """Words of a string column in chunks of a few megabytes, NULL as empty.

    A word is a run of letters, digits and non-ASCII characters, A-Z lower-cased. Texts longer than a
    chunk come in pieces that share ``overlap`` bytes. ``stems`` asks for hashes of first bytes too.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    waiting, size = [], 0
    for piece in _pieces(offsets, data, overlap):
        waiting.append(piece)
        size += piece[2] - piece[1]
        if size >= CHUNK_BYTES:
            yield _hashed(data, offsets, waiting, stems)
            waiting, size = [], 0
    if waiting:
        yield _hashed(data, offsets, waiting, stems)


def _hashed(data: np.ndarray, offsets: np.ndarray, pieces: list[tuple[int, int, int]],
            stems: tuple[int, ...]) -> Words:
    rows, begins, finishes = np.array(pieces, np.int64).T
    sizes = finishes - begins
    text = np.concatenate([_LOWER[data[a:b]] for _, a, b in pieces])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = _WORD[text]
    cut = np.zeros(len(text) + 1, bool)
    cut[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    powers = np.full(len(text) + 1, _BASE, np.uint64)
    powers[0] = 1
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(_CODES[text] * np.cumprod(powers)[:-1], out=sums[1:])
    powers[1:] = _UNBASE
    unpowers = np.cumprod(powers)[starts]
    owner = np.searchsorted(edges, starts, "right") - 1
    shift = begins[owner] - edges[owner] - offsets[rows[owner]]
    short = {n: mixed((sums[np.minimum(ends, starts + n)] - sums[starts]) * unpowers + np.uint64(n)) for n in stems}
    return Words(rows[owner], owner, starts + shift, ends + shift, mixed((sums[ends] - sums[starts]) * unpowers), short)
