"""Word windows of many texts at once, as 64-bit hashes in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def slices(column: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts of an Arrow column in slices of about two megabytes (a longer text is one
    of its own): index of the first text, the UTF-8 bytes, and where each text starts, with
    one more entry for the end. Nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, text[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word (a run without ASCII white space), and the index of
    each text's first word, with one more entry for the end."""
    white = WHITE[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[starts] = True
    begins = np.flatnonzero(~white & (edge[:-1] | np.concatenate([[True], white[:-1]])))
    ends = np.flatnonzero(~white & (edge[1:] | np.concatenate([white[1:], [True]]))) + 1
    return begins, ends, np.searchsorted(begins, starts)


def word_hashes(text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes: sums of eight-byte pieces, each mixed with its place."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    pieces = np.lib.stride_tricks.as_strided(padded, (len(text) + 1, 8), (1, 1))
    lengths = ends - begins
    hashes = lengths.astype(np.uint64)
    active = np.arange(len(begins))
    for place in range(0, int(lengths.max(initial=0)), 8):
        active = active[lengths[active] > place]
        piece = np.ascontiguousarray(pieces[begins[active] + place]).view(np.uint64)[:, 0]
        spare = np.clip(place + 8 - lengths[active], 0, 8).astype(np.uint64) * np.uint64(8)
        hashes[active] = mix((hashes[active] ^ (piece << spare)) * np.uint64(BASE) + np.uint64(place))
    return hashes


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive words, whichever texts they are in."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(count, np.uint64)
    for place in range(size):
        hashes = hashes * np.uint64(BASE) + words[place : place + count]
    return mix(hashes)
