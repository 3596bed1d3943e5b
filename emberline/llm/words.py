"""Words and word shingles of whole texts as 64-bit hashes, computed in bulk.

Several operators look at every word of every document. They read the texts
of an Arrow batch as one byte buffer and work on it with numpy, so that the
cost per word is a few machine operations instead of a Python call.

White space is the six ASCII characters space, tab, line feed, vertical tab,
form feed and carriage return; everything else belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 1 << 18

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SEED = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xC4CEB9FE1A85EC53)
_SHIFT = np.uint64(32)
_MARKS = np.zeros(256, np.uint8)
_MARKS[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> _SHIFT)) * _MIX
    return h ^ (h >> _SHIFT)


class Texts(Sequence):
    """UTF-8 bytes of the texts in an Arrow column; null is the empty text.

    Texts become Python objects only when they are asked for. A worker that
    turned a whole batch into them would keep most of that memory for its later tasks.
    """

    def __init__(self, column: pa.Array) -> None:
        self.column = column.cast(pa.binary())

    def __len__(self) -> int:
        return len(self.column)

    def __getitem__(self, at: int | slice) -> bytes | list[bytes]:
        if isinstance(at, slice):
            return [t or b"" for t in self.column[at].to_pylist()]
        return self.column[at].as_py() or b""

    def __iter__(self) -> Iterator[bytes]:
        for start, stop in groups(self):
            yield from self[start:stop]

    def sizes(self) -> list[int]:
        """Bytes of each text."""
        return pc.fill_null(pc.binary_length(self.column), 0).to_pylist()


def texts_as_bytes(column: pa.Array) -> Texts:
    """UTF-8 bytes of each text, a few at a time; null is the empty text."""
    return Texts(column)


def groups(texts: Sequence[bytes], size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into ranges of about `size` bytes, one text at least."""
    start = held = 0
    for i, n in enumerate(texts.sizes() if isinstance(texts, Texts) else map(len, texts)):
        held += n
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def is_white(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data - np.uint8(9)) <= 4)


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range data[start:end]."""
    padded = np.frombuffer(data + bytes(8), np.uint8)
    # Every byte position read as a little-endian number of eight bytes.
    eight = np.ndarray(len(data) + 1, "<u8", padded, 0, (1,))
    left = (ends - starts).astype(np.int64)
    h = mix(left.astype(np.uint64) + _SEED)
    at, rows = starts, None
    while len(at):
        cut = ((8 - np.minimum(left, 8)) * 8).astype(np.uint64)
        piece = (eight[at] << cut) if len(at) else at
        if rows is None:
            h = mix((h ^ piece) * _STEP)
            rows = np.flatnonzero(left > 8)
            at, left = at[rows] + 8, left[rows] - 8
        else:
            h[rows] = mix((h[rows] ^ piece) * _STEP)
            more = left > 8
            rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return h


def word_spans(texts: list[bytes], marks: bool = False) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts: the joined bytes, each word's start and end in them,
    and for each text the index of its first word (with the total at the end).

    With `marks`, a run of ASCII punctuation is a word of its own.
    """
    data = b"\n".join(texts)
    kind = np.zeros(len(data) + 2, np.uint8)
    raw = np.frombuffer(data, np.uint8)
    kind[1:-1] = ~is_white(raw)
    if marks:
        kind[1:-1] += _MARKS[raw]
    at = np.flatnonzero(kind[1:] != kind[:-1])
    filled = kind[at + 1] > 0
    starts, ends = at[filled], at[np.flatnonzero(filled) + 1]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first_byte = np.concatenate([[0], np.cumsum(sizes + 1)])
    return data, starts, ends, np.searchsorted(starts, first_byte)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and each text's first index in them."""
    data, starts, ends, first = word_spans([t.lower() for t in texts])
    return span_hashes(data, starts, ends), first


def shingle_sets(texts: Sequence[bytes], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of `width` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    for a, b in groups(texts):
        words, first = word_hashes(texts[a:b])
        rolled = np.zeros(len(words), np.uint64)
        for k in range(width):
            rolled[: len(words) - k] = mix(rolled[: len(words) - k] * _STEP + words[k:])
        for i, j in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if j - i >= width:
                yield np.unique(rolled[i : j - width + 1])
            elif j > i:
                h = np.zeros(1, np.uint64)
                for k in range(i, j):
                    h = mix(h * _STEP + words[k])
                yield h + np.uint64(j - i)
            else:
                yield np.zeros(0, np.uint64)
