"""Vectorised word splitting and 64-bit hashing of Arrow string columns.

The functions work on the raw UTF-8 bytes of a whole column, so no Python
string is made per word.  Bytes are handled in slices that end between words,
which keeps the working memory at a few dozen megabytes however long a text is.
"""

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE = 0x2545F4914F6CDD1D  # odd, so it has an inverse modulo 2**64

#: 0 for ASCII white space (the space and tab to carriage return), 1 for all other bytes.
NOT_SPACE = (~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])).astype(np.uint8)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser that spreads every input bit over all 64 output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % 2**64, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``n`` of each."""
    size = max(SLICE_BYTES, 1 << (n - 1).bit_length()) + 1
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = _powers(BASE, size), _powers(pow(BASE, -1, 2**64), size)
    return _POWERS[size]


class Spans:
    """Hashes of any spans of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values))
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.total[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        own = (self.total[ends] - self.total[starts]) * self.down[starts]
        return mix(own + (ends - starts).astype(np.uint64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes, and the offset of each text in them (one more than texts).

    Null texts count as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _cuts(gap: np.ndarray, breaks: np.ndarray) -> list[int]:
    """Places to slice at, each where no word crosses: after a gap byte or at a text's start."""
    cuts, at, n = [0], 0, len(gap)
    while n - at > SLICE_BYTES:
        near = at + SLICE_BYTES
        start = breaks[np.searchsorted(breaks, near, side="right") - 1]
        back = gap[max(at, near - 4096) : near]
        last = near - 1 - int(np.argmax(back[::-1])) if back.any() else at
        cut = max(int(start), last + 1 if last > at else at)
        if cut <= at:  # one word fills the slice: go on to its end
            later = np.flatnonzero(gap[near:])[:1]
            ahead = breaks[np.searchsorted(breaks, near, side="right") :][:1]
            cut = int(min([n, *(near + later), *ahead]))
        cuts.append(cut)
        at = cut
    return [*cuts, n]


def hash_words(
    data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = NOT_SPACE, fold: np.ndarray = LOWER
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into maximal runs of bytes of one kind and hash each run.

    ``kinds`` gives the kind of each of the 256 byte values; bytes of kind 0
    separate words and are left out.  ``fold`` maps bytes before hashing.  Returns the words' hashes, their start and end bytes,
    and the index of each text's first word (one more than texts).
    """
    kind = kinds[data]
    gap = kind == 0
    hashes, starts, ends = [], [], []
    breaks = np.unique(offsets[:-1][offsets[:-1] < len(data)]) if len(data) else offsets[:0]
    cuts = _cuts(gap, breaks) if len(data) else [0, 0]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if a == b:
            continue
        word, change = ~gap[a:b], kind[a + 1 : b] != kind[a : b - 1]
        first = word.copy()
        first[1:] &= change
        inside = breaks[np.searchsorted(breaks, a) : np.searchsorted(breaks, b)] - a
        first[inside] = word[inside]
        last = word.copy()
        last[:-1] &= change | first[1:]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes.append(Spans(BYTE_VALUES[fold[data[a:b]]]).hashes(s, e))
        starts.append(s + a)
        ends.append(e + a)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = join(starts, np.int64)
    return join(hashes, np.uint64), start, join(ends, np.int64), np.searchsorted(start, offsets)


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, ascending, with the offset of each text in them."""
    values = values.copy()
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[a:b].sort()
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[1:] != values[:-1]
    new[offsets] = True
    kept = np.concatenate([[0], np.cumsum(new[:-1])])
    return values[new[:-1]], kept[offsets]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``size``-word shingles of each text, and each text's offset in them.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words, _, _, first = hash_words(*text_bytes(column))
    count = np.diff(first)
    short = (count > 0) & (count < size)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = mix(rolled + GOLDEN) + words[k : k + len(rolled)]
    each = np.where(short, 1, np.maximum(count - size + 1, 0))
    offsets = np.concatenate([[0], np.cumsum(each)])
    where = np.arange(offsets[-1]) + np.repeat(first[:-1] - offsets[:-1], each)
    values = np.zeros(len(where), np.uint64)
    whole = where < len(rolled)
    values[whole] = rolled[where[whole]]
    for i in np.flatnonzero(short):
        h = count[i : i + 1].astype(np.uint64)
        for w in words[first[i] : first[i + 1]]:
            h = mix(h + GOLDEN) + w
        values[offsets[i]] = h[0]
    return distinct_per_text(mix(values), offsets)
