"""NumPy views of Arrow text columns, shared by the text operators.

A batch of texts arrives from Spark as one byte buffer with offsets.  Cutting
it into words and hashing them works on that buffer with whole-array
operations, so no Python object is made per word; only distinct words ever
become Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

SPACES = (0x20, *range(0x09, 0x0E))
#: For each byte, the lower-case one.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LETTER = np.array([chr(byte).isalpha() and byte < 0x80 for byte in range(256)])
_ASCII_MARK = np.array([0x20 < byte < 0x7F and not chr(byte).isalpha() for byte in range(256)])
_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
#: First bytes of the UTF-8 characters among which non-ASCII white space and U+2581 lie.
_DOUBTFUL_LEADS = (0xC2, 0xE1, 0xE2, 0xE3)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the offsets of each; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if buffers[2] is None or len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(buffers[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def row_slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes; one long text stays whole."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = hashes ^ (hashes >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 5 << 20,
                  ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches of about ``size`` bytes of text, which bounds what a task holds, with their text bytes and offsets."""
    for batch in batches:
        data, offsets = text_buffer(batch.column(column))
        for first, last in row_slices(offsets, size):
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
        batch = data = offsets = None
        pa.default_memory_pool().release_unused()  # Spark runs the next task in this process


class SpanHasher:
    """64-bit hashes of byte spans from running sums, so cost doesn't depend on span length.

    ``byte_class`` maps each byte before hashing (to fold letter case, say).
    """

    def __init__(self, byte_class: np.ndarray | None = None):
        classes = np.arange(256) if byte_class is None else byte_class
        self.table = np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64)[classes]
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _extend(self, size: int) -> None:
        if len(self.powers) < size:
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            for name, base in (("powers", _MULTIPLIER), ("inverses", inverse)):
                steps = np.full(size, base & _MASK, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def many(self, data: np.ndarray, starts: np.ndarray, ends: list[np.ndarray]) -> np.ndarray:
        """Hashes of spans that begin alike: a column for each array of ends."""
        self._extend(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.table[data] * self.powers[:len(data)], out=sums[1:])
        before, back = sums[starts], self.inverses[starts]
        return np.stack([mix((sums[end] - before) * back + (end - starts).astype(np.uint64)) for end in ends], axis=1)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.many(data, starts, [ends])[:, 0]


def word_spans(data: np.ndarray, offsets: np.ndarray, spaces: tuple[int, ...] = SPACES,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs of bytes other than ``spaces``), and the words of each text."""
    space = np.ones(len(data) + 1, bool)
    space[:-1] = np.isin(np.arange(256), spaces)[data]
    begins = ~space[:-1]
    begins[1:] &= space[:-2]
    inner = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[inner] = ~space[inner]
    starts = np.flatnonzero(begins)
    stops = space[1:].copy()
    stops[offsets[1:][offsets[1:] > 0] - 1] = True
    ends = np.flatnonzero(stops & ~space[:-1]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def letter_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut further where Latin letters meet ASCII digits or punctuation, so fewer distinct ones are left.

    No cut follows an apostrophe, as a tokenizer may keep it with the letters after it.
    """
    starts, ends, counts = word_spans(data, offsets)
    if not len(starts):
        return starts, ends, counts
    letter, other = _LETTER[data], _ASCII_MARK[data]
    lead = np.flatnonzero(data == 0xC3)  # U+00C0 to U+00FF: letters but for the signs of times and division
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
    letter[lead] = letter[lead + 1] = True
    cuts = letter[:-1] & other[1:] | other[:-1] & (data[:-1] != 0x27) & letter[1:]
    cuts = np.flatnonzero(cuts) + 1
    begins, stops = np.zeros((2, len(data) + 1), bool)
    begins[starts] = begins[cuts] = stops[ends] = stops[cuts] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops), np.diff(np.searchsorted(starts, offsets))


def segment_spans(data: np.ndarray, offsets: np.ndarray, spaces: tuple[int, ...] = SPACES,
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts before the white space that follows a word, so the pieces join to the whole text.

    No cut follows a character that could itself be white space outside ASCII,
    so a tokenizer that splits on Unicode white space sees nothing new at a cut.
    """
    space = np.isin(np.arange(256), spaces)[data]
    cuts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    last = data[cuts - 1]
    lead = last.copy()
    for back in (2, 3, 4):
        unfinished = (lead >= 0x80) & (lead < 0xC0)
        lead = np.where(unfinished, data[np.maximum(cuts - back, 0)], lead)
    cuts = cuts[~np.isin(lead, _DOUBTFUL_LEADS)]
    begins = np.zeros(len(data), bool)
    begins[cuts] = True
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``values[start:start + length]`` for every pair."""
    ends = np.cumsum(lengths)
    if not len(ends) or ends[-1] == 0:
        return values[:0]
    shift = np.repeat(starts - (ends - lengths), lengths)
    shift += np.arange(ends[-1])
    return values[shift]


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list column from concatenated values."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encode_distinct(data: np.ndarray, offsets: np.ndarray, spans, encode, hasher: SpanHasher,
                    block: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts whose pieces encode independently: each distinct piece is encoded once.

    ``spans`` cuts bytes and offsets into pieces; ``encode`` turns a list of
    distinct pieces into a list of id lists, which are joined back by position.
    Returns all ids one after the other and the number of ids of each text.
    """
    keys, begins, stops = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    counts = [np.zeros(0, np.int64)]
    for first, last in row_slices(offsets, block):
        base = offsets[first]
        part = data[base:offsets[last]]
        starts, ends, per_text = spans(part, offsets[first:last + 1] - base)
        keys.append(hasher(part, starts, ends))
        begins.append(starts + base)
        stops.append(ends + base)
        counts.append(per_text)
    keys, begins, stops, counts = map(np.concatenate, (keys, begins, stops, counts))
    _, sample, place = np.unique(keys, return_index=True, return_inverse=True)
    raw = data.tobytes()
    ids = encode([raw[a:b].decode("utf-8", "replace")
                  for a, b in zip(begins[sample].tolist(), stops[sample].tolist())])
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.int32, int(sizes.sum()))
    lengths = sizes[place]
    tokens = ragged_take(flat, (np.cumsum(sizes) - sizes)[place], lengths)
    sums = np.append(0, np.cumsum(lengths))
    return tokens, np.diff(sums[np.append(0, np.cumsum(counts))])
