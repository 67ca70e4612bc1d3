"""Flat NumPy views of Arrow batches for vectorized text processing."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Token IDs are serialized as one binary value per row, using the training shard layout.
TOKEN_DTYPE = np.dtype("<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of maximal runs of consecutive rows with equal ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def hash_pairs(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair using the SplitMix64 finalizer."""
    hashes = first * np.uint64(0x9E3779B97F4A7C15) + np.asarray(second).astype(
        np.uint64, copy=False
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def match_ascii_chars(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    lookup_table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and the indices into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across tasks."""
    uniques, indices = distinct(strings)
    values = uniques.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.array(
        [xxhash.xxh3_64_intdigest(value, seed) for value in values], np.uint64
    )[indices]


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: np.dtype) -> "Ragged":
        values = np.array([value for row in rows for value in row], dtype)
        return cls(
            values, lengths_to_offsets(np.array([len(row) for row in rows], np.int64))
        )

    @classmethod
    def of_binary(cls, strings: pa.Array, dtype: np.dtype = np.uint8) -> "Ragged":
        """View the bytes of an Arrow string or binary array as rows of ``dtype`` values."""
        binary = strings.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate vertically, appending the rows of each part in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    @classmethod
    def side_by_side(cls, *parts: "Ragged") -> "Ragged":
        """Concatenate horizontally, joining row ``i`` of each part into output row ``i``."""
        order = np.arange(len(parts) * len(parts[0])).reshape(len(parts), -1).T.ravel()
        interleaved = cls.stack(parts).take(order)
        return cls(interleaved.values, interleaved.offsets[:: len(parts)])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sums(self) -> np.ndarray:
        """Sum each row separately, so results do not depend on other rows in the batch."""
        sums = np.zeros(len(self))
        non_empty_rows = np.flatnonzero(self.lengths)
        sums[non_empty_rows] = np.add.reduceat(
            self.values, self.offsets[non_empty_rows]
        )
        return sums

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def regroup(self, offsets: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive ``offsets`` into one row."""
        return Ragged(self.values, self.offsets[offsets])

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            *map(pa.py_buffer, (self.offsets * self.values.itemsize, self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        return self.to_binary().view(pa.large_string())

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow list-of-structs array from offsets and each field's flat values."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.LargeListArray.from_arrays(offsets, structs)


def add_affixes(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Prepend ``before`` and append ``after`` to each text."""
    before, after, separator = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    return pc.binary_join_element_wise(before, texts, after, separator)


class Words:
    """A batch of texts split into words on ASCII whitespace and ``separators``.

    ``starts`` and ``ends`` are byte offsets into ``text``, where each text is newline-terminated.
    The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: str = ""):
        self.text = Ragged.of_binary(add_affixes(texts, after="\n"))
        self._inside = ~match_ascii_chars(
            self.text.values, string.whitespace + separators
        )
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(boundaries, self.text.offsets) // 2
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        word_bytes = self.text.values[self._inside]
        return Ragged(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).to_strings()

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


class Phrases:
    """Spans of consecutive words, joined by single spaces."""

    def __init__(self, words: Words):
        data = words.text.values.copy()
        data[words.ends] = 0x20
        gap_starts = np.append(0, words.ends + 1)
        extra_separators = concat_ranges(
            gap_starts, np.append(words.starts, len(data)) - gap_starts
        )
        self._joined = np.delete(data, extra_separators).tobytes()
        self._offsets = lengths_to_offsets(words.ends - words.starts + 1)

    def between(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the UTF-8 bytes of each word span ``[start, stop)``."""
        byte_starts = self._offsets[starts].tolist()
        byte_ends = (self._offsets[stops] - 1).tolist()
        return map(self._joined.__getitem__, map(slice, byte_starts, byte_ends))
