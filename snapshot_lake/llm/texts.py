"""Vectorized tokenization, shingling and hashing of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapshot_lake.llm import arrays

# Byte class lookup tables: a word is a maximal run of bytes of the same class, and class 0 marks delimiters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    1 if is_alnum else 2 * is_non_space
    for is_alnum, is_non_space in zip(ALPHANUMERIC, NOT_SPACE)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as concatenated UTF-8 bytes with offsets. Nulls are treated as empty strings."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        values = as_contiguous_array(column.cast(pa.large_binary()).fill_null(b""))
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, class_table: bytes) -> Words:
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.append(arrays.is_first(byte_classes), True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[word_runs]
        return Words(
            self,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.offsets),
        )

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Unicode code points of all texts and the per-text offsets."""
        lengths = pc.utf8_length(
            binary_array(self.data, self.offsets).cast(pa.string())
        ).to_numpy()
        return np.frombuffer(
            self.data.decode().encode("utf-32-le"), np.uint32
        ), arrays.lengths_to_offsets(lengths)

    def eight_bytes(self) -> np.ndarray:
        """Return the little-endian uint64 starting at each byte position, zero-padded past the end of the data."""
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte spans as a binary array."""
        data = np.frombuffer(self.data, np.uint8)
        batches = arrays.bounded_slices(ends - starts, 1 << 20)
        span_bytes = b"".join(
            data[arrays.concat_ranges(starts[batch], (ends - starts)[batch])].tobytes()
            for batch in batches
        )
        return binary_array(span_bytes, arrays.lengths_to_offsets(ends - starts))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given byte spans removed. Spans must be sorted, disjoint and each within one text."""
        remaining_bytes = b"".join(
            self.data[a:b]
            for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(self.data)])
        )
        removed_before = arrays.lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return binary_array(remaining_bytes, self.offsets - removed_before)


@dataclass(frozen=True)
class Words:
    """The byte spans of all words in a batch of texts; ``offsets`` delimits the words of each text."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = self.texts.eight_bytes()
        lengths = self.ends - self.starts
        head_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = arrays.mix64(
            head_blocks + lengths.astype(np.uint64) * arrays.GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        block_indices = arrays.concat_ranges(1, tail_counts)
        positions = np.repeat(self.starts[long_words], tail_counts) + 8 * block_indices
        tail_blocks = (
            blocks[positions]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(self.ends[long_words], tail_counts) - positions, 8)
            ]
        )
        hashes[long_words] += np.add.reduceat(
            arrays.hash_columns(tail_blocks, block_indices),
            arrays.lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes

    def shingle_offsets(self, width: int) -> np.ndarray:
        """Return the per-text shingle offsets. A text with 1 to ``width`` words has exactly one shingle."""
        return arrays.lengths_to_offsets(
            np.maximum(self.counts - width + 1, self.counts > 0)
        )

    def shingle_columns(self, values: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield one array of word values per shingle position, zero-padded for texts shorter than ``width``."""
        offsets = self.shingle_offsets(width)
        shingle_starts = arrays.concat_ranges(self.offsets[:-1], np.diff(offsets))
        for position in range(width):
            column = values.take(shingle_starts + position, mode="clip")
            column[offsets[:-1][(self.counts > 0) & (self.counts <= position)]] = 0
            yield column

    def shingle_hashes(self, width: int) -> np.ndarray:
        columns = self.shingle_columns(self.hashes(), width)
        hashes = next(columns)
        for column in columns:
            hashes = hashes * arrays.GOLDEN_GAMMA + column
        return arrays.mix64(hashes)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row. Return the values and their new offsets."""
    values = arrays.sort_rows(values, offsets)
    is_first = arrays.is_first(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def as_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray | dict) -> pa.Array:
    """Build an Arrow list array. The elements are structs if ``values`` maps field names to columns."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(
            [pa.array(column) for column in values.values()], list(values)
        )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def list_values_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its values and offsets. Nulls are treated as empty lists."""
    lists = as_contiguous_array(column)
    return lists.flatten(), arrays.lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
