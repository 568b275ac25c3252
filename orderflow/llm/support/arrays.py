"""Ragged array utilities for moving data between Spark and NumPy without creating a Python object per row."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Intermediate arrays take roughly 30 times the memory of the input text.
BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in one flat array: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray], dtype: DTypeLike) -> "Ragged":
        """Build a ragged array from one array per row."""
        return cls.of_lengths(
            np.concatenate([np.empty(0, dtype), *rows]), [len(row) for row in rows]
        )

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def unpack(cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike) -> "Ragged":
        """View a binary or string column as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def pack(self) -> pa.Array:
        """Return the rows as an Arrow binary column."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def slice(self, start: int, end: int) -> "Ragged":
        """Return the rows in the range ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Return the rows at ``row_indices``, in that order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        value_indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        value_indices += np.arange(len(value_indices))
        return Ragged.of_lengths(self.values[value_indices], lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row."""
        totals = np.zeros(len(self), self.values.dtype)
        is_non_empty = self.lengths > 0
        totals[is_non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_non_empty]
        )
        return totals


def concat_ragged(arrays: Sequence[Ragged]) -> Ragged:
    """Concatenate the rows of several ragged arrays, in order."""
    lengths = np.concatenate([array.lengths for array in arrays])
    return Ragged.of_lengths(
        np.concatenate([array.values for array in arrays]), lengths
    )


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(n)`` for each length n: [2, 3] gives [0, 1, 0, 1, 2]."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges whose total size, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // limit))
    return pairwise([*starts.tolist(), len(sizes)])


def split_batches_by_text_size(
    batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds at most roughly ``limit`` bytes of ``text``."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)
