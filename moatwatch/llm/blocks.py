"""Utilities for size-bounded Arrow batches and ragged arrays backed by flat numpy arrays."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 1 << 17
_ROW_BYTES = 64
# Processing uses dozens of bytes of memory per input byte, so longer texts are chunked.
PIECE_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")


@dataclass(frozen=True)
class Ragged:
    """Ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build from an Arrow list column, treating nulls as empty lists."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: str = "u1") -> "Ragged":
        """Reinterpret a binary or string column as ``dtype`` values, treating nulls as empty."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = array.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        sizes = self.sizes[rows]
        return Ragged.of_sizes(
            self.values[concat_ranges(self.starts[rows], sizes)], sizes
        )

    def between(self, start: int, end: int) -> "Ragged":
        """Restrict each row to the elements that fall within ``values[start:end]``."""
        return Ragged(self.values[start:end], self.offsets.clip(start, end) - start)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask, preserving all rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sum(self, numbers: np.ndarray) -> np.ndarray:
        """Return per-row sums of an integer array aligned with ``values``."""
        totals = np.zeros(len(self), np.int64)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            numbers, self.starts[non_empty], dtype=np.int64
        )
        return totals

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column. uint64 becomes int64, as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary column."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + sizes[i])`` for every ``i``."""
    ends = np.cumsum(sizes)
    indices = np.repeat(starts - ends + sizes, sizes)
    indices += np.arange(len(indices))
    return indices


def runs(values: np.ndarray) -> Ragged:
    """Group consecutive equal values into runs."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return Ragged(values, np.flatnonzero(is_boundary))


def slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``. An oversized item gets its own slice."""
    cumulative = np.concatenate([[0], np.cumsum(costs, dtype=np.int64)])
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative, cumulative[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of a string or binary column, each up to ``max_bytes`` or one oversized row."""
    return slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes
    )


def iter_text_blocks(
    batches: Batches, max_bytes: int = BLOCK_BYTES, column: str = "text"
) -> Batches:
    """Split batches into blocks of bounded text size. Individual texts are never split."""
    for batch in batches:
        for row_slice in iter_text_slices(batch[column], max_bytes):
            yield batch[row_slice]


def apply_in_chunks(
    func: Callable[[pa.Array], Ragged], texts: pa.Array, lead: int = 0
) -> Ragged:
    """Apply ``func`` to a block, splitting a single oversized text into chunks at whitespace.

    ``func`` must process each word independently. If it prefixes every row with ``lead`` padding
    values, only the first chunk's padding is kept.
    """
    if len(texts) != 1 or len(data := Ragged.of_bytes(texts).values) <= PIECE_BYTES:
        return func(texts)
    chunks, start = [], 0
    while start < len(data):
        separator = _WHITE_SPACE.search(data.data, start + PIECE_BYTES)
        end = separator.end() if separator else len(data)
        values = func(pa.array([data[start:end].tobytes()], pa.string())).values
        chunks.append(values[lead:] if start else values)
        start = end
    return Ragged.of_sizes(np.concatenate(chunks), [sum(map(len, chunks))])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Rebatch rows sorted by an integer column to about ``max_bytes``, keeping groups intact."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        groups = runs(batch[column].to_numpy())
        row_bytes = np.full(len(batch), 8 * batch.num_columns)
        for array in batch.columns:
            if not pa.types.is_primitive(array.type):
                row_bytes += pc.binary_length(array).fill_null(0).to_numpy()
        first_group = 0
        if pending and pending[-1][column][-1] == batch[column][0]:
            pending.append(batch[: groups.offsets[1]])
            first_group = 1
        offsets = groups.offsets[first_group:]
        for group_slice in slices(groups.sum(row_bytes)[first_group:], max_bytes):
            if pending:
                yield pa.concat_batches(pending)
            pending = [batch[offsets[group_slice.start] : offsets[group_slice.stop]]]
    if pending:
        yield pa.concat_batches(pending)


def partial_sum_by_key(
    batches: Iterable[pa.RecordBatch], column: str, max_rows: int
) -> Batches:
    """Sum ``column`` grouped by all other columns, over about ``max_rows`` rows at a time."""
    pending, row_count = [], 0
    for batch in chain(batches, [None]):
        if pending and (batch is None or row_count >= max_rows):
            table = pa.Table.from_batches(pending)
            groups = table.group_by(
                table.drop_columns(column).column_names, use_threads=False
            )
            sums = groups.aggregate([(column, "sum")])
            yield from sums.rename_columns({f"{column}_sum": column}).to_batches()
            pending, row_count = [], 0
        if batch is not None:
            pending.append(batch)
            row_count += len(batch)
