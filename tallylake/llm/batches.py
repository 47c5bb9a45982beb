"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]
UINT64_MASK = 2**64 - 1


def split_batches(
    batches: Batches, max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most ``max_bytes`` of text plus one row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*find_run_starts(end_offsets // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row as a tuple of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from row tuples. Inverse of ``batches_to_rows``."""
    return pa.record_batch(list(zip(*rows)) or [[] for _ in schema], schema=schema)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def reduce_over_runs(
    ufunc: np.ufunc, values: np.ndarray, run_starts: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``ufunc`` (e.g. minimum) and repeat the result for each element."""
    return np.repeat(
        ufunc.reduceat(values, run_starts), np.diff(run_starts, append=len(values))
    )


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each length ``n``: [2, 3] gives [0, 1, 0, 1, 2]."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def mix64(value):
    """Apply the SplitMix64 finalizer, with identical results for Python ints and uint64 arrays."""
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & UINT64_MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & UINT64_MASK
    return value ^ value >> 31


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists, dropping empty strings, and return the values and per-list offsets."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    return (
        strings.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[lists.offsets.to_numpy()],
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary-encoded words and per-text offsets."""
    words, offsets = flatten_non_empty(pc.ascii_split_whitespace(texts.fill_null("")))
    return words.dictionary_encode(), offsets
