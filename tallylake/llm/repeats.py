"""Exact substring deduplication across documents using a sharded suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is its minimizer: the minimum hash
over its substrings of about half that length. Equal windows have equal anchors, so the suffix array
can be partitioned by anchor into independent shards. Adjacent windows usually share an anchor and
are shuffled together as one *segment* of text (the ``piece`` column).

1. Shuffle only the anchors, packed into arrays. A segment whose anchor occurs in no other document
   cannot be a duplicate, which filters out most of the text.
2. Sort the remaining segments by anchor. Each task builds one suffix array per shard from the
   distinct segments and uses adjacent suffixes to find each window's minimum document ID (the
   ``holder`` column).
3. Resolve frequent anchors, which can span multiple batches and tasks. Each batch emits its
   minimum document ID per window, and the document with the global minimum keeps the window.

Identical texts are detected by SHA-256 and processed once under their smallest ID; later copies
are removed in full. All other hashes are used only for partitioning, and matches compare bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm.batches import (
    Batches,
    rows_to_batch,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    reduce_over_runs,
    batches_to_rows,
    find_run_starts,
    split_batches,
)
from tallylake.llm.frames import broadcast_if_small
from tallylake.llm.suffix_array import build_suffix_array
from tallylake.operators.skew import HotKeys
from tallylake.session import session_settings
from tallylake.sources.scratch import materialize

_MAX_DOC_ID = 2**63 - 1
_HASH_BYTES = 1 << 16
_PACK_BYTES = 1 << 23
_BUCKET_ANCHORS = 1 << 19
# Small enough for the lists used to sort a shard to fit in the CPU cache.
_SHARD_BYTES = 1 << 12
_PIECE_WINDOWS = 120
# Delete the anchor shuffle files to free disk space before the segments are shuffled.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ENTRY_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("holder", "i8"),
        ("start", "i4"),
        ("windows", "i1"),
        ("shared", "?"),
    ]
)
_MATCH_SCHEMA = "holder long, variant int, start int, windows byte, undecided binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": _SPANS_TYPE,
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(docs_df: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (byte offsets, end exclusive)
    and the ``kept`` UTF-8 bytes for every row. Matches are computed on the original input and
    never cross document boundaries. A span boundary may split a multibyte character.

    Null text is treated as empty, and long texts are not truncated. Rows with the same ID,
    including duplicate rows, are not deduplicated against each other. Null IDs sort last.
    Extra columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    doc_id = F.col("doc_id").cast("long")
    texts_df = docs_df.select(
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("holder"),
        doc_id.isNotNull().alias("named"),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
    )
    texts_df, total_bytes = _blank_exact_duplicates(texts_df, min_bytes)
    # Both joins below reuse this shuffle of the texts.
    doc_window = Window.partitionBy("holder").orderBy("named", "copied", "text")
    variants_df = texts_df.withColumn("variant", F.dense_rank().over(doc_window))

    locations_df = _find_shared_anchors(
        texts_df.select("holder", "text"), total_bytes, min_bytes
    )
    with session_settings(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        locations_df = materialize(
            _collect_per_document(locations_df, "places", "anchor", "start", "windows")
        )
    segment_length = F.col("windows").cast("int") + min_bytes - 1
    segments_df = (
        variants_df.join(locations_df, "holder")
        .select("holder", "variant", "text", F.inline("places"))
        .withColumn("piece", F.substring("text", F.col("start") + 1, segment_length))
        .where(F.length("piece") == segment_length)
        .select("anchor", "piece", "holder", "variant", "start")
    )
    duplicates_df = _collect_per_document(
        _find_duplicate_windows(segments_df, min_bytes),
        "cuts",
        "variant",
        "start",
        "windows",
    )
    remove_spans = partial(_remove_duplicate_spans, min_bytes)
    return variants_df.join(duplicates_df, "holder", "left").mapInArrow(
        remove_spans, from_arrow_schema(_RESULT_SCHEMA)
    )


def _collect_per_document(df: DataFrame, output_col: str, *fields: str) -> DataFrame:
    """Collect each document's rows into one array, whose size is bounded by the document length.

    Each task has few rows per document, so map-side aggregation would not help.
    """
    grouped = df.repartition("holder").groupBy("holder")
    return grouped.agg(F.collect_list(F.struct(*fields)).alias(output_col))


def _blank_exact_duplicates(
    texts_df: DataFrame, min_bytes: int
) -> tuple[DataFrame, int]:
    """Empty the text of later exact duplicates and store their original length in ``copied``.

    Returns the updated texts and the corpus size in bytes.
    """
    size = F.length("text")
    digest = F.unhex(F.sha2("text", 256))
    digests_df = materialize(
        texts_df.where(size >= min_bytes).select(
            "holder", size.alias("size"), digest.alias("digest")
        )
    )
    digest_stats_df = digests_df.groupBy("digest").agg(
        F.min("holder").alias("first"), F.count("*").alias("n")
    )
    duplicate_digests_df = materialize(digest_stats_df.where("n > 1"))
    hot_digests = HotKeys.from_sizes(duplicate_digests_df, "n", "digest")
    duplicates_df = hot_digests.join(
        digests_df, duplicate_digests_df, spread_by="holder"
    ).where("holder > first")
    duplicates_by_doc_df = materialize(
        duplicates_df.groupBy("holder").agg(F.collect_set("digest").alias("digests"))
    )
    is_duplicate = F.array_contains("digests", digest)
    blanked_df = texts_df.join(
        broadcast_if_small(duplicates_by_doc_df), "holder", "left"
    ).select(
        "holder",
        "named",
        F.when(is_duplicate, size).otherwise(0).alias("copied"),
        F.when(is_duplicate, F.lit(b"")).otherwise(F.col("text")).alias("text"),
    )
    return blanked_df, digests_df.agg(F.sum("size")).first()[0] or 0


def _find_shared_anchors(
    texts_df: DataFrame, total_bytes: int, min_bytes: int
) -> DataFrame:
    """Return the locations of segments whose anchor occurs in more than one document."""
    estimated_anchors = 2 * total_bytes // (min_bytes - _anchor_bytes(min_bytes) + 2)
    buckets = estimated_anchors // _BUCKET_ANCHORS + 1
    # At this hash width, collisions falsely flag about one anchor in a thousand as shared.
    bits = min(estimated_anchors.bit_length() + 10, 62)
    packed_df = texts_df.mapInArrow(
        partial(_pack_anchors, min_bytes, bits, buckets), "bucket long, entries binary"
    )
    partitioned_df = packed_df.repartition("bucket").sortWithinPartitions("bucket")
    return partitioned_df.mapInArrow(
        _unpack_shared_anchors, "anchor long, holder long, start int, windows byte"
    )


def _anchor_bytes(min_bytes: int) -> int:
    return max(min_bytes // 16, 1) * 8


def _window_anchors(data: bytes, min_bytes: int) -> np.ndarray:
    """Compute the anchor of the window at each byte offset."""
    width = _anchor_bytes(min_bytes)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= 0x9E3779B97F4A7C15
    covered = 1
    hashes_per_window = min_bytes - width + 1
    while step := min(covered, hashes_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _split_into_segments(
    batch: pa.RecordBatch, min_bytes: int, bits: int
) -> np.ndarray:
    """Return one entry per run of consecutive windows with the same anchor in the same text."""
    texts = batch["text"].to_pylist()
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    anchors = _window_anchors(b"".join(texts) + bytes(min_bytes), min_bytes)
    is_start = np.append(True, anchors[1:] != anchors[:-1])
    is_start[text_offsets] = True
    run_bounds = np.flatnonzero(is_start)
    row_idx = np.searchsorted(text_offsets, run_bounds[:-1], "right") - 1
    ends = np.minimum(run_bounds[1:], text_offsets[row_idx + 1] - min_bytes + 1)

    # Periodic text can produce arbitrarily long runs with one anchor, so split long runs.
    segment_counts = -(np.minimum(run_bounds[:-1] - ends, 0) // _PIECE_WINDOWS)
    row_idx = np.repeat(row_idx, segment_counts)
    ends = np.repeat(ends, segment_counts)
    starts = (
        np.repeat(run_bounds[:-1], segment_counts)
        + concat_ranges(segment_counts) * _PIECE_WINDOWS
    )
    entries = np.zeros(len(starts), _ENTRY_DTYPE)
    entries["anchor"] = mix64(anchors[starts]) >> 64 - bits
    entries["holder"] = batch["holder"].to_numpy()[row_idx]
    entries["start"] = starts - text_offsets[row_idx]
    entries["windows"] = np.minimum(ends - starts, _PIECE_WINDOWS)
    return entries


def _flag_shared_anchors(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flag entries whose anchor occurs in multiple documents within ``entries``.

    Returns the boolean mask and the index of one representative entry per anchor.
    """
    order = np.argsort(entries["anchor"])
    run_starts = find_run_starts(entries["anchor"][order])
    doc_ids = entries["holder"][order]
    is_shared = np.empty(len(entries), bool)
    is_shared[order] = reduce_over_runs(
        np.minimum, doc_ids, run_starts
    ) < reduce_over_runs(np.maximum, doc_ids, run_starts)
    return is_shared, order[run_starts]


def _pack_anchors(
    min_bytes: int, bits: int, buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Bucket entries by anchor and serialize them byte-transposed for better compression.

    If an anchor is already shared within the batch, only one of its entries goes to its bucket.
    The rest need no further check and are bucketed by document to avoid skew from hot anchors.
    """
    for batch in split_batches(batches, _PACK_BYTES):
        chunks = split_batches([batch], _HASH_BYTES)
        entries = np.concatenate(
            [_split_into_segments(chunk, min_bytes, bits) for chunk in chunks]
        )
        is_shared, representative_idx = _flag_shared_anchors(entries)
        entries["shared"] = is_shared
        anchor_bucket = entries["anchor"] // -(-(2**bits) // buckets)
        doc_bucket = (mix64(entries["holder"].astype(np.uint64)) % buckets).astype(
            np.int64
        )
        bucket = np.where(is_shared, doc_bucket, anchor_bucket)
        bucket[representative_idx] = anchor_bucket[representative_idx]

        order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
        entry_bytes = (
            entries.view(np.uint8)
            .reshape(-1, _ENTRY_DTYPE.itemsize)
            .take(order, axis=0)
        )
        bucket_starts = find_run_starts(bucket[order])
        payloads = [
            entry_bytes[start:end].T.tobytes()
            for start, end in pairwise([*bucket_starts, len(order)])
        ]
        yield pa.record_batch(
            {
                "bucket": bucket[order[bucket_starts]],
                "entries": pa.array(payloads, pa.binary()),
            }
        )


def _unpack_shared_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
    for _, rows in groupby(
        batches_to_rows(split_batches(batches, _PACK_BYTES, "entries")), itemgetter(0)
    ):
        byte_planes = [
            np.frombuffer(payload, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
            for _, payload in rows
        ]
        entries = np.frombuffer(np.hstack(byte_planes).T.tobytes(), _ENTRY_DTYPE)
        shared = entries[entries["shared"] | _flag_shared_anchors(entries)[0]]
        yield pa.record_batch(
            {name: shared[name].copy() for name in _ENTRY_DTYPE.names[:-1]}
        )


def _find_duplicate_windows(segments_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the runs of windows that also occur in a document with a smaller ID."""
    sorted_df = segments_df.repartitionByRange("anchor", "holder")
    sorted_df = sorted_df.sortWithinPartitions("anchor", "piece", "holder")
    matches_df = sorted_df.mapInArrow(
        partial(_detect_duplicates_in_batches, min_bytes), _MATCH_SCHEMA
    )
    is_resolved = F.col("undecided").isNull()
    match_window = Window.partitionBy("undecided", F.when(is_resolved, F.col("holder")))
    is_duplicate = is_resolved | (F.col("holder") > F.min("holder").over(match_window))
    return matches_df.withColumn("repeated", is_duplicate).where("repeated")


def _detect_duplicates_in_batches(
    min_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate windows in each sorted batch.

    A batch's first and last anchors may continue in other batches. Their windows that are not
    duplicates locally are also emitted, with their bytes in ``undecided``, for a global check.
    """
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        doc_ids = batch["holder"].to_numpy()
        window_counts = pc.binary_length(batch["piece"]).to_numpy() - min_bytes + 1
        row_idx = np.repeat(np.arange(len(batch)), window_counts)
        offsets = concat_ranges(window_counts)
        is_duplicate = doc_ids[row_idx] > _min_doc_ids_in_batch(
            batch, window_counts, min_bytes
        )

        run_starts = find_run_starts(row_idx * 2 + is_duplicate)
        run_lengths = np.diff(run_starts, append=len(row_idx))[is_duplicate[run_starts]]
        run_starts = run_starts[is_duplicate[run_starts]]
        yield _build_matches_batch(
            batch,
            row_idx[run_starts],
            offsets[run_starts],
            run_lengths,
            [None] * len(run_starts),
        )

        unresolved = np.flatnonzero(
            np.isin(anchors, anchors[[0, -1]])[row_idx] & ~is_duplicate
        )
        segments, locations = batch["piece"].to_pylist(), zip(
            row_idx[unresolved].tolist(), offsets[unresolved].tolist()
        )
        windows = [
            segments[index][start : start + min_bytes] for index, start in locations
        ]
        yield _build_matches_batch(
            batch,
            row_idx[unresolved],
            offsets[unresolved],
            np.ones(len(unresolved)),
            windows,
        )


def _build_matches_batch(
    batch: pa.RecordBatch,
    row_idx: np.ndarray,
    offsets: np.ndarray,
    window_counts: np.ndarray,
    unresolved_windows: list,
) -> pa.RecordBatch:
    columns = {
        "holder": batch["holder"].take(row_idx),
        "variant": batch["variant"].take(row_idx),
        "start": (batch["start"].to_numpy()[row_idx] + offsets).astype(np.int32),
        "windows": window_counts.astype(np.int8),
        "undecided": pa.array(unresolved_windows, pa.binary()),
    }
    return pa.record_batch(columns)


def _min_doc_ids_in_batch(
    batch: pa.RecordBatch, window_counts: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the minimum document ID in this batch for each window, in segment order."""
    distinct_idx = find_run_starts(
        batch["piece"].dictionary_encode().indices.to_numpy()
    )
    distinct_idx = np.union1d(distinct_idx, find_run_starts(batch["anchor"].to_numpy()))
    segments = batch["piece"].take(distinct_idx)
    sizes = window_counts[distinct_idx]
    bounds = lengths_to_offsets(sizes)
    min_doc_ids = np.repeat(batch["holder"].to_numpy()[distinct_idx], sizes)

    # Skip anchors with a single segment, which have nothing to compare. Shard the rest by anchor.
    anchor_starts = find_run_starts(batch["anchor"].to_numpy()[distinct_idx])
    shares_anchor = (
        reduce_over_runs(np.add, np.ones(len(distinct_idx), int), anchor_starts) > 1
    )
    cumulative_bytes = np.cumsum((sizes + min_bytes - 1) * shares_anchor)
    candidate_idx = np.flatnonzero(shares_anchor)
    shard_ids = (
        reduce_over_runs(np.maximum, cumulative_bytes, anchor_starts)[candidate_idx]
        // _SHARD_BYTES
    )
    for shard in np.split(candidate_idx, find_run_starts(shard_ids))[1:]:
        offsets = concat_ranges(sizes[shard])
        window_idx = np.repeat(bounds[shard], sizes[shard]) + offsets
        starts = (
            np.repeat(
                lengths_to_offsets(sizes[shard] + min_bytes - 1)[:-1], sizes[shard]
            )
            + offsets
        )
        text = b"".join(segments.take(shard).to_pylist())
        min_doc_ids[window_idx] = _min_doc_id_per_window(
            text, starts, min_doc_ids[window_idx], min_bytes
        )

    segment_offsets = np.repeat(bounds[:-1], np.diff(distinct_idx, append=len(batch)))
    return min_doc_ids[
        np.repeat(segment_offsets, window_counts) + concat_ranges(window_counts)
    ]


def _min_doc_id_per_window(
    text: bytes, starts: np.ndarray, doc_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return each window's minimum document ID. Equal windows are adjacent in suffix order."""
    offset_to_window = np.full(len(text), -1)
    offset_to_window[starts] = np.arange(len(starts))
    order = offset_to_window[build_suffix_array(text)]
    order = order[order >= 0]
    windows = sliding_window_view(np.frombuffer(text, np.uint8), min_bytes)[
        starts[order]
    ]
    run_starts = find_run_starts(windows.view(f"V{min_bytes}").ravel())
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = reduce_over_runs(np.minimum, doc_ids[order], run_starts)
    return min_doc_ids


def _remove_duplicate_spans(
    min_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _PACK_BYTES):
        results = []
        documents = batches_to_rows(
            [batch.select(["holder", "named", "copied", "text"])]
        )
        for (doc_id, has_id, duplicate_length, text), spans in zip(
            documents, _merge_spans(batch, min_bytes)
        ):
            spans = [(0, duplicate_length)] if duplicate_length else spans
            gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
            retained_text = b"".join(
                text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
            )
            results.append(
                (
                    doc_id if has_id else None,
                    duplicate_length or len(text),
                    spans,
                    retained_text,
                )
            )
        yield rows_to_batch(results, _RESULT_SCHEMA)


def _merge_spans(batch: pa.RecordBatch, min_bytes: int) -> list[list[tuple[int, int]]]:
    """Merge each row's overlapping or adjacent duplicate ranges into maximal spans."""
    matches = batch["cuts"].flatten()
    row_idx = pc.list_parent_indices(batch["cuts"]).to_numpy()
    is_same_variant = (
        matches.field("variant").to_numpy() == batch["variant"].to_numpy()[row_idx]
    )
    # Pack the row index into the upper 32 bits of each offset to merge all rows' spans in one pass.
    starts = (row_idx << 32 | matches.field("start").to_numpy())[is_same_variant]
    ends = np.sort(
        starts + matches.field("windows").to_numpy()[is_same_variant] + min_bytes - 1
    )
    starts.sort()
    gap_idx = np.flatnonzero(starts[1:] > ends[:-1])
    starts = np.append(starts[:1], starts[gap_idx + 1])
    ends = np.append(ends[gap_idx], ends[-1:])
    spans = [[] for _ in range(len(batch))]
    for start, end in zip(starts.tolist(), ends.tolist()):
        spans[start >> 32].append((start % 2**32, end % 2**32))
    return spans
