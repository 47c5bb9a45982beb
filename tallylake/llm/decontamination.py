"""Detect test items in training documents, including edited or partly paraphrased copies.

Words are lowercased runs of letters and digits. The first pass computes corpus frequencies for the
words in the test items. An item's *seeds* are its n-grams that are unlikely to occur by chance
given those frequencies. Estimating rarity from word frequencies rather than n-gram counts means an
item keeps its seeds even if it has leaked into thousands of documents.

The second pass joins each document's n-grams to the seeds and aligns the passages around the hits
with the item using the Smith-Waterman algorithm. Items are sent to the tasks one size-limited block
at a time, and the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm.batches import (
    Batches,
    rows_to_batch,
    concat_ranges,
    mix64,
    find_run_starts,
    split_batches,
    split_words,
    flatten_non_empty,
)
from tallylake.llm.frames import broadcast_if_small, select_id_and_text, sanitize_utf8
from tallylake.sources.scratch import materialize

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1
_SLICE_BYTES = 1 << 22
_OOV_WORD_ID = -1
_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for leak detection and seed selection.

    A passage leaks an item if its alignment score is at least ``min_share`` of an exact copy's and
    at least that of ``min_words`` matching words. Shorter items must match in full. The score of
    ``enough_words`` matching words is always sufficient, regardless of item length.

    Seeds are n-grams of ``seed_words`` words with an estimated probability of at most
    ``max_chance``. The rarest 75% of an item's n-grams are always included. Items shorter than
    ``seed_words`` never match.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    block_bytes: int = 1 << 23

    def points_needed(self, item_length: int) -> float:
        required_words = max(self.min_share * item_length, self.min_words)
        return MATCH * min(required_words, self.enough_words, item_length)


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment score and its earliest exclusive end offset in the passage.

    Only one row of the scoring matrix is stored. With a linear gap penalty, gaps along the row
    reduce to a cumulative maximum, so each row takes a few vectorized operations.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best_scores = np.zeros_like(gap_penalties)
    for word in item.tolist():
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a word dictionary, each word's index into it, and each text's word offsets."""
    tokens, text_offsets = split_words(texts)
    split_tokens = pc.split_pattern_regex(
        pc.utf8_lower(tokens.dictionary), r"[^\pL\pM\pN]+"
    )
    words, token_offsets = flatten_non_empty(split_tokens)
    indices_by_token = pa.LargeListArray.from_arrays(
        token_offsets, np.arange(len(words), dtype=np.int32)
    )
    indices = indices_by_token.take(tokens.indices)
    return words, indices.flatten().to_numpy(), indices.offsets.to_numpy()[text_offsets]


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words, indices, offsets = _tokenize(texts)
    return (
        pc.index_in(words, vocabulary).fill_null(_OOV_WORD_ID).to_numpy()[indices],
        offsets,
    )


def _hash_ngrams(ids: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. A collision only costs an extra alignment."""
    num_ngrams, ids = max(len(ids) - n + 1, 0), mix64(ids.astype(np.uint64))
    return reduce(
        lambda acc, offset: acc * 0x9E3779B97F4A7C15
        + ids[offset : offset + num_ngrams],
        range(1, n),
        ids[:num_ngrams],
    )


class _SeedIndex:
    """An inverted index from seeds to test items, for one block of items encoded as word ids."""

    def __init__(
        self, items: pa.Table, texts: DataFrame, config: LeakSearchConfig
    ) -> None:
        self.search = config
        self.item_ids = items["item_id"].to_pylist()
        item_texts = items["text"].combine_chunks()
        self.vocabulary = pc.unique(_tokenize(item_texts)[0])
        word_ids, offsets = _encode_words(item_texts, self.vocabulary)
        self.items = np.split(word_ids, offsets[1:-1])

        word_log_probs = _compute_word_log_probs(texts, self.vocabulary)
        seeds_by_item = [self._seeds_of(item, word_log_probs) for item in self.items]
        hashes = np.concatenate(seeds_by_item)
        order = np.argsort(hashes)
        run_starts = find_run_starts(hashes[order])
        self.seeds = pd.Index(hashes[order][run_starts])
        self.seed_bounds = np.append(run_starts, len(hashes))
        self.seed_items = np.repeat(
            np.arange(len(seeds_by_item)), [len(seeds) for seeds in seeds_by_item]
        )[order]

    def _seeds_of(self, item: np.ndarray, word_log_probs: np.ndarray) -> np.ndarray:
        hashes = _hash_ngrams(item, self.search.seed_words)
        if not len(hashes):
            return hashes
        log_probs = np.convolve(
            word_log_probs[item], np.ones(self.search.seed_words), "valid"
        )
        threshold = max(log(self.search.max_chance), np.quantile(log_probs, 0.75))
        return np.unique(hashes[log_probs <= threshold])

    def leaks(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            word_ids, offsets = _encode_words(batch["text"], self.vocabulary)
            doc_ids = batch["doc_id"].to_pylist()
            leak_rows = []
            for row, item_index, hits in self._hits(word_ids, offsets):
                item_words = self.items[item_index]
                raw_score, end = self._align(
                    item_words, word_ids[offsets[row] : offsets[row + 1]], hits
                )
                if raw_score >= self.search.points_needed(len(item_words)):
                    score = raw_score / (MATCH * len(item_words))
                    leak_rows.append(
                        (doc_ids[row], self.item_ids[item_index], score, end)
                    )
            yield rows_to_batch(leak_rows, _LEAK_SCHEMA)

    def _hits(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, item index, sorted positions in the text) for pairs sharing a seed."""
        seed_indices = self.seeds.get_indexer(
            _hash_ngrams(word_ids, self.search.seed_words)
        )
        positions = np.flatnonzero(seed_indices >= 0)
        rows = np.searchsorted(offsets, positions, "right") - 1
        starts = self.seed_bounds[seed_indices[positions]]
        ends = self.seed_bounds[seed_indices[positions] + 1]
        counts = (ends - starts) * (
            positions + self.search.seed_words <= offsets[rows + 1]
        )
        item_indices = self.seed_items[
            np.repeat(starts, counts) + concat_ranges(counts)
        ]
        pair_keys = np.repeat(rows, counts) * len(self.items) + item_indices
        order = np.argsort(pair_keys, kind="stable")
        pair_keys = pair_keys[order]
        positions = np.repeat(positions - offsets[rows], counts)[order].tolist()
        for start, end in pairwise(
            [*find_run_starts(pair_keys).tolist(), len(pair_keys)]
        ):
            yield *divmod(int(pair_keys[start]), len(self.items)), positions[start:end]

    def _align(
        self, item: np.ndarray, doc_words: np.ndarray, hits: list[int]
    ) -> tuple[int, int]:
        """Return the score and end offset of the best alignment near the hits.

        Beyond ``radius`` words from a hit, gap penalties cancel out the maximum possible score.
        """
        radius = len(item) * (1 + MATCH // -GAP)
        passages = []
        for hit in hits:
            if passages and hit - radius <= passages[-1][1]:
                passages[-1][1] = hit + radius
            else:
                passages.append([max(hit - radius, 0), hit + radius])
        best = (0, 0)
        for start, end in passages:
            score, end_offset = smith_waterman(item, doc_words[start:end])
            if score > best[0]:
                best = (score, start + end_offset)
        return best


def _count_words(vocabulary: pa.Array, batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in split_batches(batches, _SLICE_BYTES):
        word_ids, _ = _encode_words(batch["text"], vocabulary)
        counts += np.bincount(word_ids - _OOV_WORD_ID, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"word": seen + _OOV_WORD_ID, "n": counts[seen]})


def _compute_word_log_probs(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return each vocabulary word's log probability in the corpus, with add-one smoothing."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_words, vocabulary), "word long, n long"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.ones(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] += totals["n"].to_numpy()
    return np.log(counts / counts.sum())


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per match between a ``docs`` row and a test item (``item_id``, ``text``).

    ``score`` is the alignment score as a fraction of an exact copy's, and ``end_word`` is the
    alignment's exclusive end offset in the document, in words. Test items are deduplicated.
    """
    texts = select_id_and_text(docs)
    test_items = items.select(F.col("item_id").cast("long"), sanitize_utf8()).dropna(
        subset="text"
    )
    total_bytes = test_items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    num_blocks = ceil(total_bytes / config.block_bytes)
    all_leaks = docs.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())
    for block_id in range(num_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        if len(block := test_items.where(in_block).distinct().toArrow()):
            index = _SeedIndex(block, texts, config)
            block_leaks = texts.mapInArrow(index.leaks, from_arrow_schema(_LEAK_SCHEMA))
            all_leaks = all_leaks.union(materialize(block_leaks))
    return all_leaks


def score_contamination(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Score each document for test set contamination.

    Returns ``doc_id``, ``contaminated``, ``n_items`` and the best ``item_id`` and ``score`` per
    row. Ties go to the smallest item id. Clean documents and null or empty texts score 0. Texts are
    never truncated. Rows with the same id, including null, get the same result. Extra columns are
    ignored and empty input returns no rows. If there are no test items, all documents are clean.
    """
    best_match = F.min(F.struct((-F.col("score")).alias("lack"), "item_id"))
    leaks = find_leaks(docs, items, config).withColumnRenamed("doc_id", "leaking")
    summary = leaks.groupBy("leaking").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("score").alias("score"),
    )
    summary = broadcast_if_small(materialize(summary))
    joined = docs.select("doc_id").join(summary, F.expr("doc_id <=> leaking"), "left")
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "item_id",
        F.zeroifnull("score").alias("score"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows that ``score_contamination`` considers clean, keeping all columns."""
    leaks = broadcast_if_small(find_leaks(docs, items, config).select("doc_id"))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")
