"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

See Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022). An initial
permutation is applied to a document's shingles. Circular shifts of a second permutation then
produce all signature values, so each shingle costs one contiguous read.

Identical shingle sets are deduplicated before the search. Documents that share a band and have
sufficiently similar signatures form a candidate cluster. Only then are texts shuffled, by cluster,
to verify matches on the full sets. Buckets and clusters of any size are compared in blocks; see
``linking``. When boilerplate puts many dissimilar documents in one group, they are regrouped by
their rarest shingles, without losing any matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import chain
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm.batches import (
    Batches,
    rows_to_batch,
    mix64,
    find_run_starts,
    split_batches,
    split_words,
)
from tallylake.llm.frames import broadcast_if_small, select_id_and_text
from tallylake.llm.linking import spanning_links
from tallylake.operators.components import connected_components
from tallylake.operators.skew import HotKeys
from tallylake.sources.scratch import materialize

_SLICE_BYTES = 1 << 22
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "signature": pa.binary(),
    }
)


class CirculantMinHash:
    """Computes signatures of length ``size`` from two permutations of ``universe`` elements."""

    def __init__(self, size: int, seed: int = 0, universe: int = 1 << 20) -> None:
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(universe).astype(np.uint32)
        self.circle = rng.permutation(universe).astype(np.uint32)
        self._shifts = sliding_window_view(
            np.resize(self.circle, universe + size - 1), size
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum shingle hash for each circular shift of the second permutation."""
        indices = self.scatter[shingles % len(self.scatter)]
        starts = range(0, len(indices), _SHINGLE_BATCH_SIZE)
        minima = [
            self._shifts[indices[i : i + _SHINGLE_BATCH_SIZE]].min(axis=0)
            for i in starts
        ]
        return np.minimum.reduce(minima)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's shingle set is
    its distinct n-grams of ``shingle_words`` words; a shorter document is a single shingle. With
    the default bands, the false negative rate is about one in a million at a similarity of exactly
    0.8, and one in ten billion at 0.85. Lower thresholds need more or shorter bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_rows: int = 6
    block_rows: int = 256
    seed: int = 0

    def sketch(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle count, set digest and signature (low byte per value)."""
        hasher = None
        for batch in split_batches(batches, _SLICE_BYTES):
            hasher = hasher or CirculantMinHash(self.bands * self.band_rows, self.seed)
            rows = []
            for doc_id, shingles in zip(
                batch["doc_id"].to_pylist(), self._hashed(batch["text"])
            ):
                if len(shingles):
                    signature = hasher.signature(shingles).astype(np.uint8).tobytes()
                    set_key = blake2b(shingles, digest_size=16).digest()
                    rows.append((doc_id, len(shingles), set_key, signature))
                else:
                    rows.append((doc_id, 0, None, None))
            yield rows_to_batch(rows, _SKETCH_SCHEMA)

    def hashed_sets(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            shingle_sets = [
                hashes.view(np.int64) for hashes in self._hashed(batch["text"])
            ]
            yield pa.record_batch({"node": batch["doc_id"], "shingles": shingle_sets})

    def _hashed(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted 64-bit hashes."""
        words, bounds = split_words(pc.ascii_lower(texts))
        vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        # ngram_hashes[n][i] is the hash of the (n + 1)-gram starting at word i.
        ngram_hashes = [
            pd.util.hash_array(vocabulary, categorize=False)[words.indices.to_numpy()]
        ]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][offset:])
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            extra_words = max(min(self.shingle_words, end - start) - 1, 0)
            hashes = np.sort(ngram_hashes[extra_words][start : end - extra_words])
            yield hashes[find_run_starts(hashes)]

    def signatures_agree(
        self, left: Sequence[bytes], right: Sequence[bytes]
    ) -> np.ndarray:
        """Flag pairs with estimated similarity at most 5.5 standard errors below the threshold."""
        size = self.bands * self.band_rows
        threshold = self.threshold
        left_sigs, right_sigs = (
            np.frombuffer(b"".join(side), np.uint8).reshape(-1, size)
            for side in (left, right)
        )
        match_counts = (left_sigs[:, None] == right_sigs).sum(axis=2, dtype=np.uint16)
        return match_counts >= size * threshold - 5.5 * sqrt(
            size * threshold * (1 - threshold)
        )

    def texts_link(self, left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
        """Flag pairs whose exact Jaccard similarity on unhashed shingles meets the threshold."""
        sets = [
            self._shingles(text)
            for text in (left if left is right else (*left, *right))
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        left_rows = slice(len(left))
        right_rows = slice(-len(right), None)
        codes = (
            pa.array(chain(*sets), pa.large_binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_shared = np.bincount(codes) > 1
        rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[codes]]
        columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]

        intersection = np.zeros((len(left), len(right)), np.int64)
        width = is_shared.sum()
        for start in range(0, width, _COLUMN_BATCH_SIZE):
            incidence = np.zeros(
                (len(sets), min(_COLUMN_BATCH_SIZE, width - start)), np.float32
            )
            in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
            incidence[rows[in_batch], columns[in_batch] - start] = 1
            intersection += (incidence[left_rows] @ incidence[right_rows].T).astype(
                np.int64
            )
        union = sizes[left_rows, None] + sizes[right_rows] - intersection
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * threshold.denominator >= union * threshold.numerator

    def _shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        shifted = (
            words[offset:] for offset in range(min(self.shingle_words, len(words)))
        )
        return set(map(b" ".join, zip(*shifted)))


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each ``doc_id``.

    Each connected component of near duplicates is labeled with its smallest id, and that document
    is kept. Null ids and null or blank texts never match. Texts are not truncated. Duplicate rows
    count as one document; an id with multiple texts gets their maximum shingle count and minimum
    component id. Extra columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(
        texts.mapInArrow(similarity.sketch, from_arrow_schema(_SKETCH_SCHEMA))
    )
    is_eligible = F.col("doc_id").isNotNull() & F.col("set_key").isNotNull()
    by_set = sketches.where(is_eligible).groupBy("set_key", "signature")
    sets = materialize(
        by_set.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )

    buckets = _find_lsh_candidates(sets, similarity)
    regroup = partial(_group_by_rare_shingles, texts, similarity)
    find_edges = partial(
        spanning_links, block_rows=similarity.block_rows, regroup=regroup
    )
    candidate_edges = find_edges(buckets, similarity.signatures_agree)
    candidate_clusters = materialize(
        connected_components(candidate_edges).toDF("doc_id", "group")
    )
    members = texts.join(broadcast_if_small(candidate_clusters), "doc_id").select(
        "group",
        F.col("doc_id").alias("node"),
        F.col("text").cast("binary").alias("payload"),
    )
    verified_edges = find_edges(members, similarity.texts_link)

    components = sets.join(connected_components(verified_edges), "node", "left")
    components = components.select(
        "set_key", F.coalesce("component", "node").alias("component")
    )
    hot_keys = HotKeys.from_sizes(sets, "copies", "set_key")
    clustered = hot_keys.join(
        sketches.where(is_eligible), components, spread_by="doc_id"
    )
    singletons = sketches.where(~is_eligible).withColumn("component", F.col("doc_id"))
    component_id = F.min("component")
    return (
        clustered.unionByName(singletons)
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            F.count("*").alias("n_rows"),
        )
    )


def _find_lsh_candidates(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group shingle sets that share an LSH band, with their signatures as the payload."""
    width = similarity.band_rows
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(similarity.bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("signature", band * width + 1, F.lit(width))
        ),
    )
    members = _group_by_min_member(
        sets.select("node", F.explode(band_keys).alias("bucket"))
    ).join(sets, "node")
    return members.select("group", "node", F.col("signature").alias("payload"))


def _group_by_min_member(entries: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets, with each bucket's minimum node id as ``group``.

    Near duplicates collide in many buckets. These usually have the same minimum node id, so they
    are merged and compared only once.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("group"), F.count("*").alias("n")
    )
    collisions = materialize(buckets.where("n > 1"))
    hot_keys = HotKeys.from_sizes(collisions, "n", "bucket")
    groups = broadcast_if_small(collisions.drop("n"))
    return (
        hot_keys.join(entries, groups, spread_by="node")
        .select("group", "node")
        .distinct()
    )


def _group_by_rare_shingles(
    texts: DataFrame, similarity: SimilarityConfig, nodes: DataFrame
) -> DataFrame:
    """Group by prefix filtering; see Bayardo et al., "Scaling Up All Pairs Similarity Search".

    If two sets match, at most a fraction ``1 - threshold`` of each is missing from the other. With
    shingles sorted by ascending frequency, their rarest shared shingle must therefore fall in a
    prefix covering that fraction of each set, plus one shingle.
    """
    node_texts = texts.join(
        broadcast_if_small(nodes.toDF("doc_id")), "doc_id", "left_semi"
    )
    sets = node_texts.mapInArrow(
        similarity.hashed_sets, "node long, shingles array<long>"
    )
    entries = materialize(sets.withColumn("variant", F.hash("shingles"))).select(
        "node",
        "variant",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    counts = materialize(entries.groupBy("shingle").count())
    with_counts = HotKeys.from_sizes(counts, "count", "shingle").join(
        entries, counts, spread_by="node"
    )
    frequency_window = Window.partitionBy("node", "variant").orderBy("count", "shingle")
    prefix_length = F.ceil(F.col("size") * (1 - similarity.threshold)) + 1
    ranked = with_counts.withColumn("place", F.dense_rank().over(frequency_window))
    ranked = ranked.where((F.col("place") <= prefix_length) & (F.col("count") > 1))
    return _group_by_min_member(
        _apply_positional_filter(
            ranked.withColumnRenamed("shingle", "bucket"), similarity
        )
    )


def _apply_positional_filter(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep entries whose shingle could be the rarest one shared with a matching set.

    No earlier shingle is shared in that case, so its rank (``place``) bounds the other set's size.
    This prunes documents that share only a template and have too much unique content to match. See
    Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """
    max_overlap = F.col("size") - F.col("place") + 1
    max_match_size = F.ceil(max_overlap * (1 + 1 / similarity.threshold)) - F.col(
        "size"
    )
    entries = materialize(
        prefixes.select("node", "bucket", "size", max_match_size.alias("reach"))
    )
    bounds = entries.groupBy("bucket").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        F.count("*").alias("n"),
    )
    bounds = materialize(bounds.where("n > 1 AND smallest <= farthest"))
    with_bounds = HotKeys.from_sizes(bounds, "n", "bucket").join(
        entries, bounds, spread_by="node"
    )
    candidates = with_bounds.where("size <= farthest AND reach >= smallest")
    return materialize(candidates.select("node", "bucket"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the distinct rows kept by ``find_near_duplicates``, preserving all columns."""
    duplicates = find_near_duplicates(docs, similarity).where("NOT kept OR n_rows > 1")
    flagged_ids = materialize(duplicates.select("doc_id", "kept"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids), docs["doc_id"].eqNullSafe(ids["doc_id"]), how
        )

    deduplicated = filter_by_ids(flagged_ids.where("kept"), "left_semi").distinct()
    return filter_by_ids(flagged_ids, "left_anti").union(deduplicated)
