"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallylake.llm import linking
from tallylake.llm.minhash import (
    CirculantMinHash,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    to_sorted_tuples,
    with_edge_case_rows,
    generate_words,
)


def brute_force_deduplicate(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in starts}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(
        [doc_id for doc_id in shingles if doc_id is not None and shingles[doc_id]], 2
    ):
        overlap = len(shingles[a] & shingles[b])
        if (
            100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
            and a not in clusters[b]
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    cluster_ids = {doc_id: min(members) for doc_id, members in clusters.items()}
    return sort_rows(
        [(i, len(shingles[i]), cluster_ids[i], cluster_ids[i] == i) for i in shingles]
    )


def make_near_duplicate_texts() -> list[str]:
    """Build a cluster with outliers, a transitive chain, a shared passage and borderline pairs."""
    rng = random.Random(7)
    base_words = generate_words(120, 1)
    chain_words = generate_words(400, 2)
    texts = []
    for i in range(70):
        edited = list(base_words)
        for position in rng.sample(range(120), rng.choice([0, 1, 1, 2, 3, 5, 8, 12])):
            edited[position] = f"edit{i}"
        texts.append(" ".join(edited))
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(40, 3)} {generate_text(rng.randint(3, 30), 100 + n)}"
        for n in range(40)
    ]
    texts += [
        " ".join(f"w{n}" for n in range(count)) for count in (5, 6, 40, 41, 51, 44, 54)
    ]
    texts += [
        "One  TWO",
        "one\ttwo\n",
        "ÉA",
        "éa",
        "a b",
        generate_text(30_000, 8),
        generate_text(29_000, 8),
    ]
    rng.shuffle(texts)
    return texts


def test_signatures_use_circular_shifts_and_estimate_jaccard():
    small_hasher = CirculantMinHash(16, seed=1, universe=64)
    shingles = np.array([3, 9, 40, 63], np.uint64)
    expected = [
        np.roll(small_hasher.circle, -shift)[small_hasher.scatter[shingles]].min()
        for shift in range(16)
    ]
    assert small_hasher.signature(shingles).tolist() == expected

    hasher = CirculantMinHash(2_048)
    items = np.arange(1_000, dtype=np.uint64)
    estimated_jaccard = np.mean(
        hasher.signature(items[:900]) == hasher.signature(items[100:])
    )
    assert estimated_jaccard == pytest.approx(0.8, abs=0.03)


def test_pairs_at_threshold_share_lsh_band_and_pass_signature_check():
    config = SimilarityConfig()
    rng = np.random.default_rng(5)
    hasher = CirculantMinHash(config.bands * config.band_rows)
    for size in [10, 50, 500] * 700:
        items = rng.integers(2**63, size=size, dtype=np.uint64)
        subsets = items[size // 10 :], items[: -size // 10]
        left_sig, right_sig = (
            hasher.signature(subset).astype(np.uint8) for subset in subsets
        )
        assert (left_sig == right_sig).reshape(config.bands, -1).all(axis=1).any()
        assert config.signatures_agree([left_sig.tobytes()], [right_sig.tobytes()])


@pytest.mark.usefixtures("like_a_cluster")
def test_clusters_match_brute_force_when_groups_span_multiple_blocks(spark):
    rows = with_edge_case_rows(make_near_duplicate_texts())
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=2, block_rows=6)
    )
    assert to_sorted_tuples(result_df.drop("n_rows")) == brute_force_deduplicate(
        rows, 2
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the maximum tile row count per group for each call to `_stray_tiles`."""
    max_row_counts = []
    original_stray_tiles = linking._stray_tiles

    def record_tile_rows(*args):
        tiles_df = original_stray_tiles(*args)
        max_row_counts.append(
            tiles_df.groupBy("group").count().agg({"count": "max"}).first()[0] or 0
        )
        return tiles_df

    monkeypatch.setattr(linking, "_stray_tiles", record_tile_rows)
    return max_row_counts


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, tile_rows):
    texts = [
        f"{generate_text(200, 3)} {generate_text(70, 1_000 + n // 2 if n < 20 else n)} {n}"
        for n in range(600)
    ]
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_rows=10)
    )
    assert to_sorted_tuples(result_df.drop("n_rows")) == brute_force_deduplicate(
        rows, 5
    )
    assert max(tile_rows) < len(rows) ** 2 / 10 / 8


def test_near_threshold_template_does_not_trigger_all_pairs_comparison(
    spark, tile_rows
):
    # With 200 shared shingles, two documents match if they add at most 50 words in total.
    extra_word_counts = [20, 25, 25, 26, 30, *(31 + n % 15 for n in range(595))]
    template = " ".join(f"w{n}" for n in range(204))
    rows = [
        (n, " ".join([template, *(f"own{n}x{i}" for i in range(count))]))
        for n, count in enumerate(extra_word_counts)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_rows=10)
    )
    assert to_sorted_tuples(result_df.drop("n_rows")) == brute_force_deduplicate(
        rows, 5
    )
    assert max(tile_rows) < len(rows)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = with_edge_case_rows([generate_text(50, 77), *make_near_duplicate_texts()])
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (doc_id,)
        for doc_id, *_, is_canonical in brute_force_deduplicate(rows, 5)
        if is_canonical
    ]
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == sort_rows(expected)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
