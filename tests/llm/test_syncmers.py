"""Test closed syncmer fingerprints against a brute-force scan of all k-mers."""

import pytest
import xxhash
from pyspark.sql import functions as F

from tallylake.llm.syncmers import (
    Syncmers,
    compute_fingerprints,
    jaccard_similarity,
    find_shared_passages,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    table,
    to_sorted_tuples,
    with_edge_case_rows,
)

TEXTS = [
    generate_text(300, 1, "yy"),
    generate_text(40, 2, "zz"),
    *(generate_text(20, 3)[:size] for size in range(17, 56)),
]


def brute_force_syncmers(spark, rows: list[tuple], syncmers: Syncmers) -> list[tuple]:
    k, s = syncmers.k, syncmers.s
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    smers = {(text[i : i + s],) for text in texts.values() for i in range(len(text))}
    hash_by_smer = dict(
        to_sorted_tuples(
            table(spark, list(smers), inner="binary").select("inner", F.hash("inner"))
        )
    )
    results = []
    for doc_id, text in texts.items():
        selected_kmers = {text[:k]} if 0 < len(text) < 2 * k - s - 1 else set()
        for i in range(len(text) - k + 1):
            hashes = [
                hash_by_smer[text[start : start + s]]
                for start in range(i, i + k - s + 1)
            ]
            if min(hashes) in (hashes[0], hashes[-1]):
                selected_kmers.add(text[i : i + k])
        assert selected_kmers or not text
        results.append(
            (
                doc_id,
                sorted(
                    {xxhash.xxh64_intdigest(kmer, 42) >> 32 for kmer in selected_kmers}
                ),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("syncmers", [Syncmers(), Syncmers(k=6, s=4)])
def test_fingerprints_match_brute_force_closed_syncmers(spark, syncmers):
    rows = with_edge_case_rows([*TEXTS, generate_text(20_000, 4)])
    result_df = compute_fingerprints(make_documents_df(spark, rows), syncmers=syncmers)
    expected = [(*row, "clash") for row in brute_force_syncmers(spark, rows, syncmers)]
    assert (
        to_sorted_tuples(result_df.select("doc_id", "fingerprint", "others"))
        == expected
    )


def test_jaccard_similarity_reflects_text_overlap(spark):
    first, second, third = (generate_text(500, seed) for seed in range(3))
    pairs = [
        (first, first),
        (first + second, first + third),
        (first, third),
        (None, ""),
        ("", "a"),
    ]
    pairs_df = table(
        spark, [(n, *p) for n, p in enumerate(pairs)], doc_id="i8", a="str", b="str"
    )
    fingerprints_df = compute_fingerprints(
        pairs_df.select("doc_id", "a", "b"), {"a": "ours", "b": "theirs"}
    )
    actual = to_sorted_tuples(
        fingerprints_df.select(
            "doc_id", jaccard_similarity(F.col("ours"), F.col("theirs"))
        )
    )
    assert [similarity for _, similarity in actual] == [
        1,
        pytest.approx(1 / 3, abs=0.05),
        0,
        1,
        0,
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_finds_shared_passage_with_correct_offsets(spark):
    source = generate_text(300, 5)
    prefix = generate_text(25, 6)
    rows = with_edge_case_rows(
        [
            source,
            f"{prefix}|{source[700:1100]}|{generate_text(9, 7)}",
            generate_text(300, 8),
        ]
    )
    (passage,) = to_sorted_tuples(find_shared_passages(make_documents_df(spark, rows)))
    doc_id, start, end, source_doc_id, source_start, _ = passage
    assert (doc_id, source_doc_id) == (1, 0)
    assert rows[1][1][start:end] == source[source_start : source_start + end - start]
    assert end - start >= 400 - 2 * 15


def test_empty_input_returns_no_fingerprints_or_passages(spark):
    assert compute_fingerprints(make_documents_df(spark, [])).isEmpty()
    assert find_shared_passages(make_documents_df(spark, [])).isEmpty()
