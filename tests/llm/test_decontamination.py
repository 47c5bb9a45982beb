"""Test alignment against the full DP matrix, and leak detection against a brute-force search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm.decontamination import (
    LeakSearchConfig,
    score_contamination,
    drop_contaminated,
    find_leaks,
    smith_waterman,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    table,
    to_sorted_tuples,
    with_edge_case_rows,
    generate_words,
)

BENCHMARK_ITEMS = [
    generate_words(40, 1),
    generate_words(16, 2),
    generate_words(200, 3),
    generate_words(5, 4),
]


def make_benchmark_df(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


@pytest.fixture(scope="module")
def items(spark):
    rows = [(item_id, " ".join(item)) for item_id, item in enumerate(BENCHMARK_ITEMS)]
    return make_benchmark_df(spark, [*rows, rows[0], (7, None), (8, ""), (9, "ta")])


def make_passages() -> list[list[str]]:
    first_item = BENCHMARK_ITEMS[0]
    return [
        first_item,
        ["other" if i % 5 == 2 else word for i, word in enumerate(first_item)],
        [word for i, word in enumerate(first_item) if i % 6],
        first_item[:15] + ["some", "more", "words"] + first_item[15:],
        first_item[20:] + first_item[:20],
        BENCHMARK_ITEMS[1]
        + generate_words(300, 5)
        + BENCHMARK_ITEMS[2][50:64]
        + BENCHMARK_ITEMS[3],
        first_item[:9],
        BENCHMARK_ITEMS[3][:4],
        sorted(first_item),
    ]


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_smith_waterman_matches_full_dp_matrix(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    expected = scores.max(), scores.max(axis=0).argmax()
    assert smith_waterman(np.array(item), np.array(passage)) == expected


def test_seeded_search_matches_brute_force_with_small_blocks_and_frequent_leaks(
    spark, items
):
    passages = make_passages() + [make_passages()[1]] * 150
    texts = [
        generate_words(30, 100 + n) + passage + generate_words(30, 400 + n)
        for n, passage in enumerate(passages)
    ]
    config = LeakSearchConfig(block_bytes=1_000)
    expected = []
    for doc_id, item_id in np.ndindex(len(texts), len(BENCHMARK_ITEMS)):
        item = BENCHMARK_ITEMS[item_id]
        score, end = smith_waterman(np.array(item), np.array(texts[doc_id]))
        if score >= config.points_needed(len(item)):
            expected.append((doc_id, item_id, score / 2 / len(item), end))
    docs = make_documents_df(
        spark, [(i, " ".join(text)) for i, text in enumerate(texts)]
    )
    assert to_sorted_tuples(find_leaks(docs, items, config)) == sort_rows(expected)
    assert {row[0] for row in expected} == set(range(len(texts))) - {6, 7, 8}


def test_ignores_case_and_punctuation_and_handles_edge_cases(spark, items):
    noisy_text = f"{generate_text(40_000, 6)}\n{'!, '.join(BENCHMARK_ITEMS[0]).upper()}"
    rows = with_edge_case_rows(
        [noisy_text, "-".join(BENCHMARK_ITEMS[3] + BENCHMARK_ITEMS[1])]
    )
    docs = make_documents_df(spark, rows)
    contaminated = {0: (True, 1, 0, 1.0), 1: (True, 2, 1, 1.0)}
    expected = [
        (doc_id, *contaminated.get(doc_id, (False, 0, None, 0.0))) for doc_id, _ in rows
    ]
    assert to_sorted_tuples(score_contamination(docs, items)) == sort_rows(expected)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert to_sorted_tuples(clean_docs.select("doc_id", "text")) == sort_rows(
        [r for r in rows if r[0] not in contaminated]
    )


def test_handles_empty_benchmark_and_empty_corpus(spark, items):
    docs = make_documents_df(spark, [(1, "text")])
    for rows in ([], [(1, "")]):
        assert to_sorted_tuples(
            score_contamination(docs, make_benchmark_df(spark, rows))
        ) == [(1, False, 0, None, 0)]
    assert score_contamination(make_documents_df(spark, []), items).isEmpty()
