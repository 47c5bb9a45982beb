"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

import random
import re
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm.repeats import remove_duplicate_substrings
from tallylake.llm.suffix_array import compute_lyndon_groups, build_suffix_array
from tallylake.session import session_settings
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    generate_text,
    to_sorted_tuples,
    with_edge_case_rows,
)

BYTE_STRINGS = st.binary(max_size=60) | st.text("ab", max_size=60).map(str.encode)


@settings(deadline=None, database=None, max_examples=300)
@given(BYTE_STRINGS)
def test_suffixes_are_sorted(text):
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@settings(deadline=None, database=None)
@given(BYTE_STRINGS)
def test_lyndon_groups_and_previous_smaller_suffixes_match_brute_force(text):
    smaller_suffixes = [
        [j for j in range(len(text) + 1) if text[j:] < text[i:]]
        for i in range(len(text))
    ]
    prefixes = [
        text[i : min(j for j in offsets if j > i)]
        for i, offsets in enumerate(smaller_suffixes)
    ]
    groups, previous_smaller = compute_lyndon_groups(text)
    assert groups == [sorted(prefixes).index(prefix) for prefix in prefixes]
    assert previous_smaller == [
        max([-1, *(j for j in offsets if j < i)])
        for i, offsets in enumerate(smaller_suffixes)
    ]


def brute_force_repeats(rows: list[tuple], window_size: int = 50) -> list[tuple]:
    texts = [
        (doc_id, 2**63 if doc_id is None else doc_id, (t or "").encode())
        for doc_id, t in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(texts, key=lambda row: row[1]):
        for offset in range(len(text) - window_size + 1):
            min_rank_by_window.setdefault(text[offset : offset + window_size], rank)
    results = []
    for doc_id, rank, text in texts:
        keep_mask = bytearray(b"\1" * len(text))
        for offset in range(len(text) - window_size + 1):
            if min_rank_by_window[text[offset : offset + window_size]] < rank:
                keep_mask[offset : offset + window_size] = bytes(window_size)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\0+", keep_mask)
        ]
        results.append((doc_id, len(text), spans, bytes(compress(text, keep_mask))))
    return sort_rows(results)


def make_overlapping_texts() -> list[str]:
    rng = random.Random(3)
    source = generate_text(400, 3, "yy")
    texts = [
        source,
        source,
        "q" * 49,
        "q" * 50,
        "q" * 49,
        "q" * 700,
        "ab" * 400,
        generate_text(30_000, 4),
    ]
    for i in range(250):
        start = rng.randrange(120)
        shared_substring = source[start : start + rng.choice([40, 49, 50, 51, 90, 300])]
        texts.append(
            f"{generate_text(5, 10 + i)}{shared_substring}{generate_text(5, 500 + i)}"
        )
    return [*texts, texts[7][90_000:91_000], generate_text(20, 5) * 3]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("size, batch_rows", [(50, 10_000), (50, 7), (12, 300)])
def test_deduplication_matches_brute_force_when_anchors_span_batches(
    spark, size, batch_rows
):
    texts = make_overlapping_texts()
    rows = [
        *with_edge_case_rows(texts),
        (20, texts[0][:200]),
        (None, texts[0]),
        (-(2**62), texts[9]),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)}
    ):
        assert to_sorted_tuples(
            remove_duplicate_substrings(make_documents_df(spark, rows), size)
        ) == brute_force_repeats(rows, size)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert to_sorted_tuples(
        remove_duplicate_substrings(make_documents_df(spark, rows))
    ) == brute_force_repeats(rows)
