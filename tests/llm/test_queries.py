"""Test the named queries and the pipeline on sample tables against reference implementations."""

import re
import zlib
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallylake.definitions import build_definition_sql
from tallylake.llm import queries
from tallylake.llm.pieces import PieceModel, decode
from tallylake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table, to_sorted_tuples
from tests.llm.test_minhash import brute_force_deduplicate
from tests.llm.test_pseudonyms import luhn_remainder
from tests.llm.test_repeats import brute_force_repeats
from tests.llm.test_warc import expected_records
from tests.support.compare import assert_tables_equal


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple]:
    return read_stored_rows(sample_dir, "documents", "doc_id", "text")


def test_repeated_bytes(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(texts)
    ]
    assert to_sorted_tuples(queries.repeated_bytes(spark, sample_dir)) == expected


def test_near_duplicate_classes(spark, sample_dir, texts):
    assert to_sorted_tuples(
        queries.near_duplicate_classes(spark, sample_dir)
    ) == brute_force_deduplicate(texts, 2)


def test_url_verdicts_for_pages_without_aliases(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(build_definition_sql("url_rule_verdicts")).to_arrow_table()
    assert_tables_equal(
        queries.url_verdicts(spark, sample_dir).drop("blocked_alias"), expected
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {row.doc_id for row in predictions if row.held_out} == held_out_ids
    correct = [
        row
        for row in predictions
        if row.held_out and row.lang_pred == labels[row.doc_id]
    ]
    assert len(correct) >= 0.98 * len(held_out_ids)
    assert sum(row.accepted for row in predictions) >= 0.99 * len(labels)


def test_archived_pages(spark, sample_dir):
    records = expected_records(
        read_stored_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    expected = [
        (page_id, size, digest, record_type, refers_to)
        for page_id, record_type, size, digest, refers_to, _ in records
    ]
    assert to_sorted_tuples(queries.archived_pages(spark, sample_dir)) == expected


def test_benchmark_leaks(spark, sample_dir, texts):
    items = [item for (item,) in read_stored_rows(sample_dir, "benchmark", "text")]
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text for item in items)
    }
    contaminated_rows = (
        queries.benchmark_leaks(spark, sample_dir).filter("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {
        row.doc_id for row in contaminated_rows
    }
    assert len(contaminated_rows) <= 1.25 * len(exact_match_ids)


def test_pseudonymization_skips_only_numbers_that_fail_luhn_check(
    spark, sample_dir, texts
):
    pii_pattern = r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    masked = dict(
        queries.pseudonymized_texts(spark, sample_dir)
        .select("doc_id", "text")
        .collect()
    )
    for doc_id, text in texts:
        before, after = (
            set(re.findall(pii_pattern, version)) for version in (text, masked[doc_id])
        )
        assert before & after == {
            value for value in before if value.isdigit() and luhn_remainder(value)
        }
        assert re.sub(pii_pattern, "#", text) == re.sub(
            pii_pattern, "#", masked[doc_id]
        )
    assert masked != dict(texts)


def run_pipeline_stages(
    spark, rows: list[tuple], data_dir: str
) -> tuple[list[list], dict]:
    docs_df = table(
        spark, rows, doc_id="i8", text="str", lang="str", source="str", n_chars="i8"
    )
    columns, doc_ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        doc_ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    return doc_ids_by_stage, dict(decode(docs_df, PieceModel.load()).collect())


def test_pipeline_applies_every_stage(spark, tmp_path):
    benchmark_text = generate_text(30, 1)
    original = generate_text(200, 2)
    benchmark_df = table(spark, [(1, benchmark_text)], item_id="int64", text="string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    # The card number is synthetic test data.
    pii_text = f"{generate_text(20, 3)} 4111111111111111"
    long_text = generate_text(30_000, 4, "yy")
    texts = [
        original,
        original,
        f"{original} ta",
        f"{generate_text(90, 5)} {benchmark_text}",
        pii_text,
    ]
    rows = [(doc_id, text, "xx", None, None) for doc_id, text in enumerate(texts)]
    rows += [(5, long_text, "yy", "web", 1), rows[0]]
    rows += [(10 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    doc_ids_by_stage, decoded = run_pipeline_stages(spark, rows, str(tmp_path))
    assert doc_ids_by_stage == [[0, 0, 1, 2, 3, 4, 5], [0, 3, 4, 5], *[[0, 4, 5]] * 3]
    assert (decoded[0], decoded[5]) == (original, long_text)
    assert decoded[4] != pii_text and decoded[4][:-15] == pii_text[:-15]


def test_pipeline_handles_empty_input(spark, sample_dir):
    assert run_pipeline_stages(spark, [], sample_dir) == ([[]] * 5, {})
