"""Test CNN gradients, held-out accuracy and secret patterns. All credentials are synthetic."""

import random
import string
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.llm.char_cnn import CharCnn
from tallylake.llm.queries import build_secret_report
from tallylake.llm.secret_scan import label_candidates, scan_secrets, train_detector
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    table,
    to_sorted_tuples,
    with_edge_case_rows,
)


def generate_findings(count: int, seed: int) -> list[tuple]:
    """Generate findings whose labels depend on context or value format; about 10% are ambiguous."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        value = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(12, 30))
        )
        variants = [
            ("pwd: ", value, True),
            ("", f"key_live_{value}", True),
            ("order: ", value, False),
            ("pwd: ", "PUT_YOURS_HERE_" + "X" * rng.randint(1, 40), False),
            ("code: ", value, rng.random() < 0.3),
        ]
        keyword, candidate, is_secret = rng.choices(variants, [2, 2, 3, 2, 1])[0]
        before, after = (generate_text(9, seed + 2 * i + side) for side in range(2))
        rows.append(
            (f"{before} {keyword}"[-24:], candidate, f" {after}"[:24], is_secret)
        )
    return rows


def make_findings_df(spark, rows):
    return table(
        spark, rows, before="str", candidate="str", after="str", is_secret="bool"
    )


@pytest.fixture(scope="module")
def detector(spark):
    edge_case_rows = [
        (None, "key_live_" + "a1B2" * 200, None, True),
        ("", None, "", True),
        ("", "x", "", None),
    ]
    labelled_df = make_findings_df(spark, generate_findings(10_000, 0) + edge_case_rows)
    return train_detector(labelled_df, min_recall=0.98, max_examples=3_000, steps=250)


def test_gradients_match_finite_differences():
    network = CharCnn.random(np.random.default_rng(1), np.float64)
    examples = [("a = ", "x9Yq", ";"), ("", "", ""), ("é", "aaaaaaaa", "b c")]
    labels = [1, 0, 0]

    def compute_loss() -> float:
        logits = network.logits(examples)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(examples, np.array(labels)).items():
        perturbation = np.random.default_rng(2).normal(0, 1e-8, gradient.shape)
        baseline_loss = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_logits_are_independent_of_batch_position():
    network = CharCnn.random(np.random.default_rng(1))
    example = ("a = ", "x9Yq", ";")
    (single_logit,) = network.logits([example])
    assert network.logits([example] * 3) == pytest.approx([single_logit] * 3, abs=1e-5)


def test_held_out_recall_precision_and_calibration(detector):
    rows = generate_findings(4_000, 10**6)
    labels = np.array([row[3] for row in rows])
    is_ambiguous = np.array([row[0].endswith("code: ") for row in rows])
    probabilities = detector.probabilities([row[:3] for row in rows])
    predictions = probabilities >= detector.threshold
    assert detector.threshold < 0.5
    assert predictions[labels].mean() >= 0.96 > (probabilities >= 0.5)[labels].mean()
    assert predictions[~labels & ~is_ambiguous].mean() < 0.01
    assert probabilities[is_ambiguous].mean() == pytest.approx(0.3, abs=0.08)


def test_scan_combines_pattern_matches_and_model_detections(spark, detector):
    access_key = "AKIA" + "MADEUP00" * 2
    hex_token = "0123456789abcdef" * 2
    password = "Zq81Lm0aPx44Rt"
    text = (
        f'😀 Token = "{hex_token}" {access_key} {access_key[:-1]} {hex_token[:23]} secret=short ſecret=notascii '
        f"{generate_text(40_000, 1)} pwd: {password} {generate_text(9, 2)} order: {password} {generate_text(9, 3)}"
    )
    rows = with_edge_case_rows([text])
    actual = to_sorted_tuples(scan_secrets(make_documents_df(spark, rows), detector))
    assert len(actual) == len(rows) and actual[0] == actual[1]
    spans = [(span["kind"], text[span["start"] : span["end"]]) for span in actual[0][1]]
    assert [span for span in spans if span[0] != "model"] == [
        ("assign", hex_token),
        ("hex", hex_token),
        ("access", access_key),
    ]
    assert spans.count(("model", password)) == 1
    assert actual[0][1][-1]["start"] == text.index(password)
    assert {doc_id for doc_id, secrets in actual if secrets} == {0, 7}
    assert scan_secrets(make_documents_df(spark, []), detector).isEmpty()


def test_report_lists_full_matches_sorted_by_start_offset(spark):
    texts = [
        f'😀 Token = "{"0a" * 12}" passwd:AKIA{"MADEUP00" * 2}',
        "token=short",
        None,
    ]
    expected_spans = "assign:2:35,hex:11:35,assign:37:64,access:44:64"
    labelled_df = make_findings_df(spark, generate_findings(300, 0))
    actual = to_sorted_tuples(
        build_secret_report(
            make_documents_df(spark, list(enumerate(texts))), labelled_df
        )
    )
    assert actual == [
        (0, 2, 1, 1, sha256(expected_spans.encode()).hexdigest(), expected_spans),
        (1, 0, 0, 0, sha256().hexdigest(), ""),
        (2, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_candidates_are_labelled_by_patterns_or_known_secrets_column(spark):
    docs_df = make_documents_df(
        spark, [(1, "Ordinary password=hunter22 and build-1234"), (2, None)]
    )
    docs_df = docs_df.withColumn("reviewed", F.array(F.lit("build-1234"), F.lit(None)))
    for known_secrets_col, labels in {
        None: [False, True],
        "reviewed": [True, False],
    }.items():
        actual = to_sorted_tuples(
            label_candidates(docs_df, known_secrets_col).select(
                "candidate", "is_secret"
            )
        )
        assert actual == list(zip(["build-1234", "hunter22"], labels))


def test_training_requires_both_labels(spark):
    with pytest.raises(ValueError, match="too few"):
        train_detector(make_findings_df(spark, []))
