"""Credential detection using regex patterns and a trained classifier for secrets they miss.

A *candidate* is any string that could be a credential. A character-level CNN scores each candidate
with its surrounding context. Labelled examples are split three ways: one split trains the network,
one calibrates its scores to probabilities, and one selects the threshold that meets the target
recall.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm.batches import Batches, rows_to_batch, batches_to_rows, split_batches
from tallylake.llm.char_cnn import CharCnn, Example, sigmoid
from tallylake.llm.frames import select_id_and_text
from tallylake.sources.scratch import materialize

# Maps each kind to (regex, capture group containing the secret, minimum secret length).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
MODEL_KIND = "model"
KINDS = (*PATTERNS, MODEL_KIND)
CONTEXT_CHARS = 24

# A candidate is a run of key characters (excluding plain words) or the value of an assignment.
_KEY_CHAR = "[A-Za-z0-9+/_-]"
_CANDIDATES = (
    re.compile(
        rf"(?<!{_KEY_CHAR})(?!(?:[A-Z]?[a-z]++|[A-Z]++)(?!{_KEY_CHAR}))({_KEY_CHAR}{{8,}})"
    ),
    re.compile(r"""[:=] {0,4}["']?((?!//)[!#-&*+\--:=?-Z^_a-z~]{6,})"""),
)
_SLICE_BYTES = 1 << 20
_THRESHOLD_STEPS = 10_000
_EXAMPLE_COLUMNS = ("before", "candidate", "after")
_FINDINGS_SCHEMA = pa.schema(
    {**dict.fromkeys(_EXAMPLE_COLUMNS, pa.string()), "is_secret": pa.bool_()}
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "match_start": pa.int64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "secrets": pa.list_(_SPAN_TYPE)})


def _find_pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    return [
        (kind, *match.span(group), match.start())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]


def _find_candidate_spans(text: str) -> list[tuple[int, int]]:
    return sorted(
        {match.span(1) for pattern in _CANDIDATES for match in pattern.finditer(text)}
    )


def _build_coverage_mask(text: str, spans: Sequence[tuple]) -> bytearray:
    """Return a mask with 1 for each character covered by a (kind, start, end, ...) span."""
    mask = bytearray(len(text))
    for _, start, end, *_ in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _extract_with_context(text: str, start: int, end: int) -> Example:
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    return before, text[start:end], text[end : end + CONTEXT_CHARS]


def label_candidates(docs_df: DataFrame, secrets_col: str | None = None) -> DataFrame:
    """Return a labelled example per candidate: ``before``, ``candidate``, ``after``, ``is_secret``.

    A candidate is positive if it overlaps a string in the array column ``secrets_col``. If no
    column is given, the regex patterns bootstrap the labels. Review the resulting negatives before
    training, or the detector will learn to miss the same secrets as the patterns.
    """

    def label_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            examples = []
            for text, known_secrets in batches_to_rows([batch]):
                if candidates := _find_candidate_spans(text or ""):
                    secret_spans = (
                        _find_occurrences(text, known_secrets or [])
                        if secrets_col
                        else _find_pattern_spans(text)
                    )
                    mask = _build_coverage_mask(text, secret_spans)
                    examples += [
                        (*_extract_with_context(text, start, end), 1 in mask[start:end])
                        for start, end in candidates
                    ]
            yield rows_to_batch(examples, _FINDINGS_SCHEMA)

    known_secrets = (
        (F.col(secrets_col) if secrets_col else F.lit(None))
        .cast("array<string>")
        .alias("listed")
    )
    texts_df = docs_df.select(F.make_valid_utf8("text").alias("text"), known_secrets)
    return texts_df.mapInArrow(label_batches, from_arrow_schema(_FINDINGS_SCHEMA))


def _find_occurrences(
    text: str, strings: Sequence[str | None]
) -> list[tuple[str, int, int]]:
    patterns = map(re.escape, filter(None, strings))
    return [
        ("", *match.span())
        for pattern in patterns
        for match in re.finditer(pattern, text)
    ]


@dataclass(frozen=True)
class SecretDetector:
    """A character-level CNN with its Platt scaling parameters and decision threshold."""

    network: CharCnn
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        return sigmoid(self.slope * self.network.logits(examples) + self.intercept)


def train_detector(
    examples_df: DataFrame,
    min_recall: float = 0.98,
    max_examples: int = 8_000,
    steps: int = 600,
    seed: int = 0,
) -> SecretDetector:
    """Train a detector on labelled examples in the format returned by ``label_candidates``.

    Examples are split by candidate hash: 60% for training, 20% for calibration and 20% for
    threshold selection. Training uses at most ``max_examples`` per class. Calibration uses a
    quarter as many, reweighted to the true class distribution. The threshold is the highest value,
    capped at 0.5, that achieves ``min_recall`` on its split.

    Rows with a null candidate or label are dropped, null context is treated as empty, and examples
    are deduplicated. Raises ValueError unless every split contains both classes.
    """
    valid_df = examples_df.select(*_FINDINGS_SCHEMA.names).dropna(
        subset=["candidate", "is_secret"]
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed), "candidate"), F.lit(5))
    split = (
        F.when(bucket < 3, "fit").when(bucket == 3, "calibrate").otherwise("threshold")
    )
    splits_df = materialize(valid_df.fillna("").distinct().withColumn("part", split))
    count_rows = splits_df.groupBy("part", "is_secret").count().collect()
    class_counts = {(row.part, row.is_secret): row["count"] for row in count_rows}
    if len(class_counts) < 6:
        raise ValueError("There are too few findings of one label to train a detector.")

    def sample_split(
        split_name: str, max_per_class: int
    ) -> tuple[list[Example], np.ndarray]:
        split_df = splits_df.where(F.col("part") == split_name)
        sort_keys = [F.xxhash64(*_EXAMPLE_COLUMNS), *_EXAMPLE_COLUMNS]
        positives_df = split_df.where("is_secret")
        negatives_df = split_df.where("NOT is_secret")
        rows = negatives_df.orderBy(*sort_keys).take(
            max_per_class
        ) + positives_df.orderBy(*sort_keys).take(max_per_class)
        return [row[:3] for row in rows], np.array([row.is_secret for row in rows])

    network = CharCnn.fit(*sample_split("fit", max_examples), steps, seed)
    examples, labels = sample_split("calibrate", max(max_examples // 4, 1))
    class_totals = np.where(
        labels, class_counts["calibrate", True], class_counts["calibrate", False]
    )
    weights = class_totals / np.where(labels, labels.sum(), (~labels).sum())
    detector = SecretDetector(
        network, *_fit_platt_scaling(network.logits(examples), labels, weights), 0.5
    )
    secrets_df = splits_df.where("part = 'threshold' AND is_secret")
    return replace(
        detector,
        threshold=min(_find_recall_threshold(detector, secrets_df, min_recall), 0.5),
    )


def _find_recall_threshold(
    detector: SecretDetector, secrets_df: DataFrame, min_recall: float
) -> float:
    """Return the highest threshold on a fixed grid that achieves ``min_recall``."""

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES, "candidate"):
            probs = detector.probabilities(list(batches_to_rows([batch])))
            yield pa.record_batch({"step": (probs * _THRESHOLD_STEPS).astype(np.int64)})

    scores_df = secrets_df.select(*_EXAMPLE_COLUMNS).mapInArrow(
        score_batches, "step long"
    )
    steps, counts = np.array(
        sorted(scores_df.groupBy("step").count().collect(), reverse=True)
    ).T
    cutoff_idx = np.searchsorted(np.cumsum(counts), min_recall * counts.sum())
    return float(steps[cutoff_idx] / _THRESHOLD_STEPS)


def _fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt slope and intercept. Label smoothing keeps them finite on separable data."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    params = np.zeros(2)

    def loss(trial_params: np.ndarray) -> float:
        scores = inputs @ trial_params
        return weights @ (np.logaddexp(0, scores) - targets * scores)

    while True:
        probs = sigmoid(inputs @ params)
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs)))
        while loss(params + step) > loss(params):
            step /= 2
        if loss(params) - loss(params + step) < 1e-9 * weights.sum():
            return tuple((params + step).tolist())
        params += step


def scan_secrets(docs_df: DataFrame, detector: SecretDetector) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (``kind``, ``start``, ``end``, ``probability``) per row.

    Spans use code point offsets (end exclusive) and are sorted by start, then by ``KINDS`` order.
    Pattern matches are always reported, with the detector's probability for triage; an assignment's
    span covers only its value. Candidates at or above the detector's threshold are added in
    descending probability order unless they overlap an existing span. Each span also includes
    ``match_start``, the start of the full match: the name for an assignment, otherwise ``start``.

    Null text is treated as empty, and long texts are not truncated. Rows are scanned independently,
    so duplicate rows get the same result and null IDs are preserved. Extra columns are ignored, and
    empty input returns no rows.
    """

    def scan_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            texts = batch["text"].fill_null("").to_pylist()
            spans = [
                _find_pattern_spans(text)
                + [
                    (MODEL_KIND, start, end, start)
                    for start, end in _find_candidate_spans(text)
                ]
                for text in texts
            ]
            examples = [
                _extract_with_context(text, start, end)
                for text, doc_spans in zip(texts, spans)
                for _, start, end, _ in doc_spans
            ]
            probs = iter(detector.probabilities(examples).tolist())
            secrets = [
                _select_reported_spans(
                    text,
                    doc_spans,
                    list(islice(probs, len(doc_spans))),
                    detector.threshold,
                )
                for text, doc_spans in zip(texts, spans)
            ]
            yield pa.record_batch(
                [batch["doc_id"], secrets], schema=_SCAN_RESULT_SCHEMA
            )

    return select_id_and_text(docs_df).mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_RESULT_SCHEMA)
    )


def _select_reported_spans(
    text: str, spans: list[tuple], probs: list[float], threshold: float
) -> list[tuple]:
    mask = _build_coverage_mask(text, [span for span in spans if span[0] != MODEL_KIND])
    selected = []
    for span, prob in sorted(
        zip(spans, probs), key=lambda scored_span: -scored_span[1]
    ):
        kind, start, end, match_start = span
        if kind != MODEL_KIND or prob >= threshold and 1 not in mask[start:end]:
            mask[start:end] = b"\1" * (end - start)
            selected.append((kind, start, end, round(prob, 4), match_start))
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))
