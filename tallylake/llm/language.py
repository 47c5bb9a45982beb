"""Language identification with hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing" (2016). Each letter has a
random bipolar (+1/-1) vector. A trigram vector is the element-wise product of its letter vectors,
each rotated by its position. A text or language vector is the sum of its trigram vectors, and each
text is assigned the language with the highest cosine similarity.

Trigrams are weighted by the square root of their count so that a repeated phrase cannot dominate.
The weights are integers, which makes the sums independent of partitioning.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import (
    Batches,
    code_points,
    mix64,
    batches_to_rows,
    find_run_starts,
    split_batches,
)
from tallylake.llm.frames import sanitize_utf8

UNDETERMINED = "und"
# Every letter's code point fits in this many bits, so a trigram can be packed into one long.
_LETTER_BITS = 18
_SLICE_BYTES = 1 << 23
_TEXT_BATCH_SIZE = 256
_TRIGRAM_BATCH_SIZE = 1024
# The cosine similarity of unrelated vectors has a standard deviation of 1 / sqrt(dimensions).
_NOISE_STDDEVS = 4

# The distinct trigrams of a text or language, and their counts.
Counts = tuple[np.ndarray, np.ndarray]


class LetterEmbeddings:
    """Random letter vectors derived from a hash, so no predefined alphabet is needed."""

    def __init__(self, dimensions: int = 4096, seed: int = 0) -> None:
        if dimensions < 192 or dimensions % 64:
            raise ValueError("The dimensions must be a multiple of 64, from 192 up.")
        self.dimensions = dimensions
        self._key = mix64(seed + 1)
        chars = map(chr, range(1 << _LETTER_BITS))
        letters = [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in chars
        ]
        self._letters = np.array(letters, np.int32)

    def count_trigrams(self, text: str | None) -> Counts:
        """Count lowercased trigrams, collapsing each run of non-letters into one separator."""
        if not text or not any(map(str.isalpha, text)):
            text = ""
        chars = code_points(f" {unicodedata.normalize('NFC', text)} ")
        letters = self._letters.take(chars, mode="clip")
        letters = letters[np.append(True, (letters[1:] | letters[:-1]) > 0)].astype(
            np.int64
        )
        trigrams = (
            letters[:-2] << _LETTER_BITS | letters[1:-1]
        ) << _LETTER_BITS | letters[2:]
        trigrams.sort()
        run_starts = find_run_starts(trigrams)
        return (
            trigrams[run_starts],
            np.append(run_starts[1:], len(trigrams))[: len(run_starts)] - run_starts,
        )

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's vector as bits. A set bit encodes -1, so multiplication is XOR."""
        word_indices = np.arange(self.dimensions // 64, dtype=np.uint64)
        packed = np.zeros((len(trigrams), len(word_indices)), np.uint64)
        for position in range(3):
            codes, letters = pd.factorize(
                (trigrams >> position * _LETTER_BITS) % 2**_LETTER_BITS
            )
            vectors = mix64(
                (letters.astype(np.uint64)[:, None] << 32 | word_indices) ^ self._key
            )
            packed ^= np.roll(vectors, position, axis=1)[codes]
        return np.unpackbits(packed.view(np.uint8), axis=1)

    def bundle(self, profiles: Sequence[Counts]) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each profile."""
        trigrams, counts = map(np.concatenate, zip(*profiles))
        rows = np.repeat(
            np.arange(len(profiles)),
            [len(profile_trigrams) for profile_trigrams, _ in profiles],
        )
        weights = np.rint(8 * np.sqrt(counts))
        columns, unique_trigrams = pd.factorize(trigrams)
        totals = np.bincount(rows, weights, len(profiles))
        dtype = np.float32 if totals.max() < 2**24 else np.float64

        negative_sums = np.zeros((len(profiles), self.dimensions), dtype)
        batch_ids = columns // _TRIGRAM_BATCH_SIZE
        for batch_id, start in enumerate(
            range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE)
        ):
            sign_bits = self.bind(
                unique_trigrams[start : start + _TRIGRAM_BATCH_SIZE]
            ).astype(dtype)
            indices = np.flatnonzero(batch_ids == batch_id)
            batch_weights = np.zeros((len(profiles), len(sign_bits)), dtype)
            batch_weights[rows[indices], columns[indices] - start] = weights[indices]
            negative_sums += batch_weights @ sign_bits
        return totals[:, None] - 2.0 * negative_sums


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages in ascending order, each with a unit-length prototype vector."""

    space: LetterEmbeddings
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        embeddings: LetterEmbeddings | None = None,
        max_languages: int = 2_000,
    ) -> LanguageProfiles:
        """Fit language vectors on the full ``text`` of rows with a ``lang`` and at least one letter.

        Trigram counts are pre-aggregated in each task before the shuffle, so a dominant language
        does not become a hot key. Rows are not deduplicated. One vector per language is collected
        to the driver. Raises ``ValueError`` if there are more than ``max_languages`` labels.
        """
        embeddings = embeddings or LetterEmbeddings()

        def count_partition_trigrams(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, _SLICE_BYTES):
                profiles_by_lang = defaultdict(list)
                for lang, text in batches_to_rows([batch]):
                    profiles_by_lang[lang].append(embeddings.count_trigrams(text))
                for lang, profiles in profiles_by_lang.items():
                    trigrams, counts = map(np.concatenate, zip(*profiles))
                    codes, unique_trigrams = pd.factorize(trigrams)
                    totals = np.bincount(codes, counts).astype(np.int64)
                    langs = pa.repeat(lang, len(unique_trigrams))
                    yield pa.record_batch(
                        {"lang": langs, "trigram": unique_trigrams, "n": totals}
                    )

        def sum_partition_vectors(
            pdfs: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            sums = defaultdict(float)
            for pdf in pdfs:
                for lang, group in pdf.groupby("lang"):
                    sums[lang] += embeddings.bundle(
                        [(group.trigram.to_numpy(), group.n.to_numpy())]
                    )[0]
            for lang, vector in sums.items():
                yield pd.DataFrame(
                    {"lang": lang, "axis": range(len(vector)), "value": vector}
                )

        labelled = docs.select(sanitize_utf8("lang"), sanitize_utf8()).dropna()
        partial_counts = labelled.mapInArrow(
            count_partition_trigrams, "lang string, trigram long, n long"
        )
        totals = partial_counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
        partial_sums = totals.mapInPandas(
            sum_partition_vectors, "lang string, axis long, value double"
        )
        axis_sums = partial_sums.groupBy("lang", "axis").agg(
            F.sum("value").alias("value")
        )
        vector = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
        rows = (
            axis_sums.groupBy("lang")
            .agg(vector)
            .orderBy("lang")
            .take(max_languages + 1)
        )
        if len(rows) > max_languages:
            raise ValueError(f"The documents name more than {max_languages} languages.")
        vectors = np.array([row[1] for row in rows]).reshape(-1, embeddings.dimensions)
        return cls(
            embeddings, tuple(row.lang for row in rows), _normalize_vectors(vectors)
        )

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float, bool]]:
        """Return each text's language, cosine similarity, and whether the score is above chance."""
        vectors = self.space.bundle([self.space.count_trigrams(text) for text in texts])
        has_letters_mask = vectors.any(axis=1).tolist()
        if not self.languages:
            return [
                (UNDETERMINED, 0.0, has_letters) for has_letters in has_letters_mask
            ]
        similarities = (_normalize_vectors(vectors) @ self.prototypes.T).round(9)
        best_indices = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1).tolist()
        threshold = _NOISE_STDDEVS / sqrt(self.space.dimensions)
        return [
            (
                self.languages[index] if has_letters else UNDETERMINED,
                score,
                score > threshold,
            )
            for index, score, has_letters in zip(best_indices, scores, has_letters_mask)
        ]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _predict_language(profiles: LanguageProfiles):
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
    )

    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            predictions += profiles.predict(
                texts.slice(start, _TEXT_BATCH_SIZE).to_pylist()
            )
        return pa.array(predictions, result_type)

    schema = "lang_pred string, score double, accepted boolean"
    return F.arrow_udf(predict, schema)(sanitize_utf8())


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language from its text alone.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` per row. A text is
    accepted if it is more similar to its language than an unrelated text would be. Null texts and
    texts without letters are labelled ``und``, score 0 and are rejected. If no languages were
    learned, all texts are ``und`` and those containing a letter are accepted. Ties go to the first
    language in ascending order. Texts are never truncated, duplicate rows get the same prediction,
    extra columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _predict_language(profiles).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_unidentified(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return the rows that ``identify_language`` accepts, keeping all columns."""
    return docs.where(_predict_language(profiles)["accepted"])
