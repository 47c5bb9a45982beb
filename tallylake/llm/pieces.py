"""SentencePiece encoding and decoding with deterministic BPE dropout.

A BPE model starts from characters and keeps a priority queue of adjacent pairs that can merge,
ordered by highest score, then leftmost position. Dropout (Provilkov et al., "BPE-Dropout", 2020)
skips a candidate when it is popped from the queue. Here the decision is a hash of the seed,
document, position and piece, so a word's segmentation varies but task retries produce the same ids.

No merge can span two characters that are never adjacent in a piece, so a text splits into short
segments with independent queues. All segments in a batch are processed together, one candidate
each per vectorized step. No shuffle is required.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallylake.llm.batches import (
    Batches,
    lengths_to_offsets,
    code_points,
    concat_ranges,
    mix64,
    split_batches,
)
from tallylake.llm.frames import select_id_and_text

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
_SLICE_BYTES = 1 << 18
# Each vectorized step scans the whole segment, so longer segments use a heap instead.
_LONG_RUN_THRESHOLD = 64
# A queue entry packs the merge rank (high bits) and the left symbol's position (low bits).
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_NO_MERGE = 1 << 62


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE vocabulary stored as lookup tables.

    ``pairs`` holds ``left * size + right`` for mergeable pieces and for characters that are
    adjacent within a piece. ``merged`` and ``ranks`` are aligned with it and end with a sentinel
    entry for all other pairs.
    """

    surfaces: pa.Array
    unknown: int
    byte_ids: np.ndarray
    char_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    ranks: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        Lossy models, which normalize text or lack byte fallback, are rejected.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        unk_id = model.unk_id()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = "Ａ  a"
        if unk_id in byte_ids or model.normalize(probe) != f" {probe}".replace(
            " ", _SPACE_MARKER
        ):
            raise ValueError(
                f"{path} needs byte fallback, a leading space and no normalization."
            )

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = (
            piece
            for piece in range(size)
            if not any(check(piece) for check in special_checks)
        )
        vocab = {
            model.id_to_piece(piece).replace(_SPACE_MARKER, " "): piece
            for piece in regular_ids
        }
        surfaces = {piece: text.encode() for text, piece in vocab.items()}
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        chars = {ord(text): piece for text, piece in vocab.items() if len(text) == 1}
        char_ids = np.full(max(chars) + 2, unk_id, np.int64)
        char_ids[list(chars)] = list(chars.values())

        merges = {}
        for text, piece in vocab.items():
            for split in range(1, len(text)):
                if text[split - 1] in vocab and text[split] in vocab:
                    merges.setdefault(
                        vocab[text[split - 1]] * size + vocab[text[split]], unk_id
                    )
                if text[:split] in vocab and text[split:] in vocab:
                    merges[vocab[text[:split]] * size + vocab[text[split:]]] = piece
        merged = np.array([*merges.values(), unk_id])
        _, rank = np.unique(
            [-model.get_score(piece) for piece in range(size)], return_inverse=True
        )
        return cls(
            surfaces=pa.array([surfaces.get(piece, b"") for piece in range(size)]),
            unknown=unk_id,
            byte_ids=np.array(byte_ids),
            char_ids=char_ids,
            pairs=pd.Index(list(merges)),
            merged=merged,
            ranks=np.where(merged == unk_id, _NO_MERGE, rank[merged] << _POSITION_BITS),
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as token ids. ``keys`` holds one 64-bit dropout key per text."""
        # Pad each text with a separator position to prevent merges across texts.
        padded = [f" {text} " if text else " " for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in padded])
        chars = code_points("".join(padded))
        separators = np.cumsum(lengths) - 1
        dropout_keys = (
            np.repeat(keys, lengths) ^ concat_ranges(lengths) << _POSITION_BITS
        )
        symbols = self.char_ids.take(chars, mode="clip")
        symbols[separators] = self.unknown
        symbols = _MergeCandidates(self, symbols, dropout_keys, dropout).drain()
        symbols[separators] = -1

        token_counts = (symbols >= 0).astype(np.int64)
        is_oov = symbols == self.unknown
        token_counts[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], chars[is_oov], "right"
        )
        ids = np.repeat(symbols, token_counts)
        fallback_bytes = chars[is_oov].tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        offsets = lengths_to_offsets(token_counts)[lengths_to_offsets(lengths)].astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, ids.astype(np.int32), mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, skipping control, null and out-of-range ids."""
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)), flat_ids, self.unknown
        )
        offsets = lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        parts = pa.ListArray.from_arrays(
            offsets, self.surfaces.take(valid_ids), mask=ids.is_null()
        )
        texts = [
            None if raw is None else raw.removeprefix(b" ").decode(errors="replace")
            for raw in pc.binary_join(parts, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())


class _MergeCandidates:
    """A linked list of a batch's symbols, tracking the merge candidate at each position."""

    def __init__(
        self,
        model: PieceModel,
        chars: np.ndarray,
        dropout_keys: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.draws = dropout_keys
        self.skip_below = int(dropout * 2**53)
        # Append a sentinel that never merges and makes the list circular.
        self.symbols = np.append(chars, model.unknown)
        positions = np.arange(len(self.symbols))
        self.before = np.roll(positions, 1)
        self.after = np.roll(positions, -1)
        self.pairs = self._look_up(self.symbols, np.roll(self.symbols, -1))
        self.entries = model.ranks[self.pairs] | positions

    def drain(self) -> np.ndarray:
        """Process all candidates and return the token id starting at each character, or -1."""
        segment_ends = np.flatnonzero(self.pairs < 0)
        segments = np.column_stack([np.append(0, segment_ends[:-1] + 1), segment_ends])
        pair_counts = segments[:, 1] - segments[:, 0]
        self._drain_together(
            segments[(pair_counts > 0) & (pair_counts < _LONG_RUN_THRESHOLD)]
        )
        for first, last in segments[pair_counts >= _LONG_RUN_THRESHOLD].tolist():
            self._drain_heap(first, last)
        return self.symbols[:-1]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.model.pairs.get_indexer(left * len(self.model.surfaces) + right)

    def _skips(self, dropout_key):
        return mix64(dropout_key) >> 11 < self.skip_below

    def _merge(self, left, piece) -> None:
        right = self.after[left]
        self.symbols[left], self.symbols[right], self.entries[right] = (
            piece,
            -1,
            _NO_MERGE,
        )
        self.after[left] = successor = self.after[right]
        self.before[successor] = left

    def _drain_together(self, segments: np.ndarray) -> None:
        while len(segments):
            best = np.minimum.reduceat(self.entries, segments.ravel())[::2]
            active = np.flatnonzero(best < _NO_MERGE)
            segments = segments.take(active, axis=0)
            left = best[active] & _POSITION_MASK
            self.entries[left] = _NO_MERGE
            piece = self.model.merged[self.pairs[left]]
            should_merge = ~self._skips((self.draws[left] ^ piece).view(np.uint64))
            left = left[should_merge]
            self._merge(left, piece[should_merge])
            for start in (self.before[left], left):
                pairs = self._look_up(
                    self.symbols[start], self.symbols[self.after[start]]
                )
                self.pairs[start] = pairs
                self.entries[start] = self.model.ranks[pairs] | start

    def _drain_heap(self, first: int, last: int) -> None:
        model, size = self.model, len(self.model.surfaces)
        heap = sorted(self.entries[first:last].tolist())
        while heap and (entry := heapq.heappop(heap)) < _NO_MERGE:
            left = entry & _POSITION_MASK
            if entry != self.entries[left]:
                continue
            piece = int(model.merged[self.pairs[left]])
            if self._skips(int(self.draws[left] ^ piece) % 2**64):
                continue
            self._merge(left, piece)
            for start in (int(self.before[left]), left) if left > first else (left,):
                key = self.symbols[start] * size + self.symbols[self.after[start]]
                self.pairs[start] = pair = (
                    model.pairs.get_loc(key) if key in model.pairs else -1
                )
                self.entries[start] = entry = int(model.ranks[pair]) | start
                heapq.heappush(heap, entry)


def encode(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    ``lossless`` is true if the ids decode to the original text. With dropout 0, the ids match
    SentencePiece's, except that a literal U+2581 uses byte fallback because it would otherwise
    decode to a space. Use a different seed for each epoch.

    Null text yields null ids and empty text yields an empty array; both count as 0 tokens. Texts
    are not truncated. Duplicate rows get the same ids, and a null ``doc_id`` is a valid key. Extra
    columns are ignored, and empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a probability between 0 and 1.")

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _SLICE_BYTES):
            ids = model.encode(batch["text"], batch["key"].to_numpy(), dropout)
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": ids,
                "n_tokens": ids.value_lengths().fill_null(0).cast(pa.int64()),
                "lossless": pc.equal(model.decode(ids), batch["text"]).fill_null(True),
            }
            yield pa.record_batch(columns)

    keyed_docs = select_id_and_text(docs).withColumn(
        "key", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    schema = "doc_id long, token_ids array<int>, n_tokens long, lossless boolean"
    return keyed_docs.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``, preserving nulls."""

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = model.decode(batch["token_ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    tokens = encoded.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return tokens.mapInArrow(decode_batches, "doc_id long, text string")
