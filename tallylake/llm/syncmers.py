"""Document fingerprinting and position-based passage matching using closed syncmers.

See Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers" (2021). A
k-mer (k-byte substring) is a closed syncmer if its first or last s-mer has the minimum hash among
its s-mers. Selection depends only on the k-mer itself, so a copied passage has the same anchors
regardless of context, and any k - s consecutive k-mers include at least one anchor.

Only DataFrame functions are used. Positions are exploded into rows instead of processed as arrays,
because Spark generates code for row expressions but interprets array lambdas.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.skew import HotKeys
from tallylake.sources.scratch import materialize


@dataclass(frozen=True)
class Syncmers:
    """Extracts anchors of ``k`` UTF-8 bytes.

    Texts with a common substring of ``2k - s - 1`` bytes share at least one anchor.
    """

    k: int = 20
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(
                "The inner strings must be shorter than the anchors, and not empty."
            )

    def anchors(
        self, rows: DataFrame, text: Column, **passthrough_cols: Column
    ) -> DataFrame:
        """Return one row per anchor: passthrough columns, byte ``position`` and 64-bit ``hash``.

        A text too short to guarantee an anchor gets one at its start. Position 0 always produces a
        row, with a null hash if it is not an anchor or the text is null or empty.
        """
        stride = self.k - self.s + 1
        size = F.col("size")
        chunk_offset = F.col("base")
        data = F.coalesce(text.cast("binary"), F.lit(b""))
        aliased_cols = [column.alias(name) for name, column in passthrough_cols.items()]
        chunk_offsets = F.sequence(
            F.lit(0), F.greatest(F.length("data") - self.k, F.lit(0)), F.lit(stride)
        )
        chunks_df, closed_flags = self._closed_steps(
            rows.select(*aliased_cols, data.alias("data"))
            .withColumn("base", F.explode(chunk_offsets))
            .withColumn("size", F.length("data"))
            .withColumn(
                "stretch", F.substring("data", chunk_offset + 1, stride + self.k - 1)
            )
        )
        position = chunk_offset + F.col("step")
        is_closed = F.col("closed")
        is_anchor = is_closed & (position + self.k <= size)
        kmer_hash = F.xxhash64(F.substring("stretch", F.col("step") + 1, self.k))
        is_too_short = size.between(1, self.k + stride - 3)
        return (
            chunks_df.select("*", F.posexplode(closed_flags).alias("step", "closed"))
            .filter(is_anchor | (position == 0))
            .select(
                *passthrough_cols,
                position.alias("position"),
                F.when(is_anchor | is_too_short, kmer_hash).alias("hash"),
            )
        )

    def _closed_steps(self, chunks_df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the chunks with helper columns, and a boolean array flagging closed syncmers.

        Every k-mer in a chunk contains the chunk's middle s-mer. Running minima are computed
        outwards from it, so a k-mer's minimum is the smaller of the values at its two ends.
        """
        middle = self.k - self.s
        offsets = range(2 * (self.k - self.s) + 1)
        smer_hashes = {
            f"inner_{offset}": F.hash(F.substring("stretch", offset + 1, self.s))
            for offset in offsets
        }
        hash_cols = list(smer_hashes)
        min_cols = [
            hash_cols[offset] if offset == middle else f"low_{offset}"
            for offset in offsets
        ]
        chunks_df = chunks_df.withColumns(smer_hashes)
        for distance in range(1, middle + 1):
            inward_steps = {middle - distance: 1, middle + distance: -1}
            minima = {
                min_cols[offset]: F.least(hash_cols[offset], min_cols[offset + step])
                for offset, step in inward_steps.items()
            }
            chunks_df = chunks_df.withColumns(minima)
        kmer_bounds = ((offset, offset + middle) for offset in range(middle + 1))
        closed_flags = (
            F.least(hash_cols[first], hash_cols[last])
            == F.least(min_cols[first], min_cols[last])
            for first, last in kmer_bounds
        )
        return chunks_df, F.array(*closed_flags)


def compute_fingerprints(
    docs_df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    key_cols: Sequence[str] = ("doc_id",),
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Replace text columns with fingerprints: ascending arrays of distinct 32-bit anchor hashes.

    ``column_mapping`` maps each text column to its output column, by default ``text`` to
    ``fingerprint``. Null or empty text gets an empty fingerprint, long texts are not truncated, and
    equal texts get equal fingerprints. Rows with the same ``key_cols`` values, including nulls, are
    merged into one document with the union of their anchors. Other columns are preserved unless an
    output column overwrites them. Empty input returns no rows.
    """
    column_mapping = column_mapping or {"text": "fingerprint"}
    other_cols = [
        name
        for name in docs_df.columns
        if name not in (*key_cols, *column_mapping, *column_mapping.values())
    ]
    aliased_keys = {
        f"key_{index}": docs_df[name] for index, name in enumerate(key_cols)
    }
    unpivoted_df = docs_df.select(
        *(column.alias(name) for name, column in aliased_keys.items()),
        F.struct(*(docs_df[name] for name in other_cols)).alias("others"),
        F.posexplode(F.array(*column_mapping)).alias("version", "text"),
    )
    passthrough_cols = {
        name: F.col(name) for name in (*aliased_keys, "others", "version")
    }
    anchors_df = syncmers.anchors(
        unpivoted_df, F.col("text"), **passthrough_cols
    ).select(
        *aliased_keys,
        "version",
        F.when(F.col("position") == 0, F.col("others")).alias("others"),
        F.shiftrightunsigned("hash", 32).alias("code"),
    )

    def collect_fingerprint(text_idx: int) -> Column:
        anchor_hash = F.when(F.col("version") == text_idx, F.col("code"))
        return F.sort_array(F.array_distinct(F.collect_list(anchor_hash))).alias(
            f"print_{text_idx}"
        )

    aggregated_df = anchors_df.groupBy(*aliased_keys).agg(
        F.any_value("others", True).alias("others"),
        *map(collect_fingerprint, range(len(column_mapping))),
    )
    flattened_df = aggregated_df.select(
        *aliased_keys, "others.*", *aggregated_df.columns[-len(column_mapping) :]
    )
    return flattened_df.toDF(*key_cols, *other_cols, *column_mapping.values())


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints, or 1 if both are empty."""
    total_size = F.size(left) + F.size(right)
    return F.coalesce(
        F.try_divide(total_size, F.size(F.array_union(left, right))) - 1, F.lit(1.0)
    )


def find_shared_passages(
    docs_df: DataFrame, syncmers: Syncmers = Syncmers(), min_anchors: int = 3
) -> DataFrame:
    """Find passages shared with an earlier document by chaining anchors at the same relative offset.

    Returns ``doc_id``, ``start``, ``end``, ``source_id``, ``source_start`` (offsets in bytes) and
    ``n_anchors``. Each anchor is matched only to its first occurrence in the corpus, so the cost
    stays linear no matter how many documents share a passage. Rows with a null ID or text never
    match, and duplicate rows count once. Extra columns are ignored, and empty input returns no rows.
    """
    anchors_df = materialize(
        syncmers.anchors(docs_df, docs_df["text"], doc_id=docs_df["doc_id"]).dropna()
    )
    occurrence = F.struct(
        F.col("doc_id").alias("source_id"), F.col("position").alias("source_at")
    )
    hash_stats_df = anchors_df.groupBy("hash").agg(
        F.min(occurrence).alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("n"),
    )
    sources_df = materialize(
        hash_stats_df.filter("last > first.source_id").select("hash", "n", "first.*")
    )
    hot_hashes = HotKeys.from_sizes(sources_df, "n", "hash")
    matches_df = hot_hashes.join(anchors_df, sources_df, spread_by="doc_id").filter(
        "doc_id > source_id"
    )

    position = F.col("position")
    diagonal_keys = ["doc_id", "source_id", "shift"]
    diagonal_window = Window.partitionBy(*diagonal_keys).orderBy(position)
    is_passage_start = F.coalesce(
        position - F.lag(position).over(diagonal_window) > syncmers.k, F.lit(True)
    )
    return (
        matches_df.withColumn("shift", position - F.col("source_at"))
        .withColumn("passage", F.count_if(is_passage_start).over(diagonal_window))
        .groupBy(*diagonal_keys, "passage")
        .agg(
            F.min(position).alias("start"),
            (F.max(position) + syncmers.k).alias("end"),
            F.min("source_at").alias("source_start"),
            F.count_distinct(position).alias("n_anchors"),
        )
        .filter(F.col("n_anchors") >= min_anchors)
        .select("doc_id", "start", "end", "source_id", "source_start", "n_anchors")
    )
