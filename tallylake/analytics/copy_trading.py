"""Detect groups of copy-trading accounts, so that a track record is not counted multiple times.

An entry is a (symbol, direction, opening second) key. Two accounts are linked if they share at
least five entries and at least a fifth of the smaller account's entries.

A self-join on the entry key would explode on a news release or a popular signal, so entries are
split by account count. Combining the two paths gives the exact result:

- A *regular* key has few accounts. These are self-joined, at a bounded cost per key.
- Accounts with the same set of *hot* keys share a fingerprint (the ``crowd`` column), and their
  link counts are derived from group sizes. Overlapping sets are compared once per pair, in blocks;
  see ``count_overlaps``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.times import milliseconds_since_min_date
from tallylake.operators.components import symmetrize_edges, connected_components
from tallylake.operators.joins import join_null_safe
from tallylake.operators.overlaps import HOLDERS_PER_BLOCK, count_overlaps
from tallylake.operators.skew import HotKeys
from tallylake.plans.silver import filter_has_trade_date
from tallylake.sources.scratch import materialize

MIN_SHARED_ENTRIES = 5
SHARED_ENTRY_DIVISOR = 5
HOT_KEY_THRESHOLD = 64
_ENTRY_KEY_COLUMNS = ["second", "symbol", "direction"]


def copy_trade_groups(
    silver: DataFrame,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
    block_size: int = HOLDERS_PER_BLOCK,
) -> DataFrame:
    """Return one row per linked account, with its group and its number of direct links.

    ``hot_key_threshold`` and ``block_size`` only tune how work is distributed, never the result.
    """
    entries = materialize(_entries(silver))
    shared_entries = materialize(_find_shared_entries(entries, hot_key_threshold))
    profiles = materialize(_build_account_profiles(entries, shared_entries))
    regular_entries = shared_entries.filter(~F.col("is_crowded")).drop("is_crowded")
    hot_entries = shared_entries.filter("is_crowded").drop("is_crowded")

    edges = materialize(_find_regular_key_links(regular_entries, hot_entries, profiles))
    link_counts = symmetrize_edges(edges).select(
        F.col("a").alias("account_id"), F.lit(1).alias("links")
    )
    hot_profiles = profiles.filter(F.col("crowded_count") >= MIN_SHARED_ENTRIES)
    if not hot_profiles.isEmpty():
        hot_edges, hot_link_counts = _find_hot_key_links(
            hot_entries, hot_profiles, block_size
        )
        edges = edges.unionByName(hot_edges)
        link_counts = link_counts.unionByName(hot_link_counts)

    groups = materialize(connected_components(edges).toDF("account_id", "group_id"))
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    degrees = link_counts.groupBy("account_id").agg(F.sum("links").alias("link_count"))
    return (
        join_null_safe(groups, group_sizes, ["group_id"])
        .join(degrees, "account_id")
        .join(profiles, "account_id")
        .select("account_id", "group_id", "group_size", "entry_count", "link_count")
    )


def _entries(silver: DataFrame) -> DataFrame:
    second = F.floor(milliseconds_since_min_date(F.col("opening_time")) / 1000).alias(
        "second"
    )
    valid_trades = filter_has_trade_date(silver).dropna(subset=["symbol", "direction"])
    return valid_trades.select("account_id", second, "symbol", "direction").distinct()


def _find_shared_entries(entries: DataFrame, hot_key_threshold: int) -> DataFrame:
    """Return entries shared by multiple accounts, flagging hot keys as ``is_crowded``."""
    key_counts = entries.groupBy(_ENTRY_KEY_COLUMNS).count().filter(F.col("count") > 1)
    is_hot = (F.col("count") > hot_key_threshold).alias("is_crowded")
    with_counts = HotKeys.of(entries, "second").join(
        entries, key_counts, _ENTRY_KEY_COLUMNS[1:], spread_by="account_id"
    )
    return with_counts.select(*entries.columns, is_hot)


def _build_account_profiles(entries: DataFrame, shared_entries: DataFrame) -> DataFrame:
    """Compute entry counts, overlap threshold and hot-key fingerprint per candidate account."""
    is_hot = F.col("is_crowded")
    # Two independent hashes make a 128-bit fingerprint of the set, without collecting it.
    hashes = (
        F.bit_xor(F.when(is_hot, F.xxhash64(F.lit(salt), *_ENTRY_KEY_COLUMNS)))
        for salt in (1, 2)
    )
    min_overlap = F.greatest(
        F.ceil(F.count("*") / SHARED_ENTRY_DIVISOR), F.lit(MIN_SHARED_ENTRIES)
    )
    entry_counts = entries.groupBy("account_id").agg(
        F.count("*").alias("entry_count"), min_overlap.alias("needed")
    )
    fingerprints = shared_entries.groupBy("account_id").agg(
        F.count("*").alias("shared_count"),
        F.count_if(is_hot).alias("crowded_count"),
        F.concat_ws(":", *hashes).alias("crowd"),
    )
    return entry_counts.join(
        fingerprints.filter(F.col("shared_count") >= MIN_SHARED_ENTRIES), "account_id"
    )


def _alias_join_side(df: DataFrame, side: str, key: str, *columns: str) -> DataFrame:
    """Alias the join key as ``side`` (``a`` or ``b``) and suffix the given columns with it."""
    suffixed = (F.col(name).alias(f"{name}_{side}") for name in columns)
    return df.select(F.col(key).alias(side), *suffixed)


def _find_regular_key_links(
    regular_entries: DataFrame, hot_entries: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return linked account pairs that do not reach the overlap threshold on hot keys alone."""
    left, right = (
        regular_entries.withColumnRenamed("account_id", side) for side in "ab"
    )
    pairs = left.join(right, _ENTRY_KEY_COLUMNS).filter(F.col("a") < F.col("b"))
    pairs = pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
    for side in "ab":
        pairs = pairs.join(
            _alias_join_side(profiles, side, "account_id", "needed", "crowded_count"),
            side,
        )
    regular_overlap = F.col("shared")
    min_overlap = F.least("needed_a", "needed_b")
    candidates = materialize(
        pairs.filter(
            regular_overlap + F.least("crowded_count_a", "crowded_count_b")
            >= min_overlap
        )
    )

    # Expand the account with fewer hot keys, then semi-join against the other account's entries.
    a_has_fewer = F.col("crowded_count_a") <= F.col("crowded_count_b")
    smaller_account = F.when(a_has_fewer, F.col("a")).otherwise(F.col("b"))
    larger_account = F.when(a_has_fewer, F.col("b")).otherwise(F.col("a"))
    hot_overlap_counts = (
        candidates.select(
            "a", "b", smaller_account.alias("account_id"), larger_account.alias("other")
        )
        .join(hot_entries, "account_id")
        .join(
            hot_entries.withColumnRenamed("account_id", "other"),
            ["other", *_ENTRY_KEY_COLUMNS],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("in_crowds"))
    )
    hot_overlap = F.coalesce("in_crowds", F.lit(0))
    return (
        candidates.join(hot_overlap_counts, ["a", "b"], "left")
        .filter(
            (regular_overlap + hot_overlap >= min_overlap) & (hot_overlap < min_overlap)
        )
        .select("a", "b")
    )


def _find_hot_key_links(
    hot_entries: DataFrame, hot_profiles: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return connectivity-preserving edges and link counts for accounts linked by hot keys alone.

    Accounts with the same fingerprint and overlap threshold form a cohort. They all have the same
    links, so the lowest account id (the ``leader`` column) represents the cohort.
    """
    # Overlap cannot exceed the account's hot-key count, so all higher thresholds are equivalent.
    hot_profiles = hot_profiles.withColumn(
        "needed", F.least("needed", F.col("crowded_count") + 1)
    )
    cohorts = materialize(
        hot_profiles.groupBy("crowd", "needed").agg(
            F.min("account_id").alias("leader"), F.count("*").alias("size")
        )
    )
    representatives = materialize(
        cohorts.groupBy("crowd").agg(F.min("leader").alias("account_id"))
    )
    representative_entries = materialize(
        hot_entries.join(representatives, "account_id", "left_semi")
    )
    pairs = count_overlaps(
        representative_entries, "account_id", _ENTRY_KEY_COLUMNS, block_size
    )
    cohort_lookup = materialize(cohorts.join(representatives, "crowd"))
    for side in "ab":
        pairs = pairs.join(
            _alias_join_side(
                cohort_lookup, side, "account_id", "needed", "leader", "size"
            ),
            side,
        )
    is_canonical_pair = (F.col("a") < F.col("b")) | (
        F.col("leader_a") <= F.col("leader_b")
    )
    cohort_edges = materialize(
        pairs.filter(
            is_canonical_pair & (F.col("shared") >= F.least("needed_a", "needed_b"))
        ).select(
            F.col("leader_a").alias("a"),
            F.col("leader_b").alias("b"),
            "size_a",
            "size_b",
        )
    )

    # In a self-linked cohort, each member links to the other size - 1 members.
    links_for_b = F.when(F.col("a") == F.col("b"), -1).otherwise(F.col("size_a"))
    link_counts = (
        cohort_edges.select("a", "size_b")
        .union(cohort_edges.select("b", links_for_b))
        .toDF("leader", "links")
    )
    degrees = link_counts.groupBy("leader").agg(F.sum("links").alias("links"))
    degrees = cohorts.join(degrees.filter(F.col("links") > 0), "leader")
    linked_members = join_null_safe(hot_profiles, degrees, ["crowd", "needed"])
    member_edges = linked_members.select(
        F.col("account_id").alias("a"), F.col("leader").alias("b")
    )
    return cohort_edges.select("a", "b").unionByName(
        member_edges
    ), linked_members.select("account_id", "links")
