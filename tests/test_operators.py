"""Tests that skew-aware operators match their standard equivalents and balance work across tasks."""

from itertools import combinations_with_replacement
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallylake.errors import DataCheckError
from tallylake.operators import running
from tallylake.operators.checks import require_unique
from tallylake.operators.components import connected_components
from tallylake.operators.joins import join_null_safe, apply_bloom_filter
from tallylake.operators.overlaps import count_overlaps, count_overlaps_by_word
from tallylake.operators.skew import HotKeys
from tallylake.session import session_settings
from tallylake.sources.scratch import materialize
from tests.support.compare import assert_tables_equal

pytestmark = pytest.mark.usefixtures("like_a_cluster")
NUM_ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: account 0 has half the rows, most with the same time value."""
    return materialize(
        spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "id",
            "if(id % 2 = 0, 0, nullif(id % 97, 5)) AS account_id",
            "if(id % 10 < 7, 500, nullif(id % 1000, 8)) AS time",
            "nullif(pmod(hash(id), 100) - 50, 7) AS amount",
        )
    )


def test_only_keys_above_per_task_threshold_are_hot(skewed):
    assert list(HotKeys.of(skewed).pieces) == [0]
    assert not HotKeys.of(skewed, "id").pieces
    assert not HotKeys.of(skewed.limit(0)).pieces


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.filter("account_id < 50").groupBy("account_id").count()
    salted_df = HotKeys.of(skewed).join(skewed, lookup_df, how=how)
    assert_tables_equal(salted_df, skewed.join(lookup_df, "account_id", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = HotKeys.of(skewed).join(
            skewed, skewed.groupBy("account_id").count()
        )
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < NUM_ROWS / 3


def test_null_safe_join_to_aggregate_supports_aqe_skew_join(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_null_safe(
            skewed, skewed.groupBy("account_id").count(), ["account_id"]
        )
        totals_df = joined_df.groupBy("account_id").agg(
            F.sum(F.col("id") * F.col("count"))
        )
        assert len(totals_df.collect()) == 97
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_match_window_functions(skewed):
    order_by = [F.col("time").asc_nulls_last(), "id"]
    account_window = Window.partitionBy("account_id")
    running_window = account_window.orderBy(*order_by)
    actual_df = running.with_running_aggregates(
        skewed,
        HotKeys.of(skewed),
        order_by,
        total=running.running_sum("amount"),
        peak_before=running.running_max("amount", running.PREVIOUS_ROW),
        place=running.row_number(),
        size=running.group_size(),
    )
    expected_columns = {
        "total": F.coalesce(F.sum("amount").over(running_window), F.lit(0)),
        "peak_before": F.max("amount").over(
            running_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "place": F.count("*").over(running_window),
        "size": F.count("*").over(account_window),
    }
    assert_tables_equal(actual_df, skewed.withColumns(expected_columns))


def test_connected_components_of_chains_stars_and_cycles(spark):
    shuffled_nodes = Random(1).sample(range(1000, 1100), 100)
    walks = [list(range(-5, 60)), shuffled_nodes, [200, 201, 202, 200, 201]]
    edges = [edge for walk in walks for edge in zip(walk, walk[1:], strict=False)]
    edges += [(599, leaf) for leaf in range(500, 599)]
    actual_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    components = [*walks, range(500, 600)]
    assert dict(actual_df.collect()) == {
        node: min(component) for component in components for node in component
    }


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_require_unique_rejects_duplicate_and_null_keys(spark, ids):
    df = spark.createDataFrame([(value,) for value in ids], "id long")
    with pytest.raises(DataCheckError, match="id does not identify the rows of trades"):
        require_unique(df, ["id"], "trades")


def test_running_aggregates_materialize_only_hot_key_rows(skewed, monkeypatch):
    materialized_counts = []
    monkeypatch.setattr(
        running, "materialize", lambda df: materialized_counts.append(df.count()) or df
    )
    running.with_running_aggregates(
        skewed, HotKeys.of(skewed), ["id"], place=running.row_number()
    )
    assert materialized_counts == [skewed.filter("account_id = 0").count()]


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    filtered_df = apply_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 10), "id"
    )
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert matches == 20_000 and false_positives < 200


def test_overlap_counts_match_set_intersections(spark):
    rng = Random(4)
    item_sets = {
        n: set(rng.sample(range(200), rng.choice([1, 3, 20, 150])))
        for n in range(-5, 40)
    }
    rows = [(set_id, item) for set_id, items in item_sets.items() for item in items]
    overlaps_df = count_overlaps(
        spark.createDataFrame(rows, "who long, what long"), "who", ["what"], 4
    )
    pairs = [
        (a, b, len(item_sets[a] & item_sets[b]))
        for a, b in combinations_with_replacement(item_sets, 2)
    ]
    assert sorted(map(tuple, overlaps_df.collect())) == [
        pair for pair in pairs if pair[2]
    ]


def test_partial_overlaps_emit_each_pair_once_across_many_partitions(spark):
    num_followers, num_signals = 500, 40
    sampled_df = spark.range(num_followers * num_signals).filter(
        "pmod(hash(id), 10) < 7"
    )
    follower_signals_df = sampled_df.selectExpr(
        f"id div {num_signals} AS who", f"id % {num_signals} AS what"
    )
    overlaps_df = count_overlaps_by_word(
        follower_signals_df, "who", ["what"], block_holders=32
    )
    partition_sizes = [
        row["count"]
        for row in overlaps_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == num_followers * (num_followers + 1) // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4
