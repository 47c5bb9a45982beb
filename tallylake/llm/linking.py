"""Link similar members within groups without materializing all pairs.

Each unit of work (a tile) compares one block of members with itself or another block as a matrix,
and emits at most one link per member. A group larger than one block is first compared, block by
block, with a high-degree member, its hub. Members connected to the hub (``settled``) need no further
comparison with each other, so a large group of duplicates takes linear work. Unmatched members
(``strays``) are compared with every block, which keeps the result exact. If they fill more than a
few blocks, the grouping is not selective enough and the group's members are regrouped.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm.batches import Batches, rows_to_batch, batches_to_rows, split_batches
from tallylake.llm.frames import broadcast_if_small
from tallylake.operators.skew import HotKeys
from tallylake.sources.scratch import materialize

# Takes two lists of payloads and returns a boolean matrix of the (left, right) pairs that match.
CompareFn = Callable[[Sequence[bytes], Sequence[bytes]], np.ndarray]
# Maps a ``node`` column to ``group`` and ``node``. Matching nodes must still share a group.
RegroupFn = Callable[[DataFrame], DataFrame]

_BLOCK_BYTES = 1 << 21
_SMALL_GROUP_BLOCK_LIMIT = 8
_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_MEMBER_SCHEMA = pa.schema(
    {"group": pa.int64(), "node": pa.int64(), "payload": pa.binary(), "hub": pa.int64()}
)


def spanning_links(
    members: DataFrame,
    compare: CompareFn,
    block_rows: int,
    regroup: RegroupFn | None = None,
) -> DataFrame:
    """Return links (``a``, ``b``) with the same connected components as all within-group matches.

    ``members`` has a long ``group``, a long ``node`` and a binary ``payload``. A block holds about
    ``block_rows`` members, or fewer if their payloads are large.
    """
    members = materialize(members)
    block_fraction = F.least(F.length("payload") / _BLOCK_BYTES, F.lit(0.5))
    weight = F.greatest(F.ceil(block_fraction * block_rows), F.lit(1))

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_rows)

    group_sizes = members.groupBy("group").agg(
        count_blocks(F.lit(True)).alias("blocks"), F.count("*").alias("size")
    )
    large_groups = broadcast_if_small(
        materialize(group_sizes.where("blocks > 1").hint("rebalance"))
    )
    if large_groups.isEmpty():
        return _apply_per_tile(
            _assign_tiles(members, F.lit(0), F.lit(False)),
            partial(_find_tile_links, compare),
            _LINK_SCHEMA,
        )

    skew_join = partial(
        HotKeys.from_sizes(large_groups, "size", "group").join, spread_by="node"
    )
    tiles = _assign_tiles(
        skew_join(members, large_groups, how="left_anti"), F.lit(0), F.lit(False)
    )
    large_group_members = materialize(
        _assign_hubs(skew_join(members, large_groups), large_groups, compare)
    )
    is_unmatched = F.col("hub").isNull()
    block_counts = large_group_members.groupBy("group").agg(
        count_blocks(is_unmatched).alias("strays"),
        count_blocks(~is_unmatched).alias("settled"),
    )
    block_counts = broadcast_if_small(
        materialize(block_counts.where("strays > 0").hint("rebalance"))
    )
    links = large_group_members.where(~is_unmatched).select(
        F.col("node").alias("a"), F.col("hub").alias("b")
    )
    needs_regroup = F.col("strays") > _SMALL_GROUP_BLOCK_LIMIT
    if regroup and not block_counts.where(needs_regroup).isEmpty():
        members_to_regroup = skew_join(
            large_group_members, block_counts.where(needs_regroup), how="left_semi"
        )
        members_to_regroup = materialize(
            members_to_regroup.select("node", "payload").distinct()
        )
        regrouped = regroup(members_to_regroup.select("node")).join(
            members_to_regroup, "node"
        )
        links = links.union(spanning_links(regrouped, compare, block_rows))
        block_counts = block_counts.where(~needs_regroup)
    tiles = tiles.union(
        _stray_tiles(skew_join(large_group_members, block_counts), is_unmatched)
    )
    return links.union(
        _apply_per_tile(tiles, partial(_find_tile_links, compare), _LINK_SCHEMA)
    )


def _stray_tiles(crowd: DataFrame, stray: Column) -> DataFrame:
    """Build tiles pairing each unmatched block with itself and every other block in its group."""
    unmatched_blocks = F.col("strays")
    total_blocks = F.col("strays") + F.col("settled")
    block_id = F.when(stray, _block_id(unmatched_blocks)).otherwise(
        unmatched_blocks + _block_id(F.col("settled"))
    )
    other_block_ids = F.sequence(
        F.lit(0), F.when(stray, total_blocks).otherwise(unmatched_blocks) - 1
    )
    exploded_members = crowd.withColumns(
        {"own": block_id, "other": F.explode(other_block_ids)}
    )
    tile_id = F.least("own", "other") * total_blocks + F.greatest("own", "other")
    return _assign_tiles(exploded_members, tile_id, F.col("own") > F.col("other"))


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _assign_tiles(members: DataFrame, tile_id: Column, is_guest: Column) -> DataFrame:
    """Assign members to tiles. ``guest`` flags members from outside the tile's primary block."""
    return members.select(
        "group", tile_id.alias("tile"), is_guest.alias("guest"), "node", "payload"
    )


def _assign_hubs(
    crowd: DataFrame, large_groups: DataFrame, compare: CompareFn
) -> DataFrame:
    """Return large-group members, with ``hub`` set for those connected to it within their block."""
    blocks = _assign_tiles(crowd, _block_id(F.col("blocks")), F.lit(False))
    hubs = _apply_per_tile(
        blocks.where("tile = 0"), partial(_select_hub, compare), _MEMBER_SCHEMA
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated_hubs = _assign_tiles(
        hubs.join(large_groups, "group"), block_ids, F.lit(True)
    )
    return _apply_per_tile(
        blocks.union(replicated_hubs), partial(_link_to_hub, compare), _MEMBER_SCHEMA
    )


def _apply_per_tile(
    tiles: DataFrame, tile_fn: Callable[..., Iterator], schema: pa.Schema
) -> DataFrame:
    """Call ``tile_fn`` with each tile's group, nodes, payloads and count of non-``guest`` rows."""
    batch_size = 16 if "payload" in schema.names else 10_000

    def process_tiles(batches: Batches) -> Iterator[tuple]:
        rows = batches_to_rows(split_batches(batches, _BLOCK_BYTES, "payload"))
        for (group, _), tile_rows in groupby(rows, itemgetter(0, 1)):
            _, _, guest_flags, nodes, payloads = zip(*tile_rows)
            yield from tile_fn(group, nodes, payloads, guest_flags.count(False))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        results = process_tiles(batches)
        while rows := list(islice(results, batch_size)):
            yield rows_to_batch(rows, schema)

    partitioned_tiles = tiles.repartition("group", "tile")
    sorted_tiles = partitioned_tiles.sortWithinPartitions(
        "group", "tile", "guest", "node"
    )
    return sorted_tiles.mapInArrow(process_partition, from_arrow_schema(schema))


def _select_hub(
    compare: CompareFn, group: int, nodes, payloads, _: int
) -> Iterator[tuple]:
    hub_index = compare(payloads, payloads).sum(axis=1).argmax()
    yield group, nodes[hub_index], payloads[hub_index], nodes[hub_index]


def _link_to_hub(
    compare: CompareFn, group: int, nodes, payloads, own: int
) -> Iterator[tuple]:
    roots = _find_component_roots(len(nodes), *compare(payloads, payloads).nonzero())
    for node, payload, root in zip(nodes[:own], payloads, roots):
        yield group, node, payload, nodes[own] if root in roots[own:] else None


def _find_tile_links(
    compare: CompareFn, _: int, nodes, payloads, own: int
) -> Iterator[tuple]:
    """Link each member to the smallest node in its connected component within the tile."""
    if 0 < own < len(nodes):
        left, right = compare(payloads[:own], payloads[own:]).nonzero()
        right = right + own
    else:
        left, right = compare(payloads, payloads).nonzero()
    min_node_by_root = {}
    for node, root in sorted(
        zip(nodes, _find_component_roots(len(nodes), left, right))
    ):
        if min_node_by_root.setdefault(root, node) != node:
            yield node, min_node_by_root[root]


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> list[int]:
    """For each index below ``size``, return the smallest index in its connected component."""
    roots = np.arange(size)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots.tolist()
