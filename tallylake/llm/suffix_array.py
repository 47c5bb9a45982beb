"""Linear-time, non-recursive suffix array construction by grouping.

See Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).
A group is a contiguous range of the suffix array. Its ID is its start index, so groups can be
ordered by comparing their IDs.
"""

import numpy as np

from tallylake.llm.batches import lengths_to_offsets


def build_suffix_array(text: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order."""
    return np.array(_emit_groups(*compute_lyndon_groups(text)), np.int64)


def compute_lyndon_groups(text: bytes) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID by longest Lyndon prefix, and its previous smaller suffix.

    Suffixes are initially grouped by first byte, and groups are processed in descending order. A
    member's previous smaller suffix (its parent) continues with that member's prefix, so the parent
    ranks above the rest of its own group. Parents with more children in the current group rank
    higher.
    """
    data = np.frombuffer(text, np.uint8)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    initial_order = np.argsort(data, kind="stable").tolist()
    # The sentinel at index -1 terminates every leftward traversal.
    group_ids = [*bucket_offsets[data].tolist(), -1]
    prev_smaller = [-1] * len(text)
    sizes = [0] * len(text)
    members = [None] * len(text)
    for start, end in zip(bucket_offsets.tolist(), bucket_offsets[1:].tolist()):
        if end > start:
            members[start], sizes[start] = initial_order[start:end], end - start

    for current_group in range(len(text) - 1, -1, -1):
        if not sizes[current_group]:
            continue
        child_counts = {}
        for suffix in members[current_group]:
            if group_ids[suffix] == current_group:
                parent = suffix - 1
                while group_ids[parent] >= current_group:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                child_counts[parent] = child_counts.get(parent, 0) + 1
        child_counts.pop(-1, None)

        # Each pass promotes the parents that have at least one more child to account for.
        while child_counts:
            promoted_by_group, remaining_counts = {}, {}
            for suffix, count in child_counts.items():
                promoted_by_group.setdefault(group_ids[suffix], []).append(suffix)
                if count > 1:
                    remaining_counts[suffix] = count - 1
            for old_group, promoted in promoted_by_group.items():
                if remaining_size := sizes[old_group] - len(promoted):
                    new_group = old_group + remaining_size
                    sizes[old_group], sizes[new_group], members[new_group] = (
                        remaining_size,
                        len(promoted),
                        promoted,
                    )
                    for suffix in promoted:
                        group_ids[suffix] = new_group
            child_counts = remaining_counts
    return group_ids[:-1], prev_smaller


def _emit_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Build the suffix array by filling each group from left to right.

    A suffix is inserted when the scan reaches the suffix that starts where its Lyndon prefix ends.
    """
    size = len(group_ids)
    order = [size] * (size + 1)
    next_slot = list(range(1, size + 1))
    is_pending = [True] * size + [False]
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while is_pending[suffix]:
            group_id = group_ids[suffix]
            order[next_slot[group_id]], is_pending[suffix] = suffix, False
            next_slot[group_id] += 1
            suffix = prev_smaller[suffix]
    return order[1:]
