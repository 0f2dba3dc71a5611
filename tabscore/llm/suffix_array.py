"""Non-recursive suffix array construction by Lyndon prefix grouping (based on Baier, 2016)."""

from itertools import chain

import numpy as np

from tabscore.llm.batches import run_start_indices


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order; a prefix precedes its extensions."""
    group_ids, prev_smaller = _group_by_lyndon_prefix(symbols)
    return np.array(_sort_within_groups(group_ids, prev_smaller), dtype=np.int64)


def _group_by_lyndon_prefix(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group id and a pointer to its previous smaller suffix (-1 if none).

    A group's id is its start index in the suffix array. Suffixes are initially grouped by first
    symbol, and groups are processed in descending order. When a group is processed, its common
    prefix is the longest Lyndon prefix of its members, and it extends the prefix of each suffix
    they point to. Those suffixes move to a new group directly above their old one; suffixes with
    more incoming pointers rank higher.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    group_starts = run_start_indices(symbols[order])
    counts = np.diff(group_starts, append=n)
    # The extra last entry is a sentinel for position -1, whose group sorts below all others.
    initial_groups = np.full(n + 1, -1)
    initial_sizes = np.zeros(n + 1, np.int64)
    initial_groups[order], initial_sizes[group_starts] = (
        np.repeat(group_starts, counts),
        counts,
    )
    group_ids = initial_groups.tolist()
    sizes = initial_sizes.tolist()
    order_list = order.tolist()

    # Members are listed in text order. Suffixes that move to another group leave stale entries.
    members: list[list[int] | None] = [None] * n
    for start in group_starts.tolist():
        members[start] = order_list[start : start + sizes[start]]

    prev_smaller = [-1] * n
    for current_group in range(n - 1, -1, -1):
        if (candidates := members[current_group]) is None:
            continue
        pointer_counts: dict[int, int] = {}
        for suffix in candidates:
            if group_ids[suffix] == current_group:
                prev = suffix - 1
                while group_ids[prev] >= current_group:
                    prev = prev_smaller[prev]
                prev_smaller[suffix] = prev
                if sizes[group_ids[prev]] > 1:
                    pointer_counts[prev] = pointer_counts.get(prev, 0) + 1
        if pointer_counts:
            subgroups: dict[tuple[int, int], list[int]] = {}
            for suffix, n_pointers in pointer_counts.items():
                subgroups.setdefault((-n_pointers, group_ids[suffix]), []).append(
                    suffix
                )
            for (_, old_id), suffixes in sorted(subgroups.items()):
                if n_remaining := sizes[old_id] - len(suffixes):
                    new_id = old_id + n_remaining
                    sizes[old_id], sizes[new_id], members[new_id] = (
                        n_remaining,
                        len(suffixes),
                        suffixes,
                    )
                    for suffix in suffixes:
                        group_ids[suffix] = new_id
    return group_ids, prev_smaller


def _sort_within_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Sort each group by the suffixes that follow its members' Lyndon prefixes.

    Those successor suffixes are smaller, so a left-to-right scan of the array reaches them first.
    The prefixes that end just before a suffix are found by following the ``prev_smaller`` chain
    from the preceding position.
    """
    n = len(prev_smaller)
    result, next_slot = [0] * n, list(range(n))
    for successor in chain([n], result):
        suffix = successor - 1
        while (group_id := group_ids[suffix]) >= 0:
            result[next_slot[group_id]] = suffix
            next_slot[group_id] += 1
            group_ids[suffix] = -1
            suffix = prev_smaller[suffix]
    return result
