"""A hierarchical index of 64-bit codes in Gray order, for finding those a few bits apart. Runs inside tasks.

After Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce"
(EDBT 2015). Neighbours in Gray order share many bits. Each node of the index keeps, as a mask and a pattern,
the bits on which all codes below it agree. Going down, masks only gain bits, so the differences between two
nodes accumulate, and once they pass the limit nothing below those nodes needs to be compared.
"""

from typing import NamedTuple

import numpy as np

FAN_OUT = 2
PAIRS_PER_STEP = 2**15


class IndexLevel(NamedTuple):
    masks: np.ndarray
    patterns: np.ndarray


def build_index(codes: np.ndarray, height: int) -> list[IndexLevel]:
    """The levels over codes in Gray order, from the codes themselves up."""
    levels = [IndexLevel(np.full(len(codes), ~np.uint64(0)), codes)]
    always, ever = codes, codes
    for _ in range(height):
        firsts = np.arange(0, len(always), FAN_OUT)
        always = np.bitwise_and.reduceat(always, firsts)
        ever = np.bitwise_or.reduceat(ever, firsts)
        levels.append(IndexLevel(~(always ^ ever), always))
    return levels


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of the given pairs. Every entry of ``roots`` stays the lowest member of its group."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots[:] = higher


def _compute_node_groups(
    roots: np.ndarray, height: int, mixed: int
) -> list[np.ndarray]:
    """For each node of each level, the group that all its codes are in, or else ``mixed``."""
    levels = [roots.copy()]
    for _ in range(height):
        firsts = np.arange(0, len(levels[-1]), FAN_OUT)
        lowest = np.minimum.reduceat(levels[-1], firsts)
        highest = np.maximum.reduceat(levels[-1], firsts)
        levels.append(np.where(lowest == highest, lowest, mixed))
    return levels


def group_near_codes(
    codes: np.ndarray, others: np.ndarray | None, max_distance: int, key_mask: int = 0
) -> np.ndarray:
    """Link codes with ``others``, or else with each other, that differ in few bits and in none of ``key_mask``.

    Both must be in Gray order. Gives for each position in the codes, followed by the others, the lowest position
    that links lead to. Nodes that are already known to be in one group are passed over, so that a crowd of near
    codes does not cost the square of its size.
    """
    alone = others is None
    others, shift = (codes, 0) if alone else (others, len(codes))
    height = (max(len(codes), len(others)) - 1).bit_length()
    ours = build_index(codes, height)
    theirs = build_index(others, height)
    roots = np.arange(shift + len(others))
    groups = None
    our_child, their_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    pending = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while pending:
        level, left, right = pending.pop()
        groups = groups or (
            _compute_node_groups(roots[: len(codes)], height, -1),
            _compute_node_groups(roots[shift:], height, -2),
        )
        a, b = ours[level], theirs[level]
        differences = (
            (a.patterns[left] ^ b.patterns[right]) & a.masks[left] & b.masks[right]
        )
        near = (np.bitwise_count(differences) <= max_distance) & (
            differences & np.uint64(key_mask) == 0
        )
        near &= groups[0][level][left] != groups[1][level][right]
        left, right = left[near], right[near]
        if level == 0:
            if len(left):
                _union_groups(roots, left, right + shift)
                groups = None
            continue
        left = (left[:, None] * FAN_OUT + our_child).ravel()
        right = (right[:, None] * FAN_OUT + their_child).ravel()
        exists = (left < len(ours[level - 1].masks)) & (
            right < len(theirs[level - 1].masks)
        )
        if alone:
            exists &= left <= right
        left, right = left[exists], right[exists]
        for start in range(0, len(left), PAIRS_PER_STEP):
            pending.append(
                (
                    level - 1,
                    left[start : start + PAIRS_PER_STEP],
                    right[start : start + PAIRS_PER_STEP],
                )
            )
    return roots
