"""Looking up the longest known prefix of a text.

The prefixes form a tree: the parent of a prefix is the longest other prefix
that it starts with.  Kept as two sorted lists, the tree is small enough to be
sent to every executor, and a lookup is a binary search and a few steps up.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyho.functions.udfs import MAX_SHARED_BYTES, with_side_data


def prefix_tree(names: Mapping[str, str]) -> tuple[list[str], list[int], list[str]]:
    """The prefixes in order, the place of each one's parent (-1: none), and their names."""
    ordered, parents, path = sorted(names), [], []
    for at, prefix in enumerate(ordered):
        while path and not prefix.startswith(ordered[path[-1]]):
            path.pop()
        parents.append(path[-1] if path else -1)
        path.append(at)
    return ordered, parents, [names[prefix] for prefix in ordered]


def with_longest_prefix(
    df: DataFrame, col: str, names: Mapping[str, str], out_col: str, max_bytes: int = MAX_SHARED_BYTES
) -> DataFrame:
    """Add ``out_col``: the name of the longest prefix in ``names`` that ``col`` starts with, else null.

    Texts are compared exactly.  A tree over ``max_bytes`` is refused.
    """

    def name_of(text, tree):
        ordered, parents, found = tree
        # Whatever sorts between a text and one of its prefixes starts with that prefix too.
        at = -1 if text is None else bisect_right(ordered, text) - 1
        while at >= 0 and not text.startswith(ordered[at]):
            at = parents[at]
        return found[at] if at >= 0 else None

    return with_side_data(df, col, name_of, prefix_tree(names), out_col, max_bytes=max_bytes)
