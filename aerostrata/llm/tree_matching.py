"""Simple tree matching (Yang, 1991): the maximum mapping preserving labels, parents and order."""

from collections.abc import Callable, Iterator, Sequence
from operator import attrgetter

import numpy as np

from aerostrata.llm.dom import Node

# These limits affect only speed and memory, not the result: the dynamic programming (DP) rows held
# in memory, the column count above which rows are computed with NumPy, and the score cache size.
_MAX_BUFFERED_ROWS = 64
_NARROW_COLUMNS = 32
_MAX_CACHED_SCORES = 500_000

IndexPairs = list[tuple[int, int]]


class TreeMatcher:
    """Matches a page against its sample, caching the score for each pair of subtree shapes."""

    def __init__(self) -> None:
        self._scores: dict[tuple[int, int], int] = {}

    def score(self, left_node: Node, right_node: Node) -> int:
        """Return the number of nodes in the maximum mapping between two trees."""
        if left_node.label != right_node.label:
            return 0
        if left_node.shape == right_node.shape:
            return left_node.size
        if (left_node.shape, right_node.shape) not in self._scores:
            pairs = self.matched_children(left_node, right_node)
            child_score = sum(
                self.score(left_node.children[i], right_node.children[j])
                for i, j in pairs
            )
            if len(self._scores) >= _MAX_CACHED_SCORES:
                self._scores.clear()
            self._scores[left_node.shape, right_node.shape] = 1 + child_score
        return self._scores[left_node.shape, right_node.shape]

    def matched_children(self, left_node: Node, right_node: Node) -> IndexPairs:
        """Return the index pairs of the children matched by the maximum mapping.

        The common prefix and suffix of the child lists belong to a maximum mapping, so they are
        matched first: by content, which breaks ties, and then by shape.
        """
        left = left_node.children
        right = right_node.children
        rows, columns, pairs = range(len(left)), range(len(right)), []
        if left_node.shape == right_node.shape:
            return list(zip(rows, columns))
        for key, step in (("content", 1), ("content", -1), ("shape", 1), ("shape", -1)):
            matches = list(
                _iter_matching_prefix(
                    left, right, rows[::step], columns[::step], attrgetter(key)
                )
            )
            rows, columns = (
                indices[::step][len(matches) :][::step] for indices in (rows, columns)
            )
            pairs += matches
        if rows and columns:
            alignment = _Alignment(
                self.score, left, [right[column] for column in columns]
            )
            alignment.trace(rows, [0] * (len(columns) + 1))
            pairs += [(row, columns[index]) for row, index in alignment.pairs]
        return pairs


class _Alignment:
    """Finds the maximum-weight, order-preserving ``pairs`` between sibling lists of any length."""

    def __init__(self, score: Callable, left: Sequence[Node], right: Sequence[Node]):
        self._score = score
        self._left = left
        self._right = right
        self.pairs: IndexPairs = []
        if len(right) > _NARROW_COLUMNS:
            shapes = np.unique_all([node.shape for node in right])
            self._kinds = [right[index] for index in shapes.indices]
            self._kind_of = shapes.inverse_indices

    def trace(self, rows: range, prev_row: Sequence[int]) -> int:
        """Backtrack over ``rows`` from the last column, record pairs and return the column reached.

        ``prev_row`` is the DP row preceding ``rows``. Large tables are split in half and partly
        recomputed to limit memory use.
        """
        if len(rows) > _MAX_BUFFERED_ROWS:
            mid, mid_row = len(rows) // 2, prev_row
            for row in rows[:mid]:
                mid_row = self._next_row(mid_row, self._left[row])
            return self.trace(
                rows[:mid], prev_row[: self.trace(rows[mid:], mid_row) + 1]
            )

        dp = [prev_row]
        for row in rows:
            dp.append(self._next_row(dp[-1], self._left[row]))
        i, j = len(rows), len(prev_row) - 1
        while i and dp[i][j]:
            if dp[i][j] == dp[i - 1][j]:
                i -= 1
            elif dp[i][j] == dp[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                self.pairs.append((rows[i], j))
        return j if dp[i][j] else 0

    def _next_row(self, prev_row: Sequence[int], node: Node) -> Sequence[int]:
        width = len(prev_row) - 1
        if width > _NARROW_COLUMNS:
            scores = np.array(
                [self._score(node, representative) for representative in self._kinds]
            )
            current = np.array(prev_row)
            current[1:] = np.maximum(
                current[1:], current[:-1] + scores[self._kind_of[:width]]
            )
            return np.maximum.accumulate(current)
        current = [0]
        for j in range(width):
            match_score = prev_row[j] + self._score(node, self._right[j])
            current.append(max(match_score, prev_row[j + 1], current[j]))
        return current


def _iter_matching_prefix(
    left: Sequence[Node],
    right: Sequence[Node],
    rows: range,
    columns: range,
    key: Callable,
) -> Iterator[tuple[int, int]]:
    for row, column in zip(rows, columns):
        if key(left[row]) != key(right[column]):
            return
        yield row, column
