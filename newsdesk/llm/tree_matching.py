"""Align two trees with simple tree matching (Yang, Software: Practice and Experience, 1991).

Nodes match only if they have the same tag and their parents match, and sibling order is preserved.
The maximum-weight matching is found by dynamic programming over each pair of child lists.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

from newsdesk.llm.html_tree import Shape

# Maximum DP table size. Larger problems are split with Hirschberg's algorithm (CACM 1975), which
# uses linear memory and still finds an optimal matching.
TABLE_CELLS = 4096


class TreeMatcher:
    """Aligns trees against a ``seed`` tree, caching the matching weight of each pair of subtrees."""

    def __init__(self, seed: Shape):
        self._seed = seed
        self._weights: dict[tuple[Shape, Shape], int] = {}

    def slots(self, shape: Shape) -> list[str]:
        """Return a slot path for each node in preorder. Aligned nodes share a path across trees.

        A matched node takes the path of its seed node. An unmatched node's path is built from its
        parent, its label and the last matched sibling, so optional subtrees align as well.
        """
        return list(self._name(shape, self._seed, ""))

    def weight(self, a: Shape, b: Shape) -> int:
        """Return the best matching's weight: 1 per node pair, or 2 if their classes also match."""
        if _tag_name(a) != _tag_name(b):
            return 0
        if (a, b) not in self._weights:
            children_weight = sum(
                self.weight(a[1][i], b[1][j]) for i, j in self._pairs(a[1], b[1])
            )
            self._weights[a, b] = 1 + (a[0] == b[0]) + children_weight
        return self._weights[a, b]

    def _pairs(self, left: tuple, right: tuple) -> Iterator[tuple[int, int]]:
        """Yield index pairs of matched children. The common prefix and suffix skip the DP."""
        min_len = min(len(left), len(right))
        prefix_len = next((n for n in range(min_len) if left[n] != right[n]), min_len)
        suffix_len = next(
            (n for n in range(min_len - prefix_len) if left[~n] != right[~n]),
            min_len - prefix_len,
        )
        left_end = len(left) - suffix_len
        right_end = len(right) - suffix_len
        yield from zip(range(prefix_len), range(prefix_len))
        for i, j in self._align(left[prefix_len:left_end], right[prefix_len:right_end]):
            yield prefix_len + i, prefix_len + j
        yield from zip(range(left_end, len(left)), range(right_end, len(right)))

    def _align(self, left: tuple, right: tuple) -> Iterator[tuple[int, int]]:
        if len(left) > 1 and len(left) * len(right) > TABLE_CELLS:
            mid = len(left) // 2
            prefix_weights = self._prefix_weights(left[:mid], right)
            suffix_weights = self._prefix_weights(left[mid:][::-1], right[::-1])[::-1]
            split = int((prefix_weights + suffix_weights).argmax())
            yield from self._align(left[:mid], right[:split])
            for i, j in self._align(left[mid:], right[split:]):
                yield mid + i, split + j
            return
        dp = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                match_weight = dp[i][j] + self.weight(a, b)
                dp[i + 1][j + 1] = max(match_weight, dp[i][j + 1], dp[i + 1][j])
        i, j = len(left), len(right)
        while dp[i][j]:
            if dp[i][j] == dp[i - 1][j]:
                i -= 1
            elif dp[i][j] == dp[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                yield i, j

    def _prefix_weights(self, left: tuple, right: tuple) -> np.ndarray:
        """Return the best matching weight of ``left`` against each prefix of ``right``, from length 0."""
        shape_to_id: dict[Shape, int] = {}
        shape_ids = np.array(
            [shape_to_id.setdefault(b, len(shape_to_id)) for b in right]
        )
        dp = np.zeros(len(right) + 1, np.int64)
        for a in left:
            match_weights = (
                dp[:-1] + np.array([self.weight(a, b) for b in shape_to_id])[shape_ids]
            )
            dp[1:] = np.maximum.accumulate(np.maximum(match_weights, dp[1:]))
        return dp

    def _name(self, node: Shape, seed_node: Shape, path: str) -> Iterator[str]:
        yield path
        matches = dict(self._pairs(node[1], seed_node[1]))
        last_match = -1
        unmatched_counts = Counter()
        for index, child in enumerate(node[1]):
            if index in matches:
                last_match = matches[index]
                yield from self._name(
                    child,
                    seed_node[1][last_match],
                    f"{path}/{_tag_name(child)}[{last_match}]",
                )
            else:
                unmatched_counts[last_match, child[0]] += 1
                path_segment = (
                    f"{child[0]}[{last_match}+{unmatched_counts[last_match, child[0]]}]"
                )
                yield from self._name(child, ("", ()), f"{path}/{path_segment}")


def _tag_name(node: Shape) -> str:
    return node[0].partition(" ")[0]
