"""Build the word-level suffix subtree for one prefix and find the maximal repeats at its internal nodes."""

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import compress, count, groupby
from operator import ne

from tidewell.llm.sampled_suffixes import Suffix


class Node:
    """A node for the prefix ``path[:depth]``. ``leaves`` holds the indices of the suffixes with that prefix."""

    def __init__(self, path: Sequence, depth: int):
        self.path, self.depth = path, depth
        self.children: dict[bytes, Node] = {}
        self.leaves: list[int] = []


def build_tree(suffixes: Sequence[Sequence]) -> Node:
    """Build a compressed trie of the suffixes, with non-root nodes only where suffixes branch or end."""
    root = Node((), 0)
    for index, suffix in enumerate(suffixes):
        node = root
        while node.depth < len(suffix):
            word = suffix[node.depth]
            child = node.children.get(word)
            if child is None:
                child = Node(suffix, len(suffix))
            elif (
                prefix_length := _common_prefix_length(child.path, suffix)
            ) < child.depth:
                split_node = Node(suffix, prefix_length)
                split_node.children[child.path[prefix_length]], split_node.leaves = (
                    child,
                    list(child.leaves),
                )
                child = split_node
            node.children[word] = child
            child.leaves.append(index)
            node = child
    return root


def internal_nodes(root: Node) -> Iterator[Node]:
    """Yield the non-root nodes shared by multiple suffixes, which represent right-maximal repeats."""
    stack = [root]
    while stack:
        internal_children = [
            child for child in stack.pop().children.values() if len(child.leaves) > 1
        ]
        stack += internal_children
        yield from internal_children


def maximal_repeats(
    suffixes: list[Suffix], least: int
) -> Iterator[tuple[int, int, int]]:
    """Find repeats of at least ``least`` words that a suffix shares with an earlier document.

    Suffixes must be in document order. At each sufficiently deep internal node, every leaf is extended left to its
    longest match with an earlier document's leaf. Yields the suffix index and the left and right match lengths.
    """
    for node in internal_nodes(build_tree([suffix.symbols for suffix in suffixes])):
        min_left_length = least - node.depth
        leaves = [
            leaf
            for leaf in node.leaves
            if len(suffixes[leaf].before) >= min_left_length
        ]
        seen: list[Sequence] = []
        for _, doc_leaves in groupby(leaves, lambda leaf: suffixes[leaf].document):
            lefts = {leaf: suffixes[leaf].before for leaf in doc_leaves}
            for leaf, left in lefts.items() if seen else ():
                pos = bisect_left(seen, left)
                left_length = max(
                    _common_prefix_length(left, other)
                    for other in seen[max(pos - 1, 0) : pos + 1]
                )
                if left_length >= min_left_length:
                    yield leaf, left_length, node.depth
            for left in lefts.values():
                insort(seen, left)


def _common_prefix_length(a: Sequence, b: Sequence) -> int:
    return next(compress(count(), map(ne, a, b)), min(len(a), len(b)))
