"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort is fast when suffixes differ early, but rescans long common prefixes for every partition.
It therefore stops at a shallow depth, and each group that is still tied is sorted with a blind trie, which needs
only one full comparison per suffix.
"""

from collections.abc import Sequence

KEY_BYTES = 16
SHALLOW_BYTES = 64


def sort_suffixes(suffixes: Sequence[bytes], shallow: int = SHALLOW_BYTES) -> list[int]:
    """Return the suffix array: the suffix indices in lexicographic byte order. The sort is stable."""
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow:
            order += _blind_sort(suffixes, group)
        else:
            keys = [suffixes[idx][depth : depth + KEY_BYTES] for idx in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for idx, key in zip(group, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    idx
                )
            stack += (greater, depth), (equal, depth + KEY_BYTES), (less, depth)
    return order


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort suffixes with a blind trie, which stores only branch depths and branching bytes.

    An internal node is a (depth, children) tuple. Children are keyed by byte, with an empty key for end of suffix.
    A leaf lists the indices of equal suffixes.
    """
    sentinel = {b"": [group[0]]}
    for idx in group[1:]:
        suffix, node = suffixes[idx], sentinel[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        closest = suffixes[node[0]]
        if closest == suffix:
            node.append(idx)
            continue
        prefix_len, siblings, byte = (
            common_prefix_length(closest, suffix),
            sentinel,
            b"",
        )
        while isinstance(node := siblings[byte], tuple) and node[0] < prefix_len:
            siblings, byte = node[1], suffix[node[0] : node[0] + 1]
        if isinstance(node, list) or node[0] > prefix_len:
            node = siblings[byte] = (
                prefix_len,
                {closest[prefix_len : prefix_len + 1]: node},
            )
        node[1][suffix[prefix_len : prefix_len + 1]] = [idx]

    order, stack = [], [sentinel[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            order += node
        else:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return order
