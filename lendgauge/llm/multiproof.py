"""Octopus Merkle multiproofs: the minimal set of nodes needed to derive inclusion proofs for a set of leaves.

See Aumasson and Endignoux, "Improving Stateless Hash-Based Signatures" (2018). Leaf-to-root paths overlap, and any node
on one of them can be computed, so only siblings that are not on any path need to be fetched.

A node's coordinate is (tree, zero-based level, index within the level). Each source has its own tree, whose root is the
leaf of `TOP_TREE` indexed by that tree's number.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from hashlib import sha256
from itertools import chain

import pyarrow as pa

from lendgauge.llm.arrays import to_list_array, to_struct_array

TOP_TREE = -1
_DIGEST_LENGTH = 64

Coordinate = tuple[int, int, int]


class Multiproof:
    """The leaf-to-root paths for a set of `leaves`, each given as (tree, index, number of leaves in the tree)."""

    def __init__(
        self, leaves: Iterable[tuple[int, int, int]], n_trees: int, arity: int
    ):
        self._arity = arity
        self._leaves: list[Coordinate] = []
        # Maps each ancestor of the leaves to its children, in bottom-up insertion order.
        self._children: dict[Coordinate, list[Coordinate]] = {}
        indices_by_tree = defaultdict(set)
        for tree, index, width in leaves:
            self._leaves.append(_resolve_coordinate(tree, 0, index, width))
            indices_by_tree[tree, width].add(index)
        for (tree, width), indices in indices_by_tree.items():
            self._climb(tree, indices, width)
        self._climb(TOP_TREE, {tree for tree, _ in indices_by_tree}, n_trees)

    def _climb(self, tree: int, indices: set[int], width: int) -> None:
        level = 0
        while width > 1:
            indices, parent_width = {index // self._arity for index in indices}, -(
                -width // self._arity
            )
            for index in indices:
                child_indices = range(
                    index * self._arity, min((index + 1) * self._arity, width)
                )
                self._children[
                    _resolve_coordinate(tree, level + 1, index, parent_width)
                ] = [(tree, level, i) for i in child_indices]
            level, width = level + 1, parent_width

    def missing(self) -> set[Coordinate]:
        """Return the sibling nodes that the proofs require but that cannot be computed and must be fetched."""
        return set(chain.from_iterable(self._children.values())).difference(
            self._leaves, self._children
        )

    def derive(
        self, leaf_digests: Iterable[str], sibling_digests: Mapping[Coordinate, str]
    ) -> dict[Coordinate, str]:
        """Return the given leaf and `missing` node digests plus those of all ancestors, hashing each ancestor once."""
        digests = {
            **sibling_digests,
            **dict(zip(self._leaves, leaf_digests, strict=True)),
        }
        for node, children in self._children.items():
            digests[node] = sha256(
                "".join(digests[child] for child in children).encode()
            ).hexdigest()
        return digests

    def expand(self, digests: Mapping[Coordinate, str]) -> pa.ListArray:
        """Return each leaf's proof: the concatenated sibling digests `before` and `after` its path, bottom-up."""
        path_nodes = {*self._leaves, *self._children}
        before = []
        after = []
        step_indices = defaultdict(list)
        for node, children in reversed(self._children.items()):
            child_digests = "".join(digests[child] for child in children)
            for position, child in enumerate(children):
                if child in path_nodes:
                    step_indices[child] = [len(before), *step_indices[node]]
                    before.append(child_digests[: position * _DIGEST_LENGTH])
                    after.append(child_digests[(position + 1) * _DIGEST_LENGTH :])
        siblings = to_struct_array(
            before=pa.array(before, pa.string()), after=pa.array(after, pa.string())
        )
        proofs = [step_indices[leaf] for leaf in self._leaves]
        return to_list_array(
            siblings.take(pa.array(chain.from_iterable(proofs), pa.int32())),
            list(map(len, proofs)),
        )


def _resolve_coordinate(tree: int, level: int, index: int, width: int) -> Coordinate:
    """Return the coordinate of a node in a level of `width` nodes, mapping a source's root to its `TOP_TREE` leaf."""
    return (
        (TOP_TREE, 0, tree) if width == 1 and tree != TOP_TREE else (tree, level, index)
    )
