"""Persistent Merkle trees: an update copies the path to the root and shares all other nodes (Driscoll et al., 1989).

Digests are hex-encoded SHA-256. A parent's digest is the hash of its children's concatenated digests.
"""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched
from typing import NamedTuple

DIGEST_LENGTH = 64

# One step of a Merkle proof: the concatenated digests of a node's left siblings, and of its right siblings.
ProofStep = tuple[str, str]


class Node(NamedTuple):
    """An immutable tree node. A node without children is a leaf or a placeholder for a subtree stored elsewhere."""

    digest: str
    children: tuple["Node", ...] = ()


def parent_of(children: tuple[Node, ...]) -> Node:
    return Node(
        sha256("".join([child.digest for child in children]).encode()).hexdigest(),
        children,
    )


def build_tree(digests: Iterable[str], height: int, fanout: int) -> Node:
    """Build a tree of the given height over at most ``fanout ** height`` leaves. Partial groups also get a parent."""
    level = list(map(Node, digests))
    for _ in range(height):
        level = list(map(parent_of, batched(level, fanout)))
    (root,) = level
    return root


def _placeholder_nodes(digests: str) -> list[Node]:
    return [
        Node(digests[start : start + DIGEST_LENGTH])
        for start in range(0, len(digests), DIGEST_LENGTH)
    ]


def build_partial_tree(subtree: Node, proof: Iterable[ProofStep]) -> Node:
    """Rebuild a subtree's ancestors from its proof, using placeholders for siblings, and return the root."""
    for before, after in proof:
        subtree = parent_of(
            (*_placeholder_nodes(before), subtree, *_placeholder_nodes(after))
        )
    return subtree


def iter_proofs(
    node: Node, node_proof: Sequence[ProofStep] = ()
) -> Iterator[list[ProofStep]]:
    """Yield each leaf's proof from left to right: the steps up to ``node``, followed by ``node_proof``."""
    if not node.children:
        yield list(node_proof)
    digests = [child.digest for child in node.children]
    for index, child in enumerate(node.children):
        yield from iter_proofs(
            child,
            [("".join(digests[:index]), "".join(digests[index + 1 :])), *node_proof],
        )


def copy_path(root: Node, proof: Sequence[ProofStep], digest: str) -> list[Node]:
    """Return the new nodes, from leaf to root, of a tree version in which the proof's leaf has the given digest."""
    child_indices = [len(before) // DIGEST_LENGTH for before, _ in proof]
    ancestors = [root]
    for index in child_indices[:0:-1]:
        ancestors.append(ancestors[-1].children[index])
    copies = [Node(digest)]
    for index, (_, children) in zip(child_indices, reversed(ancestors)):
        copies.append(
            parent_of((*children[:index], copies[-1], *children[index + 1 :]))
        )
    return copies


def iter_inner_nodes(node: Node) -> Iterator[Node]:
    """Yield the non-leaf nodes of the subtree rooted at ``node``, in pre-order."""
    if node.children:
        yield node
        for child in node.children:
            yield from iter_inner_nodes(child)
