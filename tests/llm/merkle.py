"""In-memory reference Merkle manifest, built level by level to validate the distributed implementation."""

from hashlib import sha256
from itertools import batched, groupby


def digest_of(texts):
    return sha256("".join(texts).encode()).hexdigest()


def hash_leaf(*fields):
    return digest_of(
        "-" if field is None else f"{len(str(field).encode())}:{field}"
        for field in fields
    )


def build_tree_levels(leaves, fanout):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(list(map(digest_of, batched(levels[-1], fanout))))
    return levels


def compute_proof_and_root(levels, position, node, fanout):
    """Return the bottom-up sibling hashes for ``position`` and the root computed with ``node`` at that position."""
    siblings = []
    for level in levels[:-1]:
        start = position - position % fanout
        left = level[start:position]
        right = level[position + 1 : start + fanout]
        siblings = siblings + left + right
        node = digest_of([*left, node, *right])
        position = position // fanout
    return siblings, node


def expected_audit(rows, fanout=8):
    """Yield (id, leaf, subroot, root, proof digest, recomputed root) for each (group, id, leaf, observed leaf) row."""

    def sort_key(row):
        return (
            row[0] is not None,
            (row[0] or "").encode(),
            row[1] is not None,
            row[1] or 0,
            row[2],
        )

    groups = [
        list(members)
        for _, members in groupby(sorted(rows, key=sort_key), key=lambda row: row[0])
    ]
    trees = [
        build_tree_levels([row[2] for row in members], fanout) for members in groups
    ]
    top_tree = build_tree_levels([tree[-1][0] for tree in trees], fanout)
    for group_index, (members, tree) in enumerate(zip(groups, trees)):
        for position, (_, row_id, leaf, observed_leaf) in enumerate(members):
            group_proof, subroot = compute_proof_and_root(
                tree, position, observed_leaf, fanout
            )
            top_proof, recomputed_root = compute_proof_and_root(
                top_tree, group_index, subroot, fanout
            )
            yield row_id, leaf, tree[-1][0], top_tree[-1][0], digest_of(
                group_proof + top_proof
            ), recomputed_root
