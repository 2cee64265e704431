"""Merkle manifests: a single digest that commits to every row of a dataset, with inclusion proofs and versioning.

Each group's rows form a tree ordered by id, and the groups' subroots form a top-level tree. Trees are split
into aligned blocks of a few levels, and the block roots are the leaves of the next tier of blocks.
Proofs are then propagated down to every block. A single task can therefore build the proof of any leaf in its
block and compute a changed leaf's new path to the root, without gathering all versions in one task.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    struct,
)

from cofferlake.functions.expressions import to_columns, first_matching_label
from cofferlake.llm.hash_trees import (
    Node,
    ProofStep,
    copy_path,
    build_partial_tree,
    iter_inner_nodes,
    iter_proofs,
    build_tree,
)
from cofferlake.llm.numbering import with_global_row_number
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import (
    broadcast_if_small,
    measure,
    write_scratch_table,
)

_PROOF_SCHEMA = "array<struct<before: string, after: string>>"
_PROOF_ARROW_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))


class TreeShape(NamedTuple):
    """The number of children per node and of levels per block. ``block_levels`` doesn't affect any digest."""

    fanout: int = 8
    block_levels: int = 4

    @property
    def block_leaves(self) -> int:
        return self.fanout**self.block_levels


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Return a row's digest, encoding each field as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its proof alone, without the rest of the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _build_subtree(shape: TreeShape, block: pa.StructScalar) -> Node:
    """Build a block's subtree with ``block_levels`` levels, or fewer if its tier's ``size`` leaves need fewer."""
    height = sum(
        shape.fanout**level < block["size"].as_py()
        for level in range(shape.block_levels)
    )
    return build_tree(block["digests"].as_py(), height, shape.fanout)


def _get_block_proof(block: pa.StructScalar) -> list[ProofStep]:
    return [(step["before"], step["after"]) for step in block["proof"].as_py()]


def _with_root(shape: TreeShape, block: pa.StructScalar) -> dict:
    return {name: pa.repeat(value, 1) for name, value in block.items()} | {
        "root": [_build_subtree(shape, block).digest]
    }


def _compute_child_proofs(shape: TreeShape, block: pa.StructScalar) -> dict:
    proofs = pa.array(
        list(iter_proofs(_build_subtree(shape, block), _get_block_proof(block))),
        _PROOF_ARROW_TYPE,
    )
    start = block["block"].as_py() * shape.block_leaves
    return {
        "tree": pa.repeat(block["tree"], len(proofs)),
        "block": range(start, start + len(proofs)),
        "proof": proofs,
    }


def _list_block_nodes(shape: TreeShape, block: pa.StructScalar) -> dict:
    nodes = list(iter_inner_nodes(_build_subtree(shape, block)))
    children = ["".join(child.digest for child in node.children) for node in nodes]
    return {
        "digest": pa.array([node.digest for node in nodes], "string"),
        "children": pa.array(children, "string"),
    }


def _compute_block_versions(shape: TreeShape, block: pa.StructScalar) -> dict:
    subtree = _build_subtree(shape, block)
    block_proof = _get_block_proof(block)
    members = block["members"].values
    original_root = build_partial_tree(subtree, block_proof)
    proofs = list(iter_proofs(subtree, block_proof))
    versions = [
        digest and [node.digest for node in copy_path(original_root, proof, digest)]
        for digest, proof in zip(
            members.field("new_leaf").to_pylist(), proofs, strict=True
        )
    ]
    return {name: members.field(name) for name in ("id", "leaf")} | {
        "subroot": pa.repeat(block["subroot"], len(proofs)),
        "proof": pa.array(proofs, _PROOF_ARROW_TYPE),
        "version": pa.array(versions, pa.list_(pa.string())),
    }


def _map_blocks(
    blocks: DataFrame, block_fn: Callable[..., dict], shape: TreeShape, schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(block_fn(shape, block))
            for batch in batches
            for block in batch.to_struct_array()
        )

    return blocks.mapInArrow(map_batches, schema)


def _group_into_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group leaves (``tree``, ``size``, ``position``, ``digest``) into blocks and compute each block's root."""
    members = nodes.groupBy(
        *to_columns("tree", "size", block=f"position div {shape.block_leaves}")
    ).agg(
        *to_columns(digests="sort_array(collect_list(struct(position, digest))).digest")
    )
    schema = "tree long, size long, block long, digests array<string>, root string"
    return _map_blocks(members, _with_root, shape, schema)


def _build_tiers(
    bottom_tier: DataFrame, max_leaves: int, shape: TreeShape
) -> list[DataFrame]:
    """Build a forest's tiers of blocks bottom-up. ``max_leaves`` is the leaf count of its largest tree."""
    (blocks, _), width = write_scratch_table(bottom_tier), shape.block_leaves
    if max_leaves <= width:
        return [blocks]
    roots = blocks.selectExpr(
        "tree",
        f"(size - 1) div {width} + 1 AS size",
        "block AS position",
        "root AS digest",
    )
    return [
        blocks,
        *_build_tiers(
            _group_into_blocks(roots, shape), (max_leaves - 1) // width + 1, shape
        ),
    ]


def _propagate_proofs(
    tiers: Sequence[DataFrame], tree_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate each tree's proof down through the tiers and return the bottom tier with each block's ``proof``."""
    with_proofs = tiers[-1].join(tree_proofs, "tree")
    for blocks in reversed(tiers[:-1]):
        with_proofs = blocks.join(
            _compute_member_proofs(with_proofs, shape), ["tree", "block"]
        )
    return with_proofs


def _compute_member_proofs(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    return _map_blocks(
        blocks,
        _compute_child_proofs,
        shape,
        f"tree long, block long, proof {_PROOF_SCHEMA}",
    ).hint("merge")


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None for an empty dataset) and its backing tables.

    ``leaves`` has each row's ``id``, ``group``, ``tree``, ``position`` and ``leaf``. ``blocks`` is the bottom
    tier, with each block's ``proof`` and ``subroot``, and ``upper_blocks`` holds all other tiers.
    """

    root: str | None
    shape: TreeShape
    leaves: DataFrame
    blocks: DataFrame
    upper_blocks: DataFrame

    def save(self, path: str) -> None:
        """Write the manifest to a new directory. The root is written last, so a partial write can't be loaded."""
        for name in ("leaves", "blocks", "upper_blocks"):
            getattr(self, name).write.parquet(f"{path}/{name}")
        header = {"root": lit(self.root).cast("string"), "shape": lit(list(self.shape))}
        self.leaves.sparkSession.range(0, 1, 1, 1).withColumns(header).write.parquet(
            f"{path}/root"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        header = spark.read.parquet(f"{path}/root").first()
        tables = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("leaves", "blocks", "upper_blocks")
        )
        return cls(header.root, TreeShape(*header.shape), *tables)

    def nodes(self) -> DataFrame:
        """Return each inner node's ``digest`` and the concatenated digests of its ``children``."""
        blocks = union_by_name(
            tier.select("size", "digests") for tier in (self.blocks, self.upper_blocks)
        )
        return _map_blocks(
            blocks, _list_block_nodes, self.shape, "digest string, children string"
        )

    def differences(
        self, rows: DataFrame, fields: Sequence[str], id_column: str = "doc_id"
    ) -> DataFrame:
        """Return each ``id`` that differs in a later snapshot, with its ``missing`` and ``unknown`` row counts.

        ``difference`` is ``added`` if an id has only unknown rows, ``lost`` if only missing rows, else ``changed``.
        Rows are counted, so adding or removing a duplicate is detected, and null is treated like any other id. An
        empty result means the snapshot contains exactly the manifest's rows, in any order.
        """
        actual = rows.select(
            col(id_column).alias("id"),
            leaf_digest(fields).alias("leaf"),
            lit(1).alias("surplus"),
        )
        combined = union_by_name(
            [actual, self.leaves.selectExpr("id", "leaf", "-1 AS surplus")]
        )
        unmatched = (
            combined.groupBy("id", "leaf")
            .agg(*to_columns(surplus="sum(surplus)"))
            .filter("surplus != 0")
        )
        counts = to_columns(
            missing="sum(greatest(-surplus, 0))", unknown="sum(greatest(surplus, 0))"
        )
        change_type = first_matching_label(
            {"added": "missing = 0", "lost": "unknown = 0", "changed": "true"}
        )
        return (
            unmatched.groupBy("id")
            .agg(*counts)
            .selectExpr("*", f"{change_type} AS difference")
        )

    def changes_in(
        self, rows: DataFrame, fields: Sequence[str], id_column: str = "doc_id"
    ) -> DataFrame:
        """Return the ``leaf`` and ``new_leaf`` of each row updated or deleted in a later snapshot.

        A deleted row is hashed as an all-null row. If several unknown rows share an id, the minimum digest is used.
        Inserted rows have no existing leaf to update; use ``differences`` to detect them.
        """
        actual = rows.select(
            struct(col(id_column).alias("id")).alias("key"),
            leaf_digest(fields).alias("leaf"),
        )
        actual, _ = write_scratch_table(actual.distinct())
        expected = self.leaves.selectExpr("struct(id) AS key", "leaf").distinct()
        unknown = (
            actual.join(expected, "leaf", "left_anti")
            .groupBy("key")
            .agg(F.min("leaf").alias("new_leaf"))
        )
        new_leaf = coalesce("new_leaf", leaf_digest([lit(None)] * len(fields))).alias(
            "new_leaf"
        )
        return lookup_join(
            expected.join(actual, "leaf", "left_anti"), unknown, "key"
        ).select("leaf", new_leaf)

    def audit(self, changes: DataFrame | None = None) -> DataFrame:
        """Return each row's ``id``, ``leaf``, ``subroot``, ``root`` and ``proof``, plus its ``version`` if changed.

        ``changes`` maps ``leaf`` digests to a ``new_leaf``; conflicting changes to one leaf raise an error.
        Each changed leaf produces an independent version, as if no other leaf had changed. A version lists the
        digests it doesn't share with the manifest, from the new leaf up to the new root, and is null for an
        unchanged row. Proof steps run from leaf to root, with the sibling digests in ``before`` and ``after``.
        """
        leaves = self._leaves_beside(changes)
        members = leaves.groupBy(
            *to_columns("tree", block=f"position div {self.shape.block_leaves}")
        ).agg(
            *to_columns(
                members="sort_array(collect_list(struct(position, id, leaf, new_leaf)))"
            )
        )
        schema = f"id {dict(leaves.dtypes)['id']}, leaf string, subroot string, proof {_PROOF_SCHEMA}, version array<string>"
        blocks = members.join(self.blocks.hint("merge"), ["tree", "block"])
        audited = _map_blocks(blocks, _compute_block_versions, self.shape, schema)
        return audited.withColumn("root", lit(self.root).cast("string"))

    def revised(self, changes: DataFrame) -> "Manifest":
        """Return a new manifest with all ``changes`` (see ``audit``) applied together. This manifest remains valid.

        No source rows are read, and bottom-tier blocks are rehashed only if they contain a changed leaf. Leaves keep
        their positions, so the root matches a full rebuild provided ids are unique and no id or group has changed.
        """
        block = f"position div {self.shape.block_leaves} AS block"
        join_keys = ["tree", "block"]
        leaves, _ = write_scratch_table(
            self._leaves_beside(changes).selectExpr(
                "*", block, "coalesce(new_leaf, leaf) AS digest"
            )
        )
        changed_keys = (
            leaves.filter("new_leaf IS NOT NULL").select(*join_keys).distinct()
        )
        rehashed = _group_into_blocks(
            leaves.join(
                self.blocks.join(changed_keys, join_keys).select(*join_keys, "size"),
                join_keys,
            ),
            self.shape,
        )
        unchanged = self.blocks.join(changed_keys, join_keys, "left_anti").select(
            *rehashed.columns
        )
        num_trees, max_leaves = self.blocks.agg(
            *to_columns("coalesce(max(tree) + 1, 0)", "coalesce(max(size), 0)")
        ).first()
        new_leaves = leaves.withColumn("leaf", col("digest")).select(
            *self.leaves.columns
        )
        return _assemble_manifest(
            new_leaves,
            _build_tiers(union_by_name([unchanged, rehashed]), max_leaves, self.shape),
            num_trees,
            self.shape,
        )

    def _leaves_beside(self, changes: DataFrame | None) -> DataFrame:
        """Join ``changes`` onto the leaves as ``new_leaf``, which is null for unchanged leaves."""
        if changes is None:
            return self.leaves.withColumn("new_leaf", lit(None).cast("string"))
        new_leaf_expr = "IF(min(new_leaf) = max(new_leaf), min(new_leaf), raise_error('two changes of the leaf ' || leaf))"
        updates = write_scratch_table(changes.select("leaf", "new_leaf"))[0].filter(
            "new_leaf != leaf"
        )
        return lookup_join(
            self.leaves,
            updates.groupBy("leaf").agg(*to_columns(new_leaf=new_leaf_expr)),
            "leaf",
        )


def _assemble_manifest(
    leaves: DataFrame,
    group_tiers: Sequence[DataFrame],
    num_trees: int,
    shape: TreeShape,
) -> Manifest:
    """Build the top-level tree over the groups' subroots and propagate proofs to the bottom-tier blocks."""
    subroots = group_tiers[-1].selectExpr("tree", "root AS subroot")
    top_leaves = subroots.selectExpr(
        "0L AS tree", f"{num_trees}L AS size", "tree AS position", "subroot AS digest"
    )
    top_tiers = _build_tiers(_group_into_blocks(top_leaves, shape), num_trees, shape)
    top_blocks = _propagate_proofs(
        top_tiers,
        top_tiers[-1].selectExpr("tree", f"CAST(array() AS {_PROOF_SCHEMA}) AS proof"),
        shape,
    )
    blocks = _propagate_proofs(
        group_tiers,
        _compute_member_proofs(top_blocks, shape).selectExpr("block AS tree", "proof"),
        shape,
    )
    blocks, _ = write_scratch_table(
        lookup_join(blocks, broadcast_if_small(subroots, num_trees), "tree", "inner")
    )
    root_row = top_tiers[-1].select("root").first()
    return Manifest(
        root_row and root_row[0],
        shape,
        leaves,
        blocks,
        union_by_name([*group_tiers[1:], *top_tiers]),
    )


def get_copied_nodes(audited: DataFrame) -> DataFrame:
    """Return the inner nodes that an audit's versions add to ``Manifest.nodes``, each with its ``version_root``."""
    steps = audited.filter("version IS NOT NULL").selectExpr(
        "version", "posexplode(proof) AS (level, step)"
    )
    return steps.selectExpr(
        "element_at(version, -1) AS version_root",
        "version[level + 1] AS digest",
        "step.before || version[level] || step.after AS children",
    )


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str],
    *,
    id_column: str = "doc_id",
    group_column: str | None = None,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest over the ``fields`` of all rows. Rows are read once, and only their digests are shuffled.

    Groups are sorted ascending, and leaves by id within each group, with nulls first. Rows sharing an id, including
    exact duplicates, get separate leaves ordered by digest. Every ``fanout`` consecutive nodes are hashed into a parent
    until one node remains, so a single leaf is its own subroot and a single subroot is the root. Null and empty fields
    hash differently, and long fields aren't truncated. An empty table has no root. Other columns aren't read.
    """
    if shape.fanout < 2 or shape.block_levels < 1:
        raise ValueError(
            "a node needs room for two children, and a block for one level"
        )
    group = struct((col(group_column) if group_column else lit(0)).alias("name")).alias(
        "group"
    )
    hashed, _ = write_scratch_table(
        rows.select(
            group, col(id_column).alias("id"), leaf_digest(fields).alias("leaf")
        )
    )
    ranked = with_global_row_number(hashed, ["group", "id", "leaf"], "rank")
    groups, _ = write_scratch_table(
        ranked.groupBy("group").agg(*to_columns(first="min(rank)", size="count(*)"))
    )
    trees, metrics = measure(
        with_global_row_number(groups, ["first"], "tree"),
        trees="count(*)",
        largest="coalesce(max(size), 0)",
    )
    leaves = lookup_join(
        ranked, broadcast_if_small(trees, metrics["trees"]), "group", "inner"
    ).selectExpr(
        "id", "group.name AS group", "tree", "size", "rank - first AS position", "leaf"
    )
    group_tiers = _build_tiers(
        _group_into_blocks(leaves.withColumnRenamed("leaf", "digest"), shape),
        metrics["largest"],
        shape,
    )
    return _assemble_manifest(leaves.drop("size"), group_tiers, metrics["trees"], shape)
