import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, udf

from cofferlake.llm import jobs
from cofferlake.llm.hash_trees import copy_path, iter_proofs, build_tree
from cofferlake.llm.merkle_manifest import (
    Manifest,
    TreeShape,
    build_manifest,
    get_copied_nodes,
    folded_root,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_with_conflicts,
    make_documents,
)
from tests.llm.merkle import expected_audit, digest_of, hash_leaf

FIELDS = ("doc_id", "text")
REPORT_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root")

# With a fanout of 3 and 9 leaves per block, these sizes fall on, below and above the boundaries of three tiers.
GROUP_SIZES = {
    None: 9,
    "": 1,
    "a": 10,
    "b": 82,
    "B": 3,
    "é": 27,
    "\uffee": 2,
    "😀": 4,
    "y": 1,
    "z": 8,
}
GROUPS = [group for group, size in GROUP_SIZES.items() for _ in range(size)]
TEXTS = [f"text {i}" for i in range(len(GROUPS))]


def expected_report(rows):
    """Return the expected job output when every document is verified against its lowercased text."""
    texts = [(row, row["text"] and row["text"].lower()) for row in rows]
    fields = [
        ([row[name] for name in jobs.MANIFEST_FIELDS], observed)
        for row, observed in texts
    ]
    return Counter(
        expected_audit(
            (
                values[2],
                values[0],
                hash_leaf(*values),
                hash_leaf(*values[:-1], observed),
            )
            for values, observed in fields
        )
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest"))
    build_manifest(
        make_documents(spark, TEXTS, lang=GROUPS),
        FIELDS,
        group_column="lang",
        shape=TreeShape(3, 2),
    ).save(path)
    return Manifest.load(spark, path)


@pytest.fixture(scope="module")
def audited(spark, manifest):
    """Audit a copy of the corpus with every other text deliberately modified and the last row deleted."""
    modified_texts = [
        text.upper() if i % 2 else text for i, text in enumerate(TEXTS[:-1])
    ]
    return manifest.audit(
        manifest.changes_in(make_documents(spark, modified_texts), FIELDS)
    ).checkpoint()


def test_copy_path_copies_ancestors_and_shares_other_nodes():
    leaves = [digest_of(str(i)) for i in range(20)]
    root = build_tree(leaves, 3, 3)
    *_, branch, new_root = copy_path(
        root, list(iter_proofs(root))[10], digest_of("new")
    )
    assert new_root == build_tree(
        [*leaves[:10], digest_of("new"), *leaves[11:]], 3, 3
    ) and root == build_tree(leaves, 3, 3)
    assert [new is old for new, old in zip(new_root.children, root.children)] == [
        True,
        False,
        True,
    ]
    assert [
        new is old for new, old in zip(branch.children, root.children[1].children)
    ] == [False, True, True]


def test_tiered_blocks_match_reference_proofs_and_versions(audited):
    observed_leaves = [
        hash_leaf(n, text.upper() if n % 2 else text)
        for n, text in enumerate(TEXTS[:-1])
    ] + [hash_leaf(None, None)]
    expected = expected_audit(
        [
            (GROUPS[n], n, hash_leaf(n, text), observed_leaves[n])
            for n, text in enumerate(TEXTS)
        ],
        fanout=3,
    )
    rows = audited.withColumn(
        "folded", folded_root(col("leaf"), col("proof"))
    ).collect()
    assert all(row.folded == row.root for row in rows)
    assert sorted(expected) == sorted(
        (
            row.id,
            row.leaf,
            row.subroot,
            row.root,
            digest_of(map("".join, row.proof)),
            (row.version or [row.root])[-1],
        )
        for row in rows
    )


def test_every_version_can_be_reconstructed_from_shared_and_copied_nodes(
    manifest, audited
):
    shared_nodes = dict(manifest.nodes().collect())
    copied_nodes = get_copied_nodes(audited).collect()

    def get_leaves(digest, nodes):
        children = textwrap.wrap(nodes.get(digest, ""), 64)
        return [leaf for child in children for leaf in get_leaves(child, nodes)] or [
            digest
        ]

    original_leaves = get_leaves(manifest.root, shared_nodes)
    versions = audited.filter("version IS NOT NULL").collect()
    assert len(original_leaves) == len(TEXTS) and len(versions) == len(TEXTS) // 2 + 1
    for row in versions:
        version_nodes = {
            node.digest: node.children
            for node in copied_nodes
            if node.version_root == row.version[-1]
        }
        assert len(version_nodes) == len(row.proof) and version_nodes.keys().isdisjoint(
            shared_nodes
        )
        assert get_leaves(row.version[-1], shared_nodes | version_nodes) == [
            row.version[0] if x == row.leaf else x for x in original_leaves
        ]


def test_differences_reports_added_deleted_changed_and_duplicated_rows(spark):
    original_df = make_documents_with_conflicts(
        spark, ["a", "b", "b", "c", None, "e", "f"], [1, 2, 2, 3, 4, 5, None]
    )
    modified_df = make_documents_with_conflicts(
        spark, ["planted", "g", "e", "e", "", "b", "a"], [6, None, 5, 5, 4, 2, 1]
    )
    manifest = build_manifest(original_df, FIELDS)
    assert set(
        collect_multiset(
            manifest.differences(modified_df, FIELDS),
            "id",
            "difference",
            "missing",
            "unknown",
        )
    ) == {
        (2, "lost", 1, 0),
        (3, "lost", 1, 0),
        (4, "changed", 1, 1),
        (5, "added", 0, 1),
        (6, "added", 0, 1),
        (None, "changed", 1, 1),
    }
    assert manifest.differences(original_df.repartition(2), FIELDS).isEmpty()
    assert (
        manifest.differences(original_df.limit(0), FIELDS)
        .agg(F.sum("missing"))
        .first()[0]
        == 7
    )


def test_revision_matches_reference_tree_of_corrected_rows(spark, manifest):
    corrected = [text if i % 40 else "corrected" for i, text in enumerate(TEXTS)]
    revised = manifest.revised(
        manifest.changes_in(make_documents(spark, corrected), FIELDS)
    )
    expected = expected_audit(
        [(GROUPS[n], n, *[hash_leaf(n, text)] * 2) for n, text in enumerate(corrected)],
        fanout=3,
    )
    assert sorted(expected) == sorted(
        (
            row.id,
            row.leaf,
            row.subroot,
            row.root,
            digest_of(map("".join, row.proof)),
            revised.root,
        )
        for row in revised.audit().collect()
    )
    assert (
        revised.root != manifest.root
        and revised.differences(make_documents(spark, corrected), FIELDS).isEmpty()
    )
    assert (
        revised.blocks.select("root").subtract(manifest.blocks.select("root")).count()
        == 4
    )


def test_rejects_conflicting_changes_to_same_leaf(manifest):
    changes = manifest.leaves.selectExpr(
        "leaf", "explode(array(sha2('a', 256), sha2('b', 256))) AS new_leaf"
    )
    with pytest.raises(Exception, match="two changes"):
        manifest.audit(changes).collect()


def test_job_matches_reference_tree_on_sample(spark, corpus_dir, sample):
    lowercase_text = udf(lambda text: text.lower())("text")
    assert collect_multiset(
        jobs.verified_documents(jobs.read_documents(spark, corpus_dir), lowercase_text),
        *REPORT_COLUMNS,
    ) == expected_report(sample)


@pytest.mark.parametrize("count", [0, 1, len(EDGE_CASE_TEXTS) + 2])
def test_handles_edge_case_rows(spark, count):
    texts = ["Twice", "Twice", *EDGE_CASE_TEXTS][:count]
    ids = [7, 7, None, 7, None, *range(-5, 20)][:count]
    df = make_documents_with_conflicts(
        spark,
        texts,
        ids,
        lang=([None, "x", ""] * 9)[:count],
        source=texts,
        leaf=texts,
        tree=texts,
    )
    df = df.withColumn("n_chars", length("text"))
    rows = jobs.verified_documents(
        df, udf(lambda text: text and text.lower())("text")
    ).collect()
    assert Counter(row[: len(REPORT_COLUMNS)] for row in rows) == expected_report(
        df.collect()
    )
    assert sum(row.verified for row in rows) == sum(
        text == (text and text.lower()) for text in texts
    )
