"""Test that customer linkage and erasure do only the work the affected records need. All test data is synthetic."""

from cofferlake.operators import similarity
from tests.results import Rows


def test_skips_signatures_for_one_large_block_among_many_small_blocks(
    spark, monkeypatch
):
    monkeypatch.delattr(similarity, "_signatures")
    text_expr = "IF(id = 1, md5('0') || 'x', md5(string(id))) AS text"
    df = spark.range(1_000).selectExpr("id", text_expr, "IF(id < 100, 0, id) AS block")
    with similarity.build_trigram_profiles(df, "text", ["id"], ["block"]) as profiles:
        pairs = similarity.find_similar_rows(profiles, "id", 0.55).selectExpr(
            "low.id AS a", "high.id AS b"
        )
    assert Rows.of(pairs).pick("a", "b") == [(0, 1)]
