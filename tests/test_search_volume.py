"""Test that substring search avoids shuffling the input texts. All values are synthetic."""

from cofferlake.operators import staging
from cofferlake.operators.search import find_substrings
from tests.results import Rows, sum_plan_metric


def test_texts_are_not_shuffled_when_prefixes_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 100)
    texts_df = spark.range(50_000).selectExpr(
        "id", "IF(id = 7, 'see ' || md5('3'), 'card settlement') AS text"
    )
    patterns_df = spark.range(500).selectExpr(
        "id AS found", "md5(string(id)) AS needle"
    )
    matches_df = find_substrings(texts_df, patterns_df, 6)
    assert Rows.of(matches_df).pick("id", "found") == [(7, 3)]
    assert sum_plan_metric(matches_df, "shuffleRecordsWritten") < 5_000
