"""Test DataFrame operators against brute-force results, using random data with one hot key."""

import itertools
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pytest

from cofferlake.operators import history, ordered, similarity, staging, temporal
from cofferlake.operators.components import connected_components
from cofferlake.operators.joins import lookup_join, tiled_join
from cofferlake.operators.ordered import (
    Timelines,
    with_running_aggregates,
    with_lag_lead,
)
from cofferlake.operators.rows import first_row_per_key, repeat_rows
from cofferlake.operators.rules import with_assertion
from cofferlake.operators.search import find_substrings
from cofferlake.operators.staging import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    new_scratch_path,
)
from cofferlake.sources import storage
from cofferlake.sources.keyed_table import KeyedTable
from tests.results import Rows, assert_same_rows, sum_plan_metric, get_physical_plan

START = datetime(2026, 1, 1, tzinfo=UTC)


@pytest.fixture
def table(spark):
    def create_df(columns, rows):
        return spark.createDataFrame(
            pa.Table.from_pylist(
                [dict(zip(columns.split(), row, strict=True)) for row in rows]
            )
        )

    return create_df


@pytest.fixture
def events(table):
    """Return events skewed toward one hot key, including tied timestamps, null keys and null values."""
    rng = random.Random(3)
    keys = [0] * 8 + [1, 2, None]
    rows = [
        (
            n,
            rng.choice(keys),
            START + timedelta(seconds=rng.randrange(0, 1800, 5)),
            rng.choice([None, *range(-9, 9)]),
        )
        for n in range(400)
    ]
    return table("n key at value", rows)


@pytest.fixture(params=[100_000, 50], ids=["whole keys", "a sliced key"])
def slice_rows(request, monkeypatch):
    monkeypatch.setattr(ordered, "SLICE_ROWS", request.param)


def test_lag_lead_matches_native_window(events, slice_rows):
    window = "OVER (PARTITION BY key ORDER BY at, n)"
    expected_df = events.selectExpr(
        "n",
        f"lag(value) {window} AS earlier",
        f"lead(value) {window} AS later",
        f"(value > 7) IS TRUE AND count_if(value > 7) {window} = 1 AS is_first",
    )
    options = {
        "before": {"earlier": "value"},
        "after": {"later": "value"},
        "first_where": {"is_first": "value > 7"},
    }
    timelines = Timelines.of(events, ["key"], "at")
    actual_df = timelines.apply(
        events, lambda df: with_lag_lead(df, ["key"], ["at", "n"], **options)
    )
    assert_same_rows(Rows.of(actual_df), Rows.of(expected_df))


@pytest.mark.parametrize(
    "micros_apart", [1, 100_000, 3_600_000_000], ids=["a burst", "steady", "over years"]
)
def test_hot_key_is_split_across_partitions(spark, monkeypatch, micros_apart):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    timestamp_expr = f"timestamp_micros(id * {micros_apart}) AS at"
    skewed_df = session.range(60_000).selectExpr(
        "id div 60000 AS key", timestamp_expr, "id AS value"
    )
    lead_df = Timelines.of(skewed_df, ["key"], "at").apply(
        skewed_df,
        lambda df: with_lag_lead(df, ["key"], ["at"], after={"later": "value"}),
    )
    for result_df in (
        lead_df.selectExpr("later AS value"),
        with_running_aggregates(skewed_df, ["key"], "at", "sum", ["value"]),
    ):
        partition_ids = Rows.of(
            result_df.selectExpr("spark_partition_id() AS task", "value")
        ).pick("task")
        assert max(Counter(partition_ids).values()) < len(partition_ids) / 4


def test_history_uses_one_shuffle_and_key_slicing_preserves_results(
    events, monkeypatch
):
    change_log_df = events.selectExpr(
        "key",
        "at AS updated_at",
        "string(n) AS batch_id",
        "value <=> 0 AS is_deleted",
        "value > 5 AS state",
        "n % 3 AS balance",
        "transform(sequence(0, n % 4), i -> named_struct('number', i div 2, 'paid', value > 6)) AS parts",
    )

    def build_histories():
        element_history_df = history.build_element_history(
            change_log_df, ["key"], "parts", ["number"]
        )
        return (
            history.versions(change_log_df.drop("parts"), ["key"], ["balance"]),
            element_history_df,
        )

    unsliced_dfs = build_histories()
    assert [get_physical_plan(df).count("Exchange ") for df in unsliced_dfs] == [1, 1]
    monkeypatch.setattr(ordered, "SLICE_ROWS", 50)
    for sliced_df, expected_df in zip(build_histories(), unsliced_dfs, strict=True):
        assert "_slice" in get_physical_plan(sliced_df)
        assert_same_rows(Rows.of(sliced_df), Rows.of(expected_df))


@pytest.mark.parametrize(
    ("combine", "strictly_before"), [("sum", False), ("sum", True), ("max", False)]
)
def test_running_aggregates_match_native_window(
    events, slice_rows, combine, strictly_before
):
    frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {int(strictly_before)} PRECEDING"
    expected_df = events.selectExpr(
        "n",
        f"{combine}(value) OVER (PARTITION BY key ORDER BY unix_micros(at) {frame}) AS value",
    )
    assert_same_rows(
        Rows.of(
            with_running_aggregates(
                events, ["key"], "at", combine, ["value"], strictly_before
            )
        ),
        Rows.of(expected_df),
    )


@pytest.mark.parametrize("strictly_before", [False, True])
def test_skewed_timestamp_is_split_across_partitions(
    spark, monkeypatch, strictly_before
):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 250)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    second_expr = "CASE WHEN id < 1000 THEN NULL WHEN id < 1005 THEN 1 WHEN id < 1012 THEN 3 ELSE 2 END AS second"
    df = session.range(31_012).selectExpr(
        "id div 40000 AS key", "id", second_expr, "1 AS seen"
    )
    timestamped_df = df.selectExpr("*", "timestamp_seconds(second) AS at")
    running_counts_df = with_running_aggregates(
        timestamped_df, ["key"], "at", "sum", ["seen"], strictly_before
    )
    rows = running_counts_df.selectExpr(
        "spark_partition_id() AS task", "second", "seen"
    ).collect()
    expected_counts = (
        (1_000, 1_005, 31_005) if strictly_before else (1_005, 31_005, 31_012)
    )
    assert Counter((row.second, row.seen) for row in rows) == {
        (None, 1_000): 1_000,
        (1, expected_counts[0]): 5,
        (2, expected_counts[1]): 30_000,
        (3, expected_counts[2]): 7,
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_long_history_lookup_avoids_join_and_matches_interval_join(table, events):
    def ts(seconds):
        return START + timedelta(seconds=seconds)

    intervals = [
        (0, ts(10 * n), ts(10 * n + (10 if n % 3 else 5)), n)
        for n in range(2, temporal.MAX_SCANNED_VERSIONS + 9)
    ]
    versions_df = table(
        "key valid_from valid_to label", [*intervals, (1, ts(0), ts(900), -1)]
    )
    resolved_df = temporal.VersionIndex.of(versions_df, "key").resolve(events, "at")
    assert "Join" not in get_physical_plan(resolved_df)
    assert_same_rows(
        Rows.of(resolved_df),
        Rows.of(temporal.interval_join(events, versions_df, "key", "at")),
    )


def test_first_row_per_key_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    assert "row_number(), 1, Partial" in get_physical_plan(
        first_row_per_key(df, ["key"], "id")
    )


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = session.range(20_000, numPartitions=4).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "id AS amount"
    )
    dimension_df = first_row_per_key(
        session.range(100).selectExpr("id div 2 AS key", "id AS label"),
        ["key"],
        "label",
    )

    def uses_skew_join(joined_df):
        totals_df = joined_df.groupBy("key", "label").sum("amount")
        totals_df.collect()
        return "skew=true" in get_physical_plan(totals_df)

    assert uses_skew_join(lookup_join(facts_df, dimension_df, "key"))
    assert not uses_skew_join(facts_df.join(dimension_df, "key", "left"))


def test_broadcast_if_small_respects_row_count_threshold(spark):
    def get_join_plan(row_count):
        return get_physical_plan(
            spark.range(10**9).join(broadcast_if_small(spark.range(5), row_count), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(MAX_BROADCAST_ROWS)
    assert "SortMergeJoin" in get_join_plan(MAX_BROADCAST_ROWS + 1)


def test_tiled_join_returns_each_matching_pair_once(table):
    left = [(n % 7 // 5, n) for n in range(40)]
    right = [(n % 9 // 8, n) for n in range(45)]
    joined_df = tiled_join(
        table("key a", left), table("key b", right), "key", "b", tile_rows=6
    )
    assert "_tile" in get_physical_plan(joined_df)
    assert Rows.of(joined_df).pick("a", "b") == [
        (a, b) for key_a, a in left for key_b, b in right if key_a == key_b
    ]


def test_repeat_rows_across_chunk_boundaries(table):
    repeated_df = repeat_rows(
        table("name times", [("never", 0), ("once", 1), ("often", 131_073)]), "times"
    )
    assert Rows.of(repeated_df.groupBy("name").count()).pick("name", "count") == [
        ("often", 131_073),
        ("once", 1),
    ]


def jaccard(left, right):
    a, b = (
        {f"  {text} "[i : i + 3] for i in range(len(text) + 1)}
        for text in (left, right)
    )
    return len(a & b) / len(a | b)


@pytest.fixture
def texts():
    """Return random strings from empty to long, with exact, mistyped, truncated and extended copies."""
    rng = random.Random(4)
    samples = ["", "", "a", "ab"]
    for length in (2, 3, 6, 12, 20, 30, 38, 41, 45, 70, 75, 200):
        chars = rng.choices("abcdefghij😀 ", k=length)
        for _ in range(6):
            samples.append("".join(chars))
            offset = rng.randrange(len(chars) + 1)
            chars[offset : offset + rng.randrange(2 + length // 8)] = rng.choices(
                "abcxyz", k=rng.randrange(3)
            )
    return samples


@pytest.mark.parametrize("threshold", [0.2, 0.55, 0.8])
def test_find_similar_rows_matches_brute_force_jaccard(table, texts, threshold):
    with similarity.build_trigram_profiles(
        table("id text", enumerate(texts)), "text", ["id"]
    ) as profiles:
        similar_df = similarity.find_similar_rows(profiles, "id", threshold)
    pairs_df = similar_df.selectExpr("low.id AS a", "high.id AS b", "similarity")
    scored_pairs = (
        (a, b, jaccard(texts[a], texts[b]))
        for a, b in itertools.combinations(range(len(texts)), 2)
    )
    assert Rows.of(pairs_df).pick("a", "b", "similarity") == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]


@pytest.mark.parametrize(
    "small_block", [20, 100], ids=["one crowded block", "small blocks only"]
)
def test_similar_pairs_are_independent_of_block_size_threshold(
    table, texts, monkeypatch, small_block
):
    monkeypatch.setattr(similarity, "SMALL_BLOCK_ROWS", small_block)
    blocks = [{0: "few", 1: None}.get(i // 2 % 5, "many") for i in range(len(texts))]
    df = table("id text block", zip(range(len(texts)), texts, blocks, strict=True))
    with similarity.build_trigram_profiles(df, "text", ["id"], ["block"]) as profiles:
        pairs_df = similarity.find_similar_rows(profiles, "id", 0.4).selectExpr(
            "low.id AS a", "high.id AS b", "similarity"
        )
    candidates = (
        pair
        for pair in itertools.combinations(range(len(texts)), 2)
        if blocks[pair[0]] == blocks[pair[1]]
    )
    expected = [
        (a, b, score)
        for a, b in candidates
        if (score := jaccard(texts[a], texts[b])) >= 0.4
    ]
    assert Rows.of(pairs_df).pick("a", "b", "similarity") == expected
    assert {blocks[a] for a, _, score in expected if score < 1} == {"few", "many", None}


def test_connected_components_handles_long_chains_and_stars(table):
    chain = list(range(20_000))
    star = list(range(30_000, 31_000))
    pair = [40_000, 40_001]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    labels = Rows.of(connected_components(table("a b", edges)))
    assert sorted(
        labels.pick("node", component=label) for label in set(labels.pick("component"))
    ) == [chain, star, pair]


@pytest.mark.parametrize("broadcast_rows", [MAX_BROADCAST_ROWS, 0])
def test_substring_search_finds_every_occurrence(table, monkeypatch, broadcast_rows):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    patterns = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(60)}
    )
    documents = [
        None,
        "",
        *("".join(rng.choices("abé", k=rng.randrange(40))) for _ in range(30)),
    ]
    matches_df = find_substrings(
        table("id text", enumerate(documents)),
        table("found needle", zip(patterns, patterns, strict=True)),
        4,
    )
    expected = [
        (text_id, pattern)
        for text_id, text in enumerate(documents)
        for pattern in patterns
        for start in range(len(text or ""))
        if len(pattern.encode()) >= 4 and text.startswith(pattern, start)
    ]
    assert Counter(Rows.of(matches_df).pick("id", "found")) == Counter(expected)


def test_non_broadcast_search_shuffles_less_than_twice_the_text_size(
    spark, table, monkeypatch
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(7)
    documents = [rng.randbytes(140).hex() for _ in range(2_000)] + [
        rng.randbytes(6_000).hex()
    ]
    patterns = [rng.randbytes(10).hex() for _ in range(2_000)] + [
        documents[0][9:30],
        documents[-1][1_000:11_000],
    ]
    matches_df = find_substrings(
        table("id text", enumerate(documents)),
        table("found needle", enumerate(patterns)),
        6,
    )
    assert Rows.of(matches_df).pick("id", "found", "needle_bytes") == [
        (0, 2_000, 21),
        (2_000, 2_001, 10_000),
    ]
    assert sum_plan_metric(matches_df, "shuffleBytesWritten") < 2 * sum(
        map(len, documents)
    )


def test_keyed_table_upserts_and_ignores_replayed_and_incomplete_loads(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        ["key"],
        {"key": "BIGINT", "value": "STRING"},
        loads_per_snapshot=3,
    )
    assert keyed_table.read().count() == 0
    keyed_table.upsert(table("key value", [(1, "a"), (1, "b"), (2, "c")]))
    keyed_table.upsert(table("key value", [(1, "d")]))
    table("key value", [(2, "half-written")]).write.options(
        **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ).parquet(f"{tmp_path}/load-{2:012d}-changes")
    assert Rows.of(keyed_table.read()).pick("value") == ["c", "d"]
    keyed_table.upsert(table("key value", [(1, "e"), (3, "f")]))
    keyed_table.upsert(table("key value", [(1, "replayed")]), load=1)
    keyed_table.upsert(table("key value", [(3, "g")]))
    assert storage.children(spark, str(tmp_path))[-1].endswith("snapshot")
    assert Rows.of(keyed_table.read()).pick("value") == ["c", "e", "g"]
    assert Rows.of(keyed_table.read(before=3)).pick("value") == ["c", "e", "f"]


def test_with_assertion_fails_query_on_violation(spark):
    assert with_assertion(spark.range(3), "id < 3", "too large").count() == 3
    with pytest.raises(Exception, match="too large"):
        with_assertion(spark.range(3), "nullif(id, 2) < 3", "too large").count()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "work")
    assert new_scratch_path(spark, "work") != new_scratch_path(spark, "work")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_lookup_join_matches_keys_of_different_integer_types(spark):
    assert (
        lookup_join(
            spark.range(5), spark.range(3).selectExpr("int(id) AS id"), "id", "inner"
        ).count()
        == 3
    )
