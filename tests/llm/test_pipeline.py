from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

import corpus_pipeline
from cofferlake.operators.staging import write_scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    make_documents_with_conflicts,
    make_documents,
    conflicting_columns_preserved,
)

BANNER = "Accept all of our made-up cookies to go on"


@pytest.fixture(scope="module")
def prose(sample):
    """Return (text, language) pairs for long, clean sample documents, each flattened to one line."""
    long_docs = (
        document for document in sample if len(set(document["text"].split())) > 900
    )
    clean_docs = {
        document["text"][-60:]: document
        for document in long_docs
        if set("#|!").isdisjoint(document["text"])
    }
    return [
        (document["text"].replace("\n", " "), document["lang"])
        for document in clean_docs.values()
    ]


def test_each_stage_processes_previous_stage_output(spark, prose):
    texts, labels = map(list, zip(*prose))
    for i in range(3):
        texts[i] += f"\n{BANNER}"
    injected = {
        100: texts[3] + " more",
        101: texts[4].replace(" ", "$$$ "),
        102: None,
        103: EDGE_CASE_TEXTS[-1],
        5: texts[5],
    }
    ids = [*range(len(texts)), *injected]
    docs = make_documents_with_conflicts(
        spark, [*texts, *injected.values()], ids, lang=labels + [None] * len(injected)
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    dropped_ids, expected_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, _ = write_scratch_table(stage(spark, docs, ""))
        rows = docs.collect()
        dropped_ids.append(set(ids) - set(ids := [row.doc_id for row in rows]))
        assert docs.dtypes == expected_dtypes and conflicting_columns_preserved(rows)
    assert dropped_ids == [{101, 102, 103}, set(), set(), {100}]
    assert sorted(ids) == list(range(len(texts)))
    assert [row.doc_id for row in rows if BANNER in row.text] == [2]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_language_filter_drops_ambiguous_and_undetermined_texts(spark):
    texts = ["aaa", "bbb", "aaa bbb", "1 2 3"] * 10
    labels = ["x", "y", None, None] * 10
    filtered_df = corpus_pipeline.filter_language(
        spark, make_documents(spark, texts, lang=labels), ""
    )
    assert collect_multiset(filtered_df, "text") == {("aaa",): 10, ("bbb",): 10}
    single_lang_df = corpus_pipeline.filter_language(
        spark, make_documents(spark, texts, lang=labels), "", languages=["y"]
    )
    assert collect_multiset(single_lang_df, "text") == {("bbb",): 10}


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.filter_language, {2: 2, 3: 1, None: 1}),
        (corpus_pipeline.deduplicate_lines, {0: 1, 1: 1, 2: 2, 3: 1, None: 1}),
        (corpus_pipeline.deduplicate_documents, {0: 1, 2: 1, 3: 1}),
        (corpus_pipeline.pack, {0: 1, 1: 1, 2: 2, 3: 1, None: 1}),
    ],
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, stage, kept):
    texts = [None, "", "one", "one", EDGE_CASE_TEXTS[-1], "one"]
    ids = [0, 1, 2, 2, 3, None]
    docs = make_documents_with_conflicts(
        spark, texts, ids, lang=[None, "x", "x", "x", None, "x"], length=texts
    )
    result = stage(spark, docs.withColumn("n_chars", lit(None).cast("long")), "")
    per_document_df = (
        result.filter("start = 0") if stage is corpus_pipeline.pack else result
    )
    assert {
        doc_id: count
        for (doc_id,), count in collect_multiset(per_document_df, "doc_id").items()
    } == kept


def test_pipeline_runs_end_to_end_and_cleans_up_intermediate_tables(spark, sample_dir):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    pieces = corpus_pipeline.run(spark, str(sample_dir / "sf0.001"))
    assert {
        path.parent.name.split("-")[0]
        for path in set(scratch_dir.rglob("*.parquet")) - existing_files
    } == {"packing"}
    doc_totals = (
        pieces.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("packed"))
        .collect()
    )
    assert 120 < len(doc_totals) < 200 and all(
        row.packed == row.doc_tokens for row in doc_totals
    )


def test_output_is_empty_when_all_documents_are_rejected(spark, tmp_path):
    docs = make_documents(spark, [None, ""], lang=[None, "en"]).withColumn(
        "n_chars", lit(0).cast("long")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
