"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input columns, whatever
their names. Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from cofferlake.llm import jobs, language, line_dedup, packing, quality, simhash
from cofferlake.llm.documents import unwrap_rows, wrap_rows
from cofferlake.llm.vocabulary import read_vocabulary
from cofferlake.operators.staging import new_scratch_path, temporary_tables
from cofferlake.sources import storage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rule or have a junk probability above 50%.

    Null and empty texts are dropped. Duplicate rows get the same result, and IDs and other columns may be null.
    """
    return quality.filter_by_quality(docs)


def filter_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop documents whose language is undetermined, ambiguous or not in ``languages`` (if given).

    The model is trained on labelled documents outside the holdout set, and the filter uses its prediction rather
    than the label. Null texts, empty texts and ties between languages are dropped; duplicate rows get the same result.
    If there are no labels and ``languages`` is None, only texts that contain no letters are dropped.
    """
    model = language.fit_language_model(docs.filter(~jobs.is_held_out()))
    if not model.languages and languages is None:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language.filter_by_language(docs, model, languages=languages)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in the last document containing it, and recompute ``n_chars`` for changed texts.

    No rows are dropped, and null or empty texts are unchanged. Rows sharing an ID (even null) count as one document.
    """
    deduplicated = line_dedup.drop_duplicate_lines(
        wrap_rows(docs, col("doc_id"), col("text")), keep="last"
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    return unwrap_rows(deduplicated, text=col("text"), n_chars=n_chars)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID (nulls last) in each cluster of near-duplicates.

    Null and empty texts form one cluster. Duplicate rows are reduced to one, and ties on ID are broken by hash.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack their chunks, each with its token IDs and their checksum, into 2048-token sequences.

    Every row is packed, including duplicates and rows with a null ID. A null or empty text yields only the
    end-of-document token. Equal-length chunks are ordered deterministically by hash. Only the ID and text are read.
    """
    return packing.pack_documents(
        docs, read_vocabulary(jobs.PACKING_TOKENIZER), jobs.END_OF_DOCUMENT
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping every language unless ``languages`` is given.

    Each stage's output is materialised to shared storage. The stage's temporary tables and the previous
    stage's output are then deleted, so only the packed chunks remain after a run.
    """
    docs = jobs.read_documents(spark, sf_dir)
    root = new_scratch_path(spark, "corpus")
    previous_dir = None
    for name, stage in STAGES:
        run_stage = (
            partial(stage, languages=languages) if stage is filter_language else stage
        )
        with temporary_tables(spark):
            docs = storage.materialise_table(
                run_stage(spark, docs, sf_dir),
                output_dir := storage.new_folder_path(root, name),
            )
        if previous_dir:
            storage.remove_own_folder(spark, previous_dir)
        previous_dir = output_dir
    return docs
