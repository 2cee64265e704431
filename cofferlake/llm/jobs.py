"""Jobs that run the corpus operators on the ``documents``, ``labels`` and ``embeddings`` tables in a directory.

The jobs output digests instead of large texts and token id arrays, so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    try_element_at,
)

from cofferlake.llm import (
    byte_bpe,
    language,
    line_dedup,
    packing,
    quality,
    sharding,
    simhash,
    vector_search,
)
from cofferlake.llm.documents import sanitise_text
from cofferlake.llm.hard_negatives import build_code_index, mine_hard_negatives
from cofferlake.llm.merkle_manifest import build_manifest, folded_root, leaf_digest
from cofferlake.llm.token_counts import count_tokens
from cofferlake.llm.toxicity import (
    DOCUMENTS_PER_CLASS,
    fit_toxicity_model,
    score_toxicity,
)
from cofferlake.llm.vocabulary import read_vocabulary
from cofferlake.operators.staging import write_scratch_table

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC32 of its id. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_held_out() -> Column:
    """Return whether a document is in the deterministic third held out from language model training."""
    return in_fold(1, 3)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top k other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = vector_search.quantise(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    top_k = vector_search.search(
        vector_search.build_index(vectors),
        vectors.filter(col("id") % query_every == 0),
        k,
    )
    return top_k.withColumnRenamed("id", "vec_id")


def document_shards(
    spark: SparkSession,
    data_dir: str,
    regions: int = 2,
    racks_per_region: int = 2,
    shards_per_rack: int = 2,
) -> DataFrame:
    """Return each document's shard and slot, plus its ``grown_shard`` after adding one shard in a new region."""
    layout = sharding.build_uniform_layout(regions, racks_per_region, shards_per_rack)
    sizes = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(sanitise_text("text")).cast("long") + 1).alias("size"),
        crc32(sanitise_text("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = sharding.shard_for_key(
        col("doc_id"), sharding.with_new_region(layout)
    )["number"].alias("grown_shard")
    assignments = sharding.assign_shards(
        write_scratch_table(sizes)[0], layout, slot_columns=["text_crc32", "size"]
    )
    return assignments.select(
        *sizes.columns, "shard", "slot", grown_shard, "region", "rack"
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Deduplicate lines, keeping each in the last document containing it, and return line counts and text digests."""
    deduplicated = line_dedup.drop_duplicate_lines(
        read_documents(spark, data_dir),
        min_length=min_length,
        min_documents=min_documents,
        keep="last",
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(sanitise_text("text"), 256).alias("kept_sha256"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Round-trip each document through the tokenizer and return digests of its token ids and decoded bytes."""
    vocabulary = read_vocabulary(tokenizer)
    return byte_bpe.decode(
        byte_bpe.encode(read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    return count_tokens(
        read_documents(spark, data_dir), read_vocabulary(tokenizer)
    ).select(
        "doc_id",
        octet_length(sanitise_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PACKING_TOKENIZER,
    end_id: int = END_OF_DOCUMENT,
    window: int = 2048,
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    documents = read_documents(spark, data_dir)
    vocabulary = read_vocabulary(tokenizer)
    return packing.pack_documents(
        documents, vocabulary, end_id, window=window, with_ids=False
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each document's base metrics, whether it passes the filter, and its probability of being high quality."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = quality.assess_quality(
        read_documents(spark, data_dir), threshold=threshold
    )
    return scored.select("doc_id", *metrics, "base_failed", "kept", "quality")


def document_languages(
    spark: SparkSession,
    data_dir: str,
    texts_per_language: int = language.TEXTS_PER_LANGUAGE,
) -> DataFrame:
    """Predict every document's language with a model trained on the documents that aren't held out."""
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out())
    model = language.fit_language_model(
        documents.filter("NOT held_out"), texts_per_language=texts_per_language
    )
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, documents_per_class: int = DOCUMENTS_PER_CLASS
) -> DataFrame:
    """Return each document's toxicity score and offending sentences. A fixed fifth of the labels is held out."""
    documents = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity_model(
        documents,
        labels.filter(~in_fold(0, 5)),
        documents_per_class=documents_per_class,
    )
    scored = score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted", "offending"
    )


def hard_negative_triples(
    embeddings: DataFrame, scale: float = 256, anchor_every: int = 50
) -> DataFrame:
    """Mine positives and hard negatives for each labelled vector whose id is a multiple of ``anchor_every``."""
    vectors = vector_search.quantise(
        embeddings.filter("label IS NOT NULL"), scale, label=col("label")
    )
    return mine_hard_negatives(
        build_code_index(vectors), vectors.filter(col("id") % anchor_every == 0)
    )


def verified_documents(documents: DataFrame, observed_text: Column) -> DataFrame:
    """Build a manifest grouped by language and verify each document's ``observed_text`` against its Merkle root."""
    manifest = build_manifest(documents, MANIFEST_FIELDS, group_column="lang")
    changes = documents.select(
        leaf_digest(MANIFEST_FIELDS).alias("leaf"),
        leaf_digest([*MANIFEST_FIELDS[:-1], observed_text]).alias("new_leaf"),
    )
    computed_root = coalesce(
        try_element_at("version", lit(-1)), folded_root(col("leaf"), col("proof"))
    )
    audited = manifest.audit(changes).withColumn("folded_root", computed_root)
    return audited.selectExpr(
        "id AS doc_id",
        "leaf",
        "subroot",
        "root",
        "sha2(concat_ws('', transform(proof, step -> step.before || step.after)), 256) AS proof_sha256",
        "folded_root",
        "folded_root = root AS verified",
        "coalesce(array_size(version), 0) AS copied_nodes",
    )
