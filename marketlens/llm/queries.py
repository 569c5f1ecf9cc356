"""Predefined corpus reports. Each takes a session and a folder with `documents`, `benchmark` or `embeddings`.

Models, caches and shards are written to a scratch folder that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.functions.sql import aliased_columns
from marketlens.llm import (
    decontamination,
    embeddings,
    katz,
    language,
    minhash,
    mixing,
    shards,
    spans,
)
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.vocabulary import Vocabulary
from marketlens.storage.scratch import create_scratch_folder

LANGUAGE_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"
MODEL_HOLDOUT_FILTER = "crc32(string(doc_id)) % 10 = 0"
SOURCE_WEIGHTS = (5, 2, 1)
TOKEN_LIMIT = 512
# One vocabulary in two formats. The tiktoken ranks have no special tokens, so input text cannot inject an EOS token.
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TRAINING_VOCABULARY = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    report = decontamination.measure_contamination(
        table(spark, folder), table(spark, folder, "benchmark")
    )
    digest_sql = (
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256)"
    )
    summary_columns = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256=digest_sql,
        contaminated="n_hit > 0",
    )
    return report.select("doc_id", "n_words", "n_hit", *summary_columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a classifier trained without the 25% `held_out` split."""
    docs = table(spark, folder)
    predictions = language.identify_languages(
        docs, language.fit(docs.filter(f"NOT {LANGUAGE_HOLDOUT_FILTER}"))
    )
    return predictions.select(
        "doc_id",
        *aliased_columns(held_out=LANGUAGE_HOLDOUT_FILTER),
        "lang_pred",
        "score",
        "rejected",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on three-word shingles."""
    return minhash.near_duplicates(
        table(spark, folder), minhash.MinHash(shingle_words=3, similarity=0.85)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on a 90% split, with a unigram baseline."""
    docs = table(spark, folder)
    model = katz.train(
        docs.filter(f"NOT {MODEL_HOLDOUT_FILTER}"),
        create_scratch_folder(spark, "katz"),
        keep_documents=True,
    )
    return katz.score(
        docs.filter(MODEL_HOLDOUT_FILTER), model, with_training=True
    ).select(
        "doc_id",
        *aliased_columns(held_out=MODEL_HOLDOUT_FILTER),
        "n_tokens",
        "n_known",
        *aliased_columns(
            train_tokens=f"bigint({model.n_tokens})",
            base_score="unigram_log_prob",
            score="log_prob",
        ),
        "perplexity",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate sentence spans from each document and report what was removed."""
    return spans.remove_duplicate_spans(table(spark, folder))


def shard_index(docs: DataFrame, output_folder: str | None = None) -> DataFrame:
    """Write documents as token shards in training order, and return the slot index with the output `folder`."""
    spark = docs.sparkSession
    token_shards = shards.write_shards(
        docs,
        Vocabulary.read(TRAINING_VOCABULARY),
        output_folder or create_scratch_folder(spark, "shards"),
    )
    return token_shards.index(spark).withColumn("folder", lit(token_shards.folder))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and return the slot index."""
    return shard_index(table(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context window of `TOKEN_LIMIT` tokens."""
    counts = count_tokens(
        table(spark, folder),
        Vocabulary.read(COUNTING_VOCABULARY),
        create_scratch_folder(spark, "counts"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        *aliased_columns(over_limit=f"n_tokens > {TOKEN_LIMIT}"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and cluster within its label, using a cosine similarity threshold of 0.93."""
    return embeddings.find_embedding_duplicates(table(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a mixture of 150% of the corpus word count, with source weights cycling through 5, 2 and 1."""
    docs = table(spark, folder)
    return mixing.plan_mixture(docs, mixing.cyclic_source_weights(docs, SOURCE_WEIGHTS))
