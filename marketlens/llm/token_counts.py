"""Count tokens with a persistent cache to avoid re-encoding the same content with the same tokenizer."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.sql import exprs, aliased_columns
from marketlens.llm.documents import texts_by_id
from marketlens.llm.tasks import map_rows
from marketlens.llm.vocabulary import Vocabulary
from marketlens.llm.workspace import Workspace, stored
from marketlens.operators.frames import literal_rows
from marketlens.storage import files

CACHE_ENTRY_SCHEMA = "digest binary, n_tokens bigint"


@dataclass(frozen=True)
class TokenCountCache:
    """Token counts keyed by content SHA-256, stored as Parquet and partitioned by tokenizer version."""

    spark: SparkSession
    folder: str

    def counts(self, version: str) -> DataFrame:
        """Read the cached counts, deduplicated by digest in case multiple runs appended the same entry."""
        if not files.exists(self.spark, self._partition(version)):
            return literal_rows(self.spark, [], CACHE_ENTRY_SCHEMA)
        entries = self.spark.read.schema(CACHE_ENTRY_SCHEMA).parquet(
            self._partition(version)
        )
        return entries.groupBy("digest").agg(*aliased_columns(n_tokens="min(n_tokens)"))

    def append(self, version: str, counts: DataFrame) -> None:
        if not counts.isEmpty():
            counts.hint("rebalance").write.mode("append").parquet(
                self._partition(version)
            )

    def _partition(self, version: str) -> str:
        return f"{self.folder}/tokenizer={version}"


def _compute_token_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_partition_tokens(rows: Iterator[dict]) -> Iterator[tuple]:
        get_encoder = cache(vocabulary.encoder)
        return (
            (
                row["digest"],
                len(get_encoder().encode(row["text"])) // get_encoder().width,
            )
            for row in rows
        )

    return map_rows(texts, count_partition_tokens, CACHE_ENTRY_SCHEMA)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_folder: str,
    normalised_text_sql: str = "text",
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` (UTF-8), `n_tokens` and whether the count was already `cached`.

    Each distinct cache miss is encoded once, in full, and its count is appended to the cache. The content to
    encode is the SQL expression `normalised_text_sql`, with null treated as empty text and invalid UTF-8
    replaced; the default expression does not affect counts. A failed run leaves the cache valid.

    Rows are deduplicated by id, null ids are dropped and other columns are ignored. Empty input returns no rows.
    """
    content_sql = f"make_valid_utf8(coalesce({normalised_text_sql}, ''))"
    texts = texts_by_id(docs).select(
        "doc_id",
        *aliased_columns(
            n_bytes="bigint(coalesce(octet_length(text), 0))", text=content_sql
        ),
    )
    count_cache = TokenCountCache(docs.sparkSession, cache_folder)
    version = vocabulary.version
    with Workspace() as workspace:
        doc_digests = workspace.store(
            texts.selectExpr("doc_id", "n_bytes", "unhex(sha2(text, 256)) AS digest")
        )
        distinct_digests = doc_digests.groupBy("digest").agg(
            *aliased_columns(doc_id="min(doc_id)")
        )
        cache_lookup = workspace.store(
            distinct_digests.join(count_cache.counts(version), "digest", "left")
        )
        # Join on id rather than digest to avoid skew from heavily duplicated texts.
        cache_misses = texts.join(
            cache_lookup.filter("n_tokens IS NULL").select("doc_id", "digest"), "doc_id"
        )
        new_counts = workspace.store(
            _compute_token_counts(cache_misses.select("digest", "text"), vocabulary)
        )
        count_cache.append(version, new_counts)
        cache_hits = cache_lookup.filter("n_tokens IS NOT NULL").selectExpr(
            "digest", "n_tokens", "true AS cached"
        )
        all_counts = cache_hits.unionByName(
            new_counts.withColumns(exprs(cached="false"))
        )
        return stored(
            doc_digests.join(all_counts, "digest").select(
                "doc_id", "n_bytes", "n_tokens", "cached"
            )
        )
