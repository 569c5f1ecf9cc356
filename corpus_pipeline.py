"""From raw documents to token shards in training order.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema. They drop rows with a null `doc_id`, treat rows with
the same `doc_id` as one document, and return an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import decontamination, language, minhash, mixing
from marketlens.llm.queries import SOURCE_WEIGHTS, shard_index, table
from marketlens.llm.workspace import Workspace
from marketlens.session import build_session


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on documents with a `lang`, and drop texts with no letters or no matching language."""
    return language.drop_rejected(docs, language.fit(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster."""
    return minhash.drop_near_duplicates(docs)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that per-source word counts follow the source weights."""
    return mixing.mix_sources(docs, mixing.cyclic_source_weights(docs, SOURCE_WEIGHTS))


def token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write token shards for all rows, including duplicates, and return the shard index."""
    return shard_index(docs, target)


STAGES = [
    ("language_id", known_languages),
    ("near_dedup", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("source_mixing", mixed_by_source),
    ("token_shards", token_shards),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results as Parquet.

    Shards are written to `target`, which defaults to a temporary directory kept until the application exits.
    """
    *document_stages, (_, output_stage) = STAGES
    docs = table(spark, sf_dir)
    with Workspace() as workspace:
        for _, stage in document_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return output_stage(spark, docs, sf_dir, target)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="new folder for the shards")
    arguments = parser.parse_args()
    print(
        run(
            build_session("corpus pipeline"), arguments.tables, arguments.target
        ).count(),
        "sequences",
    )
