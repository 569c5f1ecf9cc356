"""Tests for the built-in reports and the corpus pipeline, using sample and empty tables."""

import math
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketlens.llm import queries, statements
from marketlens.llm.licences import scan_licences
from marketlens.llm.vocabulary import Vocabulary
from marketlens.llm.workspace import stored
from tests.llm.support import frame, split_words
from tests.llm.test_minhash import brute_force_near_duplicates
from tests.support.comparison import assert_same_table, run_sql

REPORTS = (
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.near_duplicate_documents,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.repeated_passages,
    queries.training_shards,
    queries.document_token_counts,
    queries.near_duplicate_embeddings,
    queries.source_mixture,
)
REFERENCE_SQL = {
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION,
    queries.near_duplicate_documents: statements.NEAR_DUPLICATE_DOCUMENTS,
    queries.near_duplicate_embeddings: statements.NEAR_DUPLICATE_EMBEDDINGS,
}
TABLES = ("documents", "benchmark", "embeddings")


def run_all(spark, data_dir: Path) -> dict:
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                REPORTS,
                pool.map(
                    lambda report: report(spark, str(data_dir)).toArrow(), REPORTS
                ),
            )
        )


@pytest.fixture(scope="module")
def results(spark, sample_folder) -> dict:
    return run_all(spark, sample_folder)


@pytest.fixture(scope="module")
def documents(sample_folder) -> dict[int, dict]:
    return index_by_doc_id(pq.read_table(sample_folder / "documents.parquet"))


def index_by_doc_id(table: pa.Table) -> dict[int, dict]:
    return {row["doc_id"]: row for row in table.to_pylist()}


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(report, results, sample_folder):
    assert_same_table(results[report], run_sql(REFERENCE_SQL[report], sample_folder))


def test_language_id_has_high_held_out_accuracy_and_low_rejection_rate(
    results, documents
):
    actual = index_by_doc_id(results[queries.document_languages])
    held_out = [
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert (
        sorted(doc_id for doc_id, row in actual.items() if row["held_out"]) == held_out
    )
    assert sum(
        actual[doc_id]["lang_pred"] == documents[doc_id]["lang"] for doc_id in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row["rejected"] for row in actual.values()) <= 0.01 * len(documents)


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    results, documents
):
    actual = index_by_doc_id(results[queries.language_model_scores])
    tokens = {
        doc_id: [*split_words(row["text"]), " end"] for doc_id, row in documents.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if zlib.crc32(str(doc_id).encode()) % 10
        for token in tokens[doc_id]
    )
    total = counts.total()
    for doc_id, doc_tokens in tokens.items():
        baseline = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in doc_tokens
        )
        expected = [
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            pytest.approx(baseline, rel=1e-12),
        ]
        assert [
            actual[doc_id][name]
            for name in ("n_tokens", "n_known", "train_tokens", "base_score")
        ] == expected
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in actual.values()
            if row["held_out"]
        )
        > 0
    )


def test_shards_contain_all_tokens_plus_one_end_token_per_document(results, documents):
    tokenizer = Tokenizer.from_buffer(
        Vocabulary.read(queries.COUNTING_VOCABULARY).content
    )
    counts = {
        doc_id: len(tokenizer.encode(row["text"])) for doc_id, row in documents.items()
    }
    actual = index_by_doc_id(results[queries.document_token_counts])
    assert all(
        (actual[doc_id]["n_tokens"], actual[doc_id]["over_limit"]) == (n, n > 512)
        for doc_id, n in counts.items()
    )
    assert sum(results[queries.training_shards]["n_tokens"].to_pylist()) == sum(
        counts.values()
    ) + len(counts)


def test_empty_tables_produce_empty_reports_with_same_columns(
    spark, results, sample_folder, tmp_path
):
    for name in TABLES:
        pq.write_table(
            pq.read_table(sample_folder / f"{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    for report, empty in run_all(spark, tmp_path).items():
        assert (
            len(results[report])
            and not len(empty)
            and empty.column_names == results[report].column_names
        )
    assert scan_licences(
        frame(spark, [], "doc_id bigint, path string, text string")
    ).isEmpty()


def test_each_pipeline_stage_outputs_expected_documents(
    spark, documents, sample_folder
):
    contaminated = index_by_doc_id(
        run_sql(
            f"FROM ({statements.BENCHMARK_CONTAMINATION}) WHERE contaminated",
            sample_folder,
        )
    )
    unmodified = index_by_doc_id(
        queries.repeated_passages(spark, str(sample_folder))
        .filter("n_removed_words = 0")
        .toArrow()
    )
    clean_rows = [
        tuple(documents[doc_id].values())
        for doc_id in sorted(unmodified.keys() - contaminated)
    ]
    # Texts too short or repetitive to trigger span deduplication can still be near-duplicates.
    components = brute_force_near_duplicates([row[:2] for row in clean_rows], 5, "0.8")
    clean_rows = [row for row in clean_rows if components[row[0]][2]]
    long_text = max(
        (row[1] for row in clean_rows if row[2] == "en"),
        key=lambda text: len(set(text.split())),
    )
    benchmark_text = pq.read_table(sample_folder / "benchmark.parquet")["text"][
        0
    ].as_py()
    injected_texts = [None, "12345", "Это не один из изученных языков. " * 9]
    injected_texts += [
        long_text,
        f"{long_text} and more",
        f"{long_text[:3000]} {benchmark_text}",
    ]
    injected_rows = [
        (5000 + i, text, None, None, None) for i, text in enumerate(injected_texts)
    ]
    ddl = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df, stage_counts = (
        frame(
            spark,
            [
                *clean_rows,
                *injected_rows,
                clean_rows[0],
                (None, long_text, "en", "src0", 1),
            ],
            ddl,
        ),
        [],
    )
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, str(sample_folder)))
        assert docs_df.dtypes == expected_dtypes
        stage_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    clean_ids = [row[0] for row in clean_rows]
    assert stage_counts[:3] == [
        Counter([*clean_ids, *remaining])
        for remaining in ([5003, 5004, 5005], [5005], [])
    ]
    assert stage_counts[3].keys() < stage_counts[2].keys() and set(
        stage_counts[3].values()
    ) == {1, 2}
    index_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(sample_folder))
    assert {
        doc_id for row in index_df.collect() for doc_id in row.doc_ids
    } == stage_counts[3].keys()
