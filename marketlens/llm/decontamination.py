"""Benchmark decontamination using a prefix-filtered set similarity join.

Each benchmark item is split into overlapping windows, and each window into word shingles. A passage that
contains enough of a window's shingles must contain one of its rarest few (the prefix), so only those are joined
with the documents. Length and positional filters then prune the candidate passages, which are verified by
exact word comparison. Hashes are used only for candidate generation.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, row_number

from marketlens.functions.sql import exprs, literal, aliased_columns
from marketlens.llm.bloom import BloomFilter
from marketlens.llm.documents import texts_by_id, exclude_documents
from marketlens.llm.tasks import Columns, map_texts
from marketlens.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    ASCII_PUNCTUATION_AND_SPACE,
    TokenizedTexts,
)
from marketlens.llm.workspace import Workspace, stored


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching document passages against benchmark items.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A passage of the
    same length matches if it contains at least the fraction `containment` of the window's shingles, each shifted
    by no more than the number of shingles allowed to be missing. A containment of 1 requires a word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.containment <= 1
            or min(self.window_words, self.shingle_words) < 1
        ):
            raise ValueError(
                "containment must lie in (0, 1], and windows and shingles need a word"
            )


def _tokenise(lowercase_expr: str) -> str:
    return (
        f"regexp_extract_all({lowercase_expr}, {literal(ALPHANUMERIC_WORD_PATTERN)}, 0)"
    )


def _item_windows(items: DataFrame, size: int) -> DataFrame:
    lowercase_expr = f"translate(string(text), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    tokenised = items.selectExpr(
        "item_id", f"{_tokenise(lowercase_expr)} AS words"
    ).filter("size(words) > 0")
    starts_expr = f"sequence(1, greatest(1, size(words) - {size - 1}))"
    windows_expr = f"transform({starts_expr}, start -> array_join(slice(words, start, {size}), ' '))"
    return tokenised.selectExpr(
        "item_id", f"explode({windows_expr}) AS window"
    ).distinct()


def _locate_shingles(
    words: TokenizedTexts, widths: list[int], bloom_filter: BloomFilter | None = None
) -> tuple[np.ndarray, ...]:
    """Return the hash, width, text index and first-word index of each complete shingle of the given widths.

    If `bloom_filter` is given, only shingles that pass it are returned.
    """
    parts = [np.empty((3, 0), np.int64)]
    for width in widths:
        hashes = words.shingles(width)
        word_idx = np.flatnonzero(
            (words.remaining >= width)
            & (bloom_filter.may_hold(hashes) if bloom_filter else True)
        )
        parts.append([hashes[word_idx], np.full_like(word_idx, width), word_idx])
    hashes, width, word_idx = np.concatenate(parts, axis=1)
    return hashes, width, np.searchsorted(words.bounds, word_idx, "right") - 1, word_idx


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle of each distinct window.

    A window shorter than `shingle_words` produces a single, shorter shingle.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"].to_pylist(), ASCII_PUNCTUATION_AND_SPACE)
        width_per_text = np.minimum(words.counts, shingle_words)
        locations = _locate_shingles(words, np.unique(width_per_text).tolist())
        hashes, width, text_idx, word_idx = (
            values[locations[1] == width_per_text[locations[2]]] for values in locations
        )
        return {
            "window": batch["text"].take(text_idx),
            "length": words.counts[text_idx],
            "width": width,
            "offset": word_idx - words.bounds[text_idx],
            "shingle": hashes,
        }

    distinct_windows = windows.selectExpr("window AS text").distinct()
    return map_texts(
        distinct_windows,
        extract_shingles,
        "window string, length int, width int, offset int, shingle bigint",
    )


def _count_corpus_shingles(
    texts: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Count occurrences of the shingles across the corpus, pre-aggregating each batch before the shuffle."""
    bloom_filter = BloomFilter.of(shingles, "shingle")

    def count_shingles(batch: pa.RecordBatch) -> Columns:
        hashes = _locate_shingles(
            TokenizedTexts(batch["text"].to_pylist(), ASCII_PUNCTUATION_AND_SPACE),
            widths,
            bloom_filter,
        )[0]
        return dict(
            zip(("shingle", "in_corpus"), np.unique(hashes, return_counts=True))
        )

    partial_counts = map_texts(
        texts.select("text"), count_shingles, "shingle bigint, in_corpus bigint"
    )
    return partial_counts.groupBy("shingle").agg(
        *aliased_columns(in_corpus="sum(in_corpus)")
    )


def _select_prefix_shingles(
    shingles: DataFrame,
    texts: DataFrame,
    widths: list[int],
    config: OverlapConfig,
    workspace: Workspace,
) -> DataFrame:
    """Select each window's `slack` + 1 rarest shingles, where `slack` is the number a matching passage may lack."""
    window_counts = shingles.groupBy("shingle").agg(
        *aliased_columns(in_windows="count(*)")
    )
    frequencies = workspace.store(
        window_counts.join(
            _count_corpus_shingles(texts, shingles, widths), "shingle", "left"
        )
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("in_corpus"), "in_windows", "offset"
    )
    slack_expr = f"int(length - width + 1 - ceil((length - width + 1) * {config.containment:.9f}))"
    ranked = shingles.join(frequencies, "shingle").withColumn(
        "rank", row_number().over(rarest_first)
    )
    return (
        ranked.withColumns(exprs(slack=slack_expr))
        .filter("rank <= slack + 1")
        .drop("rank", "in_corpus", "in_windows")
    )


def _find_prefix_occurrences(
    texts: DataFrame, prefixes: DataFrame, widths: list[int], context_words: int
) -> DataFrame:
    """Find candidate positions of prefix shingles, each with an `excerpt` of up to `context_words` on either side."""
    bloom_filter = BloomFilter.of(prefixes, "shingle")

    def find_occurrences(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"].to_pylist(), ASCII_PUNCTUATION_AND_SPACE)
        hashes, _, text_idx, word_idx = _locate_shingles(words, widths, bloom_filter)
        first = np.maximum(word_idx - context_words, words.bounds[text_idx])
        last = np.minimum(word_idx + context_words, words.bounds[text_idx + 1] - 1)
        return {
            "doc_id": batch["doc_id"].take(text_idx),
            "n_words": words.counts[text_idx],
            "shingle": hashes,
            "position": word_idx - words.bounds[text_idx],
            "excerpt_start": first - words.bounds[text_idx],
            "excerpt": [
                words.data[start:end]
                for start, end in zip(words.starts[first], words.ends[last])
            ],
        }

    schema = "doc_id bigint, n_words int, shingle bigint, position int, excerpt_start int, excerpt binary"
    return map_texts(texts, find_occurrences, schema)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the passages that pass the length and positional filters and meet the containment threshold."""
    bounds = exprs(
        earliest="greatest(position - offset - slack, position + width - length, 0)",
        latest="least(position - offset + slack, position, n_words - length)",
    )
    in_bounds = candidates.withColumns(bounds).filter(
        "n_words >= length AND earliest <= latest"
    )
    passages = in_bounds.selectExpr(
        "*", "explode(sequence(earliest, latest)) AS start"
    ).withColumns(
        exprs(
            wanted="split(window, ' ')",
            passage=f"slice({_tokenise('string(excerpt)')}, start - excerpt_start + 1, length)",
        )
    )
    positions_expr = "sequence(greatest(1, place - slack), least(size(passage) - width + 1, place + slack))"
    has_match_expr = f"exists({positions_expr}, near -> slice(passage, near, width) = slice(wanted, place, width))"
    match_count_expr = f"size(filter(sequence(1, size(wanted) - width + 1), place -> {has_match_expr}))"
    matches = passages.withColumns(exprs(held=match_count_expr)).filter(
        "held + slack > length - width"
    )
    return matches.selectExpr(
        "doc_id",
        "window",
        "start",
        "start + length AS end",
        "held / (length - width + 1) AS containment",
    ).distinct()


def find_passages(
    docs: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find every document passage that matches a window of a benchmark item (`item_id`, `text`).

    Returns `doc_id`, `item_id`, `window`, the word offsets `start` and `end` (exclusive), and `containment`.
    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Items and texts that are
    null or contain no words never match. Items with duplicate or null ids are all included.
    Documents are deduplicated by id and those with a null id are dropped. Other columns are ignored,
    and empty input returns no rows.
    """
    return _find_passages(texts_by_id(docs), items, config)


def _find_passages(
    texts: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    with Workspace() as workspace:
        windows = workspace.store(_item_windows(items, config.window_words))
        shingles = workspace.store(_window_shingles(windows, config.shingle_words))
        widths, max_length = shingles.selectExpr(
            "collect_set(width)", "coalesce(max(length), 1)"
        ).first()
        prefixes = workspace.store(
            _select_prefix_shingles(shingles, texts, widths, config, workspace)
        )
        matches = workspace.store(
            _verify_candidates(
                _find_prefix_occurrences(texts, prefixes, widths, max_length - 1).join(
                    prefixes, "shingle"
                )
            )
        )
        passages = matches.join(windows, "window")
        return stored(
            passages.select(
                "doc_id", "item_id", "window", "start", "end", "containment"
            )
        )


def measure_contamination(
    docs: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words in matching passages) and the sorted `item_ids` per document.

    Input rows are handled as in `find_passages`. Items with a null id count towards `n_hit` but are omitted
    from `item_ids`.
    """
    texts = texts_by_id(docs)
    passages = _find_passages(texts, items, config)
    spans = passages.groupBy("doc_id", "start").agg(*aliased_columns(end="max(end)"))
    prev_max_end_expr = "max(end) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    added_coverage = spans.selectExpr(
        "doc_id", f"greatest(0, end - greatest(start, {prev_max_end_expr})) AS added"
    )
    hit_counts = added_coverage.groupBy("doc_id").agg(
        *aliased_columns(n_hit="sum(added)")
    )
    matched_items = passages.groupBy("doc_id").agg(
        *aliased_columns(item_ids="sort_array(collect_set(item_id))")
    )

    def count_words(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"].to_pylist(), ASCII_PUNCTUATION_AND_SPACE)
        return {"doc_id": batch["doc_id"], "n_words": words.counts}

    word_counts = map_texts(texts, count_words, "doc_id bigint, n_words bigint")
    joined = word_counts.join(hit_counts, "doc_id", "left").join(
        matched_items, "doc_id", "left"
    )
    return joined.withColumns(
        exprs(n_hit="coalesce(n_hit, 0)", item_ids="coalesce(item_ids, array())")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents with a passage that matches any benchmark item, preserving all input columns."""
    return exclude_documents(
        docs, stored(find_passages(docs, items, config).select("doc_id").distinct())
    )
