"""Deduplicate spans of consecutive sentences across a corpus.

Every span is hashed and joined to the first occurrence of its hash, which is the earliest position in the
document with the smallest id. All later occurrences are removed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlens.functions.sql import call, exprs, literal, aliased_columns, struct
from marketlens.llm.documents import texts_by_id
from marketlens.llm.words import WHITESPACE_DELIMITED_WORD_PATTERN
from marketlens.llm.workspace import Workspace, stored

# A sentence ends at a newline, a CJK terminator, or [.!?] before whitespace, and includes any closing quotes
# and trailing whitespace. The split is lossless: concatenating the sentences reproduces the text.
_CLOSING_PUNCTUATION = r"""["')\]»”’]*+"""
SENTENCE_PATTERN = rf"(?!\z)(?:[^.!?。！？\n]++|[.!?](?!{_CLOSING_PUNCTUATION}\s))*+(?:(?:\n|[.!?。！？]{_CLOSING_PUNCTUATION})\s*+)?"


@dataclass(frozen=True)
class SpanConfig:
    """Defines a span as `sentences` consecutive sentences, or fewer if they contain at least `min_words` words.

    Span comparison ignores case and spacing. Setting `min_words` to 0 disables the shorter spans.
    """

    sentences: int = 3
    min_words: int = 20


def split_sentences_sql(text_sql: str) -> str:
    return f"regexp_extract_all({text_sql}, {literal(SENTENCE_PATTERN)}, 0)"


def _hash_spans(texts: DataFrame, config: SpanConfig) -> DataFrame:
    """Return one row per span, with its sentence range [`start`, `end`) and a 128-bit hash in `high` and `low`."""
    words_sql = f"transform({split_sentences_sql('lower(text)')}, each -> regexp_extract_all(each, {literal(WHITESPACE_DELIMITED_WORD_PATTERN)}, 0))"
    sentence_hashes_sql = f"transform({words_sql}, words -> {struct(hash='xxhash64(words)', size='size(words)')})"

    def build_spans_sql(width: int) -> str:
        hash_args = ", ".join(
            f"sentences[start + {offset}].hash" for offset in range(width)
        )
        word_count_sql = " + ".join(
            f"get(sentences, start + {offset}).size" for offset in range(width)
        )
        min_words = 0 if width == config.sentences else config.min_words
        span_sql = struct(
            "start",
            end=f"start + {width}",
            high=f"xxhash64({hash_args})",
            low=f"xxhash64(0, {hash_args})",
        )
        return f"transform(filter(sequence(0, size(sentences)), start -> {word_count_sql} >= {min_words}), start -> {span_sql})"

    widths = range(1 if config.min_words else config.sentences, config.sentences + 1)
    sentence_hashes = texts.filter("text IS NOT NULL").selectExpr(
        "doc_id", f"{sentence_hashes_sql} AS sentences"
    )
    all_spans_sql = call("concat", map(build_spans_sql, widths))
    return sentence_hashes.selectExpr(
        "doc_id", f"inline({all_spans_sql}) AS (start, end, high, low)"
    )


def _find_duplicate_ranges(texts: DataFrame, config: SpanConfig) -> DataFrame:
    """Merge non-first span occurrences into sorted, disjoint sentence ranges (`stretches`) per affected document."""
    with Workspace() as workspace:
        span_hashes = workspace.store(_hash_spans(texts, config))
        occurrences = span_hashes.groupBy("high", "low").agg(
            *aliased_columns(copies="count(*)", first="min(struct(doc_id, start))")
        )
        duplicate_hashes = workspace.store(occurrences.filter("copies > 1"))
        duplicate_spans = span_hashes.join(duplicate_hashes, ["high", "low"]).filter(
            "struct(doc_id, start) > first"
        )
        window_template = "OVER (PARTITION BY doc_id ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
        after_gap_sql = f"int(start > coalesce(max(end) {window_template.format('1 PRECEDING')}, 0))"
        with_gap_flags = duplicate_spans.selectExpr(
            "doc_id", "start", "end", f"{after_gap_sql} AS after_gap"
        )
        with_range_ids = with_gap_flags.withColumns(
            exprs(stretch=f"sum(after_gap) {window_template.format('CURRENT ROW')}")
        )
        merged_ranges = with_range_ids.groupBy("doc_id", "stretch").agg(
            *aliased_columns(start="min(start)", end="max(end)")
        )
        return stored(
            merged_ranges.groupBy("doc_id").agg(
                *aliased_columns(
                    stretches="sort_array(collect_list(struct(start, end)))"
                )
            )
        )


def remove_duplicate_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove all but the first occurrence of each span in the corpus.

    Returns `doc_id`, the remaining `text`, `n_removed_words`, `n_removed_sentences` and the `removed` passages.

    The remaining text is preserved exactly and null text stays null. A later duplicate of a text that contains
    at least one span becomes empty. Rows are deduplicated by id, null ids are dropped and other columns are
    ignored. Empty input returns no rows.
    """
    texts = texts_by_id(docs)
    # Use a sort-merge join to prevent a broadcast: the ranges grow with the corpus and are far larger in memory than on disk.
    with_ranges = texts.join(
        _find_duplicate_ranges(texts, config).hint("merge"), "doc_id", "left"
    )
    with_sentences = with_ranges.withColumns(
        exprs(sentences=split_sentences_sql("if(stretches IS NULL, '', text)"))
    )

    def build_passage_sql(start: str, end: str) -> str:
        return f"array_join(slice(sentences, {start} + 1, {end} - {start}), '')"

    word_count_sql = f"regexp_count({build_passage_sql('cut.start', 'cut.end')}, {literal(WHITESPACE_DELIMITED_WORD_PATTERN)})"
    removals_sql = f"transform(coalesce(stretches, array()), cut -> {struct(start='cut.start', end='cut.end', size=word_count_sql)})"
    with_removals = with_sentences.withColumns(exprs(cuts=removals_sql))
    retained_bounds_sql = (
        "array_prepend(cuts.end, 0), array_append(cuts.start, size(sentences))"
    )
    retained_text_sql = f"array_join(zip_with({retained_bounds_sql}, (head, tail) -> {build_passage_sql('head', 'tail')}), '')"
    return with_removals.select(
        "doc_id",
        *aliased_columns(
            text=f"if(size(cuts) = 0, text, {retained_text_sql})",
            n_removed_words="aggregate(cuts, 0L, (total, cut) -> total + cut.size)",
            n_removed_sentences="aggregate(cuts, 0L, (total, cut) -> total + cut.end - cut.start)",
            removed=f"transform(cuts, cut -> {build_passage_sql('cut.start', 'cut.end')})",
        ),
    )
