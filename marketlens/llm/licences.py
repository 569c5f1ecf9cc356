"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Passages and templates are represented as sparse TF-IDF vectors of word unigrams and bigrams, and cosine similarity
is computed by joining on term. Passages come from the whole text, since a notice may be a header, a footer or the
entire file. Notices embedded in other text are found with a sliding window of each template's length.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from marketlens.functions.sql import exprs, literal, aliased_columns, is_in
from marketlens.llm.documents import texts_by_id
from marketlens.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES, whole_texts
from marketlens.llm.spans import split_sentences_sql
from marketlens.llm.tasks import map_rows
from marketlens.llm.workspace import Workspace, stored
from marketlens.operators.frames import literal_rows
from marketlens.operators.ranking import first_per_key

# Group 1 captures the word, normalising 'version 3', 'v3' and '3.0' to '3'.
_VERSION = r"v(?:ersion|\.)?[ \t\r\n]*+(?=[0-9])"
_POINT_ZERO = r"(?<=[0-9])\.0(?![0-9])"
WORD_PATTERN = rf"(?:{_VERSION})?([0-9]+(?:(?!{_POINT_ZERO})\.[0-9]+)?|[a-z\u00c0-\u1fff]+)(?:{_POINT_ZERO})?"
LICENCE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*|\.lesser)?(\.(txt|md|rst))?$"
)
COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"
# A line containing only whitespace and comment markers.
PARAGRAPH_BREAK_PATTERN = r"\n[ \t\r#/*;%-]*+\n"
LONG_WORD_LENGTH = 6
# Capped because the weights of all templates are broadcast.
MAX_TEMPLATE_TERMS = 2_000_000


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower().replace("licence", "license"))


def _count_terms(text: str) -> Counter[str]:
    words = _tokenize(text)
    return Counter([*words, *map(" ".join, pairwise(words))])


def _tokenize_sql(text: str) -> str:
    return f"regexp_extract_all(replace(lower({text}), 'licence', 'license'), {literal(WORD_PATTERN)}, 1)"


@dataclass(frozen=True)
class Catalogue:
    """Template texts per licence, and the minimum `cosine` similarity for a passage to match one.

    Licence files are also compared with `whole_texts`. Related licences share most of their wording, so full-text
    matching uses the stricter `whole_cosine` threshold; below it, detection falls back to the file's passages.
    """

    templates: Mapping[str, Sequence[str]] = field(default_factory=TEMPLATES.copy)
    cosine: float = 0.7
    whole_texts: Mapping[str, Sequence[str]] = field(default_factory=whole_texts)
    whole_cosine: float = 0.98

    def of_whole_texts(self) -> "Catalogue":
        """Return a catalogue that uses these licences' full texts as templates, with its own IDF weights."""
        full_texts = {
            licence: texts
            for licence, texts in self.whole_texts.items()
            if licence in self.templates
        }
        return Catalogue(full_texts, self.whole_cosine, {})

    def idf(self, term: str | None) -> float:
        """Return a term's smoothed IDF, counting each licence as one document. Unseen terms get the highest value."""
        return 1 + math.log(
            (1 + len(self.templates)) / (1 + self._licences_using[term])
        )

    @cached_property
    def _licences_using(self) -> Counter[str]:
        return Counter(
            term
            for texts in self.templates.values()
            for term in set().union(*map(_count_terms, texts))
        )

    @cached_property
    def vectors(self) -> list[tuple[str, dict[str, float]]]:
        """The licence and normalised TF-IDF vector of each template."""
        vectors = []
        for licence, texts in sorted(self.templates.items()):
            for text in texts:
                weights = {
                    term: (1 + math.log(count)) * self.idf(term)
                    for term, count in _count_terms(text).items()
                }
                norm = math.hypot(*weights.values())
                vectors.append(
                    (licence, {term: weight / norm for term, weight in weights.items()})
                )
        if sum(len(vector) for _, vector in vectors) > MAX_TEMPLATE_TERMS:
            raise ValueError(
                f"templates may have up to {MAX_TEMPLATE_TERMS} terms in all"
            )
        return vectors

    @cached_property
    def shapes(self) -> list[tuple[int, set[str]]]:
        """The word count and numeric tokens of each template, in the same order as `vectors`."""
        tokenized = (
            _tokenize(text)
            for _, texts in sorted(self.templates.items())
            for text in texts
        )
        return [
            (len(words), {word for word in words if word[0].isdigit()})
            for words in tokenized
        ]

    @cached_property
    def postings(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """An inverted index from each term to its templates' indices in `vectors` and its weight in each."""
        postings = {}
        for template_id, (_, vector) in enumerate(self.vectors):
            for term, weight in vector.items():
                postings.setdefault(term, []).append((template_id, weight))
        return {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    @cached_property
    def anchors(self) -> list[str]:
        """Pre-filter terms: a passage must contain at least one to reach the similarity threshold for any template.

        Long words are chosen first and then bigrams, since short words are common in any text.
        """
        anchors = set()

        def is_uncovered(term: str) -> bool:
            return anchors.isdisjoint([term, *term.split()])

        for _, vector in sorted(self.vectors, key=lambda entry: len(entry[1])):
            for term in sorted(
                vector,
                key=lambda term: (
                    " " in term or len(term) < LONG_WORD_LENGTH,
                    -len(term),
                ),
            ):
                if (
                    math.hypot(
                        *(
                            weight
                            for other, weight in vector.items()
                            if is_uncovered(other)
                        )
                    )
                    < self.cosine
                ):
                    break
                if is_uncovered(term):
                    anchors.add(term)
        return sorted(anchors)


class _TermSequence:
    """An integer-encoded sequence of a text's unigrams or bigrams."""

    def __init__(self, terms: Sequence[str], catalogue: Catalogue) -> None:
        self.distinct = {term: code for code, term in enumerate(dict.fromkeys(terms))}
        self.codes = np.array([self.distinct[term] for term in terms], np.int64)
        self.known = [term for term in self.distinct if term in catalogue.postings]
        self.idf = self._per_place(
            {term: catalogue.idf(term) for term in self.known}, catalogue.idf(None)
        )

    def _per_place(self, values: Mapping[str, float], default: float) -> np.ndarray:
        values_by_code = np.full(len(self.distinct), default)
        for term in values.keys() & self.distinct.keys():
            values_by_code[self.distinct[term]] = values[term]
        return values_by_code[self.codes]

    def window_sums(self, width: int, vector: Mapping[str, float]) -> np.ndarray:
        """Return two rows: the dot product with `vector` and the squared norm of each window of `width` terms.

        Both are cumulative sums of the changes as each term enters and leaves the sliding window.
        """
        size = len(self.codes)
        products = self.idf * self._per_place(vector, 0.0)
        if not width:
            return np.zeros((2, size + 1))
        keys = self.codes * (size + width) + np.arange(size)
        rank = (sorted_keys := np.sort(keys)).searchsorted(keys)
        log_tf = np.append(0, 1 + np.log(np.arange(1, width + 1)))

        def accumulate_deltas(repeat_counts: np.ndarray) -> np.ndarray:
            deltas = (
                np.diff(log_tf)[repeat_counts] * products,
                np.diff(log_tf**2)[repeat_counts] * self.idf**2,
            )
            return np.hstack([np.zeros((2, 1)), np.cumsum(deltas, axis=1)])

        added = accumulate_deltas(rank - sorted_keys.searchsorted(keys - width + 1))
        removed = accumulate_deltas(sorted_keys.searchsorted(keys + width) - rank - 1)
        return added[:, width:] - removed[:, :-width]


def _best_matching_windows(
    words: Sequence[str], catalogue: Catalogue
) -> set[tuple[str, ...]]:
    """Return each template's most similar window of the same length, if it meets the catalogue's threshold.

    A window must contain its template's numeric tokens, or it could end just before a different version number.
    """
    ngrams = _TermSequence(words, catalogue), _TermSequence(
        list(map(" ".join, pairwise(words))), catalogue
    )
    # A template's norm over the terms present in the text is an upper bound on any window's similarity to it.
    squared_bounds = np.zeros(len(catalogue.vectors))
    threshold = catalogue.cosine
    for template_ids, weights in (
        catalogue.postings[term] for sequence in ngrams for term in sequence.known
    ):
        squared_bounds[template_ids] += weights**2
    windows = set()
    for template_id in np.flatnonzero(np.sqrt(squared_bounds).round(9) >= threshold):
        (_, vector), (length, numbers) = (
            catalogue.vectors[template_id],
            catalogue.shapes[template_id],
        )
        width = min(length, len(words))
        dot_products, squared_norms = ngrams[0].window_sums(width, vector) + ngrams[
            1
        ].window_sums(width - 1, vector)
        cosines = (dot_products / np.sqrt(squared_norms)).round(9)
        for number in numbers:
            cumulative_counts = np.append(
                0, np.cumsum(ngrams[0].codes == ngrams[0].distinct.get(number, -1))
            )
            cosines *= cumulative_counts[width:] > cumulative_counts[:-width]
        if cosines[start := cosines.argmax()] >= threshold:
            windows.add(tuple(words[start : start + width]))
    return windows


def _with_digest(passages: DataFrame) -> DataFrame:
    return passages.withColumns(exprs(passage="unhex(md5(array_join(words, ' ')))"))


def _extract_passages(
    files: DataFrame, catalogue: Catalogue, workspace: Workspace
) -> DataFrame:
    """Extract the `words` of each passage that contains an anchor term.

    Passages are sentences, paragraphs, comment blocks, whole licence files and best-matching windows.
    """

    def extract_windows(rows: Iterator[dict]) -> Iterator[tuple]:
        return (
            (row["doc_id"], words)
            for row in rows
            for words in _best_matching_windows(_tokenize(row["text"]), catalogue)
        )

    is_anchor = (
        is_in(term, catalogue.anchors)
        for term in ("word", "concat(word, ' ', get(words, at + 1))")
    )
    anchor_predicate = f"words -> exists(transform(words, (word, at) -> {' OR '.join(is_anchor)}), found -> found)"
    passage_exprs = (
        split_sentences_sql("text"),
        f"split(text, {literal(PARAGRAPH_BREAK_PATTERN)})",
        f"regexp_extract_all(text, {literal(COMMENT_BLOCK_PATTERN)}, 0)",
        "array(if(is_licence_file, text, ''))",
    )
    words_sql = f"transform(array_distinct(concat({', '.join(passage_exprs)})), passage -> {_tokenize_sql('passage')})"
    has_anchor = f"exists(array({_tokenize_sql('text')}), {anchor_predicate})"
    candidates = workspace.store(
        files.filter(has_anchor).select("doc_id", "text", "is_licence_file")
    )
    delimited = candidates.selectExpr(
        "doc_id", f"explode(filter({words_sql}, {anchor_predicate})) AS words"
    )
    utf8_texts = candidates.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    return _with_digest(
        delimited.union(
            map_rows(utf8_texts, extract_windows, "doc_id bigint, words array<string>")
        )
    )


def _match_templates(passages: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the best `licence` and `score` of each passage that matches a template, deduplicated across files."""
    weight_rows = [
        {
            "term": term,
            "template": template_id,
            "licence": licence,
            "template_weight": weight,
        }
        for template_id, (licence, vector) in enumerate(catalogue.vectors)
        for term, weight in vector.items()
    ]
    idf_rows = [
        {"term": term, "idf": catalogue.idf(term)}
        for term in sorted({row["term"] for row in weight_rows})
    ]
    spark = passages.sparkSession
    templates = literal_rows(
        spark,
        weight_rows,
        "term string, template int, licence string, template_weight double",
    )
    idf = literal_rows(spark, idf_rows, "term string, idf double")

    bigrams_sql = "transform(slice(words, 2, size(words)), (word, before) -> concat(words[before], ' ', word))"
    unique_passages = first_per_key(passages, ["passage"], ["doc_id"])
    terms = unique_passages.selectExpr(
        "passage", f"explode(concat(words, {bigrams_sql})) AS term"
    )
    term_counts = (
        terms.groupBy("passage", "term").count().join(broadcast(idf), "term", "left")
    )
    weighted = term_counts.withColumns(
        exprs(weight=f"(1 + ln(count)) * coalesce(idf, {literal(catalogue.idf(None))})")
    )
    normalised = weighted.withColumns(
        exprs(weight="weight / sqrt(sum(weight * weight) OVER (PARTITION BY passage))")
    )
    by_pair = normalised.join(broadcast(templates), "term").groupBy(
        "passage", "template", "licence"
    )
    cosines = by_pair.agg(
        *aliased_columns(
            score="round(sum(weight * template_weight), 9)", shared_terms="count(*)"
        )
    )
    matches = cosines.filter(col("score") >= catalogue.cosine)
    return first_per_key(matches, ["passage"], ["score DESC", "template"]).drop(
        "template"
    )


def _find_notices(
    passages: DataFrame, catalogue: Catalogue, workspace: Workspace
) -> DataFrame:
    """Join each file's passages to their best template match, dropping unmatched passages."""
    passages = workspace.store(passages)
    return passages.select("doc_id", "passage").join(
        workspace.store(_match_templates(passages, catalogue)), "passage"
    )


def _resolve_inherited_notices(
    file_notices: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the `notice` of the nearest licence file in each `folder` or its ancestors, omitting folders with none."""
    licence_files = file_notices.filter("is_licence_file AND notice IS NOT NULL")
    folder_notices = workspace.store(
        first_per_key(licence_files, ["folder"], ["notice.score DESC", "doc_id"])
    )
    folders = workspace.store(
        file_notices.filter("folder IS NOT NULL").select("folder").distinct()
    )
    depths = folders.selectExpr("folder", "explode(sequence(0, size(folder))) AS depth")
    ancestors = depths.withColumns(exprs(ancestor="slice(folder, 1, depth)"))
    ancestor_notices = ancestors.join(
        folder_notices.selectExpr("folder AS ancestor", "notice"), "ancestor"
    )
    return first_per_key(ancestor_notices, ["folder"], ["depth DESC"]).select(
        "folder", "notice"
    )


def scan_licences(files: DataFrame, catalogue: Catalogue = Catalogue()) -> DataFrame:
    """Detect the licence of each file, given its `doc_id`, `path` and `text`.

    Returns `doc_id`, `path`, `licence`, `score`, `found_in` (the id of the file containing the notice) and
    `inherited`. If no licence is found, `licence`, `score` and `found_in` are null.

    Paths are separated by '/' and should start with their repository. If a file has several notices, the one sharing
    the most terms with its template is used; if a folder has several licence files, the highest-scoring one is used.
    Licence files that match no template are skipped. A file without a path neither inherits nor propagates a
    licence, and a file without text can only inherit one.
    Rows are deduplicated by id, rows with a null id are dropped and other columns are ignored.
    Empty input returns no rows.
    """
    parts_sql = "filter(split(path, '/'), part -> part NOT IN ('', '.'))"
    docs = texts_by_id(files, "string(path) AS path").withColumns(
        exprs(
            folder=f"slice({parts_sql}, 1, greatest(0, size({parts_sql}) - 1))",
            is_licence_file=f"coalesce(try_element_at({parts_sql}, -1) RLIKE {literal(LICENCE_FILE_PATTERN)}, false)",
        )
    )
    with Workspace() as workspace:
        full_texts = _with_digest(
            docs.filter("is_licence_file").selectExpr(
                "doc_id", f"{_tokenize_sql('text')} AS words"
            )
        )
        notices = _find_notices(
            _extract_passages(docs, catalogue, workspace), catalogue, workspace
        ).union(_find_notices(full_texts, catalogue.of_whole_texts(), workspace))
        precedence = [
            f"licence = {literal(ALL_RIGHTS_RESERVED)}",
            "shared_terms DESC",
            "score DESC",
            "licence",
        ]
        best_notices = first_per_key(notices, ["doc_id"], precedence).selectExpr(
            "doc_id", "struct(licence, score, doc_id AS found_in) AS notice"
        )
        file_notices = workspace.store(
            docs.drop("text").join(best_notices, "doc_id", "left")
        )
        inherited = workspace.store(
            _resolve_inherited_notices(file_notices, workspace)
        ).withColumnRenamed("notice", "above")
        resolved = file_notices.join(inherited, "folder", "left").withColumns(
            exprs(
                notice="coalesce(notice, above)",
                inherited="notice IS NULL AND above IS NOT NULL",
            )
        )
        return stored(resolved.select("doc_id", "path", "notice.*", "inherited"))
