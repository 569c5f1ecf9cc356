"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a normalised TF-IDF vector of hashed character 1-, 2- and 3-grams. Each language's
texts are clustered so that different scripts, registers and lengths get their own centroids. A text is assigned
the language of the centroid with the highest cosine similarity, and rejected if it scores far below labelled
texts of similar size. Thresholds depend on size because short texts score low even in a known language.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.functions.sql import lookup, aliased_columns
from marketlens.llm.documents import texts_by_id, exclude_documents
from marketlens.llm.tasks import (
    Columns,
    decode_texts,
    flat,
    list_sizes,
    map_groups,
    map_texts,
    to_matrix,
)
from marketlens.llm.workspace import stored
from marketlens.operators.ranking import top_per_key

UNDETERMINED = "und"
FEATURE_BITS = 14
FEATURES = 2**FEATURE_BITS
# Texts are bucketed by their number of distinct features on a log scale, with two bands per doubling.
SIZE_BANDS = 2 * FEATURE_BITS + 1
# The model is shipped to every task; at four centroids each, this many languages take 64 MB.
MAX_LANGUAGES = 256
MIN_TEXTS_PER_BAND = 10
CHARACTERS_AT_ONCE = 2**18
GOLDEN_RATIO_32 = 0x9E3779B1


@dataclass(frozen=True)
class Training:
    """Training parameters for the language classifier.

    Centroids are fitted on at most `sample_per_language` texts per language; everything else uses all labelled texts.
    A text is rejected if its cosine similarity is both below `tolerance` times the median for its language and
    size band, and more than three interquartile ranges below the first quartile.
    """

    centroids_per_language: int = 4
    sample_per_language: int = 1000
    tolerance: float = 0.7


def _char_ngram_counts(text: str) -> np.ndarray:
    """Count the hashed character n-grams in a text, treating non-letters as blanks.

    Each letter contributes its unigram, the bigram ending at it and the trigram centred on it.
    """
    padded, counts = f" {text.lower()} ", 0
    for start in range(0, max(1, len(padded) - 2), CHARACTERS_AT_ONCE):
        codes = np.frombuffer(
            padded[start : start + CHARACTERS_AT_ONCE + 2].encode("utf-32-le"), "<u4"
        )
        codes = codes * np.strings.isalpha(codes.view("<U1"))
        is_letter, hashes, ngrams = codes[1:-1] > 0, 0, []
        for characters in (codes[1:-1], codes[:-2], codes[2:]):
            hashes = ((hashes ^ hashes >> 15) + characters[is_letter]) * GOLDEN_RATIO_32
            ngrams.append(hashes >> (32 - FEATURE_BITS))
        counts = counts + np.bincount(np.concatenate(ngrams), minlength=FEATURES)
    return counts


def _tfidf_vector(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return feature indices and normalised weights. Square-root scaling keeps frequent letters from dominating."""
    counts = _char_ngram_counts(text)
    features = np.flatnonzero(counts > 0).astype(np.int32)
    weights = np.sqrt(counts[features]) * idf[features]
    return features, (weights / np.linalg.norm(weights)).astype(np.float32)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted nearest-centroid language classifier.

    `centroids` has one column per centroid, labelled by `languages`. `floors` holds each language's rejection
    thresholds: the minimum cosine similarity per size band.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: dict[str, np.ndarray]

    def nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest centroid's language, the cosine similarity to it and the text's size band."""
        features, weights = _tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, 0
        cosines = weights @ self.centroids[features]
        return (
            self.languages[cosines.argmax()],
            min(1.0, float(cosines.max())),
            int(2 * np.log2(len(features))),
        )

    def verdicts(self, batch: pa.RecordBatch) -> Columns:
        predictions = [self.nearest(text) for text in decode_texts(batch)]
        rejected = [
            score == 0 or score < self.floors[language][band]
            for language, score, band in predictions
        ]
        input_columns = {name: batch[name] for name in batch.column_names}
        return {
            **input_columns,
            **dict(zip(("lang_pred", "score", "band"), zip(*predictions))),
            "rejected": rejected,
        }


def _inverse_document_frequencies(texts: DataFrame, num_texts: int) -> np.ndarray:
    def count_doc_freqs(batch: pa.RecordBatch) -> Columns:
        doc_freqs = np.zeros(FEATURES, np.int32)
        for text in decode_texts(batch):
            doc_freqs += _char_ngram_counts(text) > 0
        return {
            "feature": np.flatnonzero(doc_freqs),
            "holding": doc_freqs[doc_freqs > 0],
        }

    partial_counts = map_texts(
        texts.select("text"),
        count_doc_freqs,
        "feature int, holding int",
        chunk_bytes=2**23,
    )
    totals = partial_counts.groupBy("feature").sum("holding").toArrow()
    doc_freqs = np.zeros(FEATURES)
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return 1 + np.log((1 + num_texts) / (1 + doc_freqs))


def _sample_vectors(
    labelled: DataFrame,
    doc_counts: Mapping[str, int],
    idf: np.ndarray,
    sample_size: int,
) -> DataFrame:
    """Sample TF-IDF vectors per language, taking the lowest `doc_id` hashes among texts that contain a letter.

    A pre-filter on the hash keeps about twice `sample_size` texts per language, however many it has.
    """

    def vectorise(batch: pa.RecordBatch) -> Columns:
        features, weights = zip(
            *(_tfidf_vector(text, idf) for text in decode_texts(batch))
        )
        return {
            "doc_id": batch["doc_id"],
            "lang": batch["lang"],
            "features": features,
            "weights": weights,
        }

    fraction_sql = lookup(
        "lang",
        {language: 2 * sample_size / count for language, count in doc_counts.items()},
    )
    candidates = (
        labelled.filter(f"xxhash64(doc_id) / pow(2, 64) + 0.5 <= {fraction_sql}")
        if doc_counts
        else labelled
    )
    sample = map_texts(
        candidates,
        vectorise,
        "doc_id bigint, lang string, features array<int>, weights array<float>",
    )
    return top_per_key(
        sample.filter("size(features) > 0"),
        ["lang"],
        ["xxhash64(doc_id)"],
        sample_size,
        "rank",
    )


def _spherical_kmeans(sample: pa.Table, num_clusters: int) -> Columns:
    """Run spherical k-means to convergence, initialised by splitting the texts into equal groups by size."""
    sample = sample.sort_by("doc_id")
    sizes = list_sizes(sample["features"])
    vectors = np.zeros((len(sample), FEATURES), np.float32)
    vectors[np.repeat(np.arange(len(sample)), sizes), flat(sample["features"])] = flat(
        sample["weights"]
    )
    assignments = (
        np.argsort(np.argsort(sizes, kind="stable")) * num_clusters // len(sample)
    )
    best_score = 0.0
    while True:
        membership = np.unique(assignments)[:, None] == assignments
        centroids = membership.astype(np.float32) @ vectors
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        cosines = vectors @ centroids.T
        assignments = cosines.argmax(axis=1)
        score = cosines.max(axis=1).mean()
        if score <= best_score:
            break
        best_score = score
    return {
        "lang": sample["lang"][: len(centroids)],
        "members": membership.sum(axis=1),
        "mean_cosine": cosines.T.mean(axis=1, where=membership),
        "centroid": list(centroids),
    }


def _fit_centroids(
    sample: DataFrame, num_clusters: int
) -> tuple[np.ndarray, list[str]]:
    """Cluster each language and return the centroids with their language labels.

    A cluster that lies inside a larger cluster of another language is dropped as mislabelled, unless it is the
    largest of its own language.
    """
    schema = "lang string, members bigint, mean_cosine float, centroid array<float>"
    clusters = map_groups(
        sample, ["lang"], lambda group: _spherical_kmeans(group, num_clusters), schema
    ).toArrow()
    if not len(clusters):
        return np.zeros((FEATURES, 0), np.float32), []
    clusters = clusters.sort_by([("lang", "ascending"), ("members", "descending")])
    languages, sizes, mean_cosines = (
        clusters[name].to_numpy() for name in ("lang", "members", "mean_cosine")
    )
    centroids = to_matrix(clusters["centroid"])
    cosines = centroids @ centroids.T - np.eye(len(centroids))
    nearest = cosines.argmax(axis=1)
    is_valid = (
        (languages[nearest] == languages)
        | (sizes[nearest] <= sizes)
        | (cosines.max(1) < mean_cosines[nearest])
    )
    is_valid[np.unique(languages, return_index=True)[1]] = True
    return np.ascontiguousarray(centroids[is_valid].T), languages[is_valid].tolist()


def _fit_rejection_thresholds(
    labelled: DataFrame, classifier: LanguageClassifier, tolerance: float
) -> dict[str, np.ndarray]:
    """Fit thresholds from the exact quartiles of all correctly classified texts' scores, rounded to three decimals."""
    scored = map_texts(
        labelled,
        classifier.verdicts,
        "lang string, lang_pred string, score double, band int",
    )
    by_band = scored.filter("lang = lang_pred").groupBy("lang", "band")
    stats = by_band.agg(
        *aliased_columns(
            texts="count(*)",
            quartiles="percentile(round(score, 3), array(0.25, 0.5, 0.75))",
        )
    )
    thresholds = {}
    # A band with too few texts inherits the threshold of the band below it. Below the lowest fitted band,
    # thresholds scale down with text size.
    for language, band, _, (q1, median, q3) in sorted(
        stats.filter(f"texts >= {MIN_TEXTS_PER_BAND}").collect()
    ):
        threshold = min(tolerance * median, q1 - 3 * (q3 - q1))
        thresholds.setdefault(
            language, threshold * 2 ** ((np.arange(SIZE_BANDS) - band) / 2)
        )[band:] = threshold
    return classifier.floors | thresholds


def fit(docs: DataFrame, config: Training = Training()) -> LanguageClassifier:
    """Train a classifier on the `text` of documents with a non-null `lang`."""
    labelled = texts_by_id(docs, "string(lang) AS lang").filter("lang IS NOT NULL")
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"a classifier holds up to {MAX_LANGUAGES} languages, but more are labelled"
        )
    idf = _inverse_document_frequencies(labelled, sum(doc_counts.values()))
    sample = _sample_vectors(labelled, doc_counts, idf, config.sample_per_language)
    centroids, languages = _fit_centroids(sample, config.centroids_per_language)
    uncalibrated = LanguageClassifier(
        idf, centroids, languages, dict.fromkeys(languages, np.zeros(SIZE_BANDS))
    )
    return replace(
        uncalibrated,
        floors=_fit_rejection_thresholds(labelled, uncalibrated, config.tolerance),
    )


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` (cosine similarity, from 0 to 1) and `rejected` for each document.

    Predictions depend only on the text, and ties go to the first language in code point order. A text that is null
    or has no letters is labelled 'und' with score 0 and rejected, as is every text if the model has no languages.
    Rows are deduplicated by id, rows with a null id are dropped and other columns are ignored.
    Empty input returns no rows.
    """
    schema = "doc_id bigint, lang_pred string, score double, rejected boolean"
    return map_texts(texts_by_id(docs), classifier.verdicts, schema)


def drop_rejected(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Drop documents that the classifier rejects as matching no known language, preserving all columns."""
    return exclude_documents(
        docs,
        stored(
            identify_languages(docs, classifier).filter("rejected").select("doc_id")
        ),
    )
