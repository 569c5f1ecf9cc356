import math
from collections import Counter, defaultdict
from contextlib import nullcontext
from dataclasses import replace
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from marketlens.llm import katz, planes, workspace
from tests.llm.support import collect_by_id, frame, generate_words, split_words
from tests.support.shuffles import measure_shuffle_bytes

BEGIN, END, UNKNOWN = " begin", " end", " unknown"


class ReferenceKatzModel:
    """Textbook Katz backoff model, implemented with in-memory dictionaries."""

    def __init__(self, texts, smoothing: katz.SmoothingConfig) -> None:
        self.order = smoothing.order
        self.counts = Counter()
        self.masses = defaultdict(dict)
        for text in texts:
            tokens = (BEGIN, *split_words(text), END)
            for size in range(1, self.order + 1):
                self.counts.update(
                    tokens[end - size : end]
                    for end in range(max(2, size), len(tokens) + 1)
                )
        self.totals = Counter()
        for size in range(1, self.order + 1):
            ngrams = {
                ngram: count
                for ngram, count in self.counts.items()
                if len(ngram) == size
            }
            discounts = katz.good_turing_discounts(
                Counter(ngrams.values()), smoothing.max_discounted
            )
            for ngram, count in ngrams.items():
                self.totals[ngram[:-1]] += count
                if size == 1 or count >= smoothing.min_count:
                    self.masses[ngram[:-1]][ngram[-1]] = count * discounts.get(count, 1)
        self.prob = cache(self._prob)

    def _prob(self, context: tuple, word: str) -> float:
        masses = self.masses[context]
        total = self.totals[context] + (sum(masses.values()) >= self.totals[context])
        if word in masses:
            return masses[word] / total
        backoff_mass = 1 - sum(masses.values()) / total
        if not context:
            return backoff_mass
        return (
            backoff_mass
            / (1 - sum(self.prob(context[1:], seen) for seen in masses))
            * self.prob(context[1:], word)
        )

    def scores(self, text) -> tuple:
        tokens = (BEGIN, *split_words(text), END)
        counts = [self.counts[(token,)] for token in tokens[1:]]
        total = self.totals[()] + 0.1 * (len(self.masses[()]) + 1)
        probs = (
            self.prob(tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        )
        unigram_log_prob = sum(math.log10((count + 0.1) / total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_log_prob,
            sum(map(math.log10, probs)),
        )


def corpus(seed: int, size: int) -> list[str]:
    words = generate_words(Random(0), 1500)
    rng = Random(seed)
    weights = [1 / rank**1.2 for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(size)
    ]


@pytest.mark.parametrize(
    "smoothing",
    [
        katz.SmoothingConfig(),
        katz.SmoothingConfig(min_count=2),
        katz.SmoothingConfig(order=2, min_count=1),
        katz.SmoothingConfig(order=1),
    ],
)
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, smoothing):
    monkeypatch.setattr(katz, "BLOCK_BYTES", 5000)
    if smoothing.order == 3:
        monkeypatch.setattr(katz, "MIN_BYTES_PER_PASS", 1000)
        monkeypatch.setattr(katz, "MAX_PASSES", 2)
    train_texts = [*corpus(1, 300), None, "", *["Always THE same"] * 9]
    texts = [
        *train_texts[-40:],
        *corpus(2, 30),
        "never seen",
        "always the other",
        " ".join(corpus(2, 30)) * 150,
    ]
    docs = list(enumerate(train_texts))
    katz.train(
        frame(spark, [*docs, docs[0], (None, "no id")]), str(tmp_path), smoothing
    )
    model = katz.KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatzModel(train_texts, smoothing)
    scores_df = katz.score(frame(spark, enumerate(texts)), model)
    actual = collect_by_id(
        scores_df, "n_tokens", "n_known", "unigram_log_prob", "log_prob"
    )
    assert actual == {
        doc_id: pytest.approx(reference.scores(text), rel=1e-6)
        for doc_id, text in enumerate(texts)
    }
    assert (model.n_tokens, model.n_types) == (
        reference.totals[()],
        len(reference.masses[()]),
    )


def test_singleton_ngrams_are_stored(spark, tmp_path):
    model = katz.train(frame(spark, [(1, "a b c"), (2, "a b d")]), str(tmp_path))
    counts_df = (
        model.ngrams(spark)
        .selectExpr("order", "length(key) div 8 AS entries")
        .groupBy("order")
        .sum("entries")
    )
    assert dict(counts_df.collect()) == {1: 6, 2: 6, 3: 5}


def test_training_packs_ngrams_compactly(spark, tmp_path, monkeypatch):
    original_store = katz.Workspace.store
    row_counts = []

    def spy_store(self, df):
        row_counts.append((stored_df := original_store(self, df)).count())
        return stored_df

    monkeypatch.setattr(katz.Workspace, "store", spy_store)
    texts = corpus(1, 5000)
    katz.train(frame(spark, enumerate(texts)).coalesce(2), str(tmp_path))
    n_ngrams = len(ReferenceKatzModel(texts, katz.SmoothingConfig()).counts)
    assert max(row_counts) < n_ngrams / 100
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 7 * n_ngrams
    )


@pytest.fixture
def shuffled(spark, monkeypatch) -> list[int]:
    """Record the shuffle bytes of each table write."""
    sizes = []

    def instrument(write):
        return lambda *args, **kwargs: sizes.append(
            measure_shuffle_bytes(spark, lambda: write(*args, **kwargs))[1]
        )

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, instrument(getattr(DataFrameWriter, name))
        )
    monkeypatch.setattr(workspace, "_releasing_shuffles", nullcontext)
    return sizes


def test_multi_pass_training_and_scoring_limit_shuffle_bytes_per_token(
    spark, tmp_path, monkeypatch, shuffled
):
    monkeypatch.setattr(katz, "_passes", lambda docs_df: 3)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    docs_df = frame(spark, enumerate(corpus(1, 20_000)), partitions=2).localCheckpoint()
    model = katz.train(docs_df, str(tmp_path))
    assert katz.score(docs_df, model).count() == 20_000
    assert 0 < sum(shuffled) / model.n_tokens < 27


def test_scoring_does_not_shuffle_model_or_training_documents(
    spark, tmp_path, monkeypatch
):
    original_map_cogroups = katz.map_cogroups
    exchange_counts = []

    def spy_map_cogroups(*args):
        df = original_map_cogroups(*args)
        exchange_counts.append(
            df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )
        return df

    model = katz.train(
        frame(spark, enumerate(corpus(1, 100))), str(tmp_path), keep_documents=True
    )
    monkeypatch.setattr(katz, "map_cogroups", spy_map_cogroups)
    assert (
        katz.score(
            frame(spark, enumerate(corpus(2, 10))), model, with_training=True
        ).count()
        == 110
    )
    # The first two cogroups map the new documents' words to IDs. Each order then shuffles its lookups and results.
    assert exchange_counts[2:] == [1, 1, 1, 1]
    assert not spark.catalog.listTables(pattern="marketlens_*")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(("buckets", "shards"), [(1, 5), (7, 3), (50, 120)])
def test_shards_are_assigned_to_buckets_round_robin(spark, buckets, shards):
    bucket_keys = workspace.BucketSpec("slot", buckets).keys_in_turn(spark, shards)
    df = spark.createDataFrame(
        enumerate(bucket_keys), "shard int, slot int"
    ).repartition(buckets, "slot")
    assert len(set(bucket_keys)) == shards
    assert dict(df.selectExpr("shard", "spark_partition_id()").collect()) == {
        n: n % buckets for n in range(shards)
    }


@pytest.mark.parametrize("has_buckets", [True, False])
def test_edge_case_scores_are_independent_of_partitioning_and_bucketing(
    spark, tmp_path, configure, has_buckets
):
    train_texts = [*corpus(1, 50), None, ""]
    model_dir = str(tmp_path / "a model")
    docs = [*enumerate(train_texts), (0, train_texts[0]), (None, "no id")]
    model = katz.train(frame(spark, docs), model_dir, keep_documents=True)
    reference = ReferenceKatzModel(train_texts, katz.SmoothingConfig())
    configure({"spark.sql.shuffle.partitions": "5"})
    new_df = frame(spark, [(52, None), (53, "a"), (53, "never seen"), (None, "no id")])
    scores_df = katz.score(
        new_df,
        model if has_buckets else replace(model, buckets=0, slots=()),
        with_training=True,
    )
    expected = [
        (doc_id, *reference.scores(text))
        for doc_id, text in enumerate([*train_texts, None, "never seen"])
    ]
    assert sorted(map(tuple, scores_df.drop("perplexity").collect())) == [
        pytest.approx(row, rel=1e-6) for row in expected
    ]


def test_skewed_ngram_is_spread_across_tasks_and_scores_match_reference(
    spark, tmp_path, monkeypatch
):
    original_lanes, lane_counts = katz._lanes, []

    def spy_lanes(load):
        lane_counts.append(original_lanes(load))
        return lane_counts[-1]

    monkeypatch.setattr(katz, "_lanes", spy_lanes)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 1000)
    texts = [text.replace(" ", " one of the ") for text in corpus(1, 150)]
    smoothing = katz.SmoothingConfig(order=4)
    model = katz.train(frame(spark, enumerate(texts[:100])), str(tmp_path), smoothing)
    scores_df = katz.score(frame(spark, enumerate(texts)), model)
    reference = ReferenceKatzModel(texts[:100], smoothing)
    actual = collect_by_id(
        scores_df, "n_tokens", "n_known", "unigram_log_prob", "log_prob"
    )
    assert actual == {
        doc_id: pytest.approx(reference.scores(text), rel=1e-6)
        for doc_id, text in enumerate(texts)
    }
    assert all(counts.min() == 1 < counts.max() for counts in lane_counts[:2])


@pytest.mark.parametrize(("order", "passes"), [(1, 1), (3, 2)])
def test_scores_stored_training_documents_and_new_documents_with_overlapping_ids(
    spark, tmp_path, monkeypatch, order, passes
):
    monkeypatch.setattr(katz, "_passes", lambda docs_df: passes)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 2000)
    train_texts = [*corpus(1, 100), ""]
    new_texts = corpus(2, 30)
    smoothing = katz.SmoothingConfig(order=order)
    katz.train(
        frame(spark, enumerate(train_texts)),
        str(tmp_path),
        smoothing,
        keep_documents=True,
    )
    model = katz.KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatzModel(train_texts, smoothing)
    scores_df = katz.score(
        frame(spark, enumerate(new_texts)), model, with_training=True
    )
    expected = [
        (i, *reference.scores(text))
        for texts in (train_texts, new_texts)
        for i, text in enumerate(texts)
    ]
    actual = sorted(map(tuple, scores_df.drop("perplexity").collect()))
    assert actual == [pytest.approx(row, rel=1e-6) for row in sorted(expected)]


def test_scoring_training_documents_requires_keep_documents(spark, tmp_path):
    docs_df = frame(spark, enumerate(corpus(1, 5)))
    model = katz.train(docs_df, str(tmp_path), katz.SmoothingConfig(order=1))
    with pytest.raises(ValueError, match="keep_documents"):
        katz.score(docs_df, model, with_training=True)


def test_packed_tables_disable_dictionary_encoding_and_keep_only_shard_statistics(
    spark, tmp_path
):
    df = spark.range(0, 100, numPartitions=1).selectExpr(
        "int(id) AS shard", "binary('abc') AS entries"
    )
    workspace.write_table(df, str(tmp_path / "rows"), packed=True)
    shard, entries = map(
        pq.read_metadata(next(tmp_path.rglob("*.parquet"))).row_group(0).column,
        range(2),
    )
    assert (shard.statistics.min, shard.statistics.max) == (0, 99)
    assert not entries.has_dictionary_page and not entries.is_stats_set


def test_training_fails_when_vocabulary_exceeds_word_id_range(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(katz, "MAX_WORD_NUMBER", 100)
    with pytest.raises(Exception, match="too many distinct words"):
        katz.train(frame(spark, enumerate(corpus(1, 100))), str(tmp_path))


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("high", [1, 2**30, 2**50 - 8, 2**50, 2**63 - 8])
def test_sort_and_search_handle_keys_differing_only_in_low_bits(size, high):
    rng = np.random.default_rng(1)
    keys = rng.choice([-high, 0, high], size) + rng.integers(-8, 8, size)
    sorted_keys, indices = katz._sort_with_indices(keys)
    assert (
        sorted_keys.tolist() == sorted(keys)
        and indices.tolist() == np.argsort(keys, kind="stable").tolist()
    )
    known_keys = np.unique(keys)[::2]
    index_by_key = {key: index for index, key in enumerate(known_keys)}
    for query_keys in (keys, sorted_keys, keys[:0]):
        assert katz._search_sorted(query_keys, known_keys).tolist() == [
            index_by_key.get(key, -1) for key in query_keys
        ]


def test_byte_plane_packing_round_trips_small_and_large_integers():
    small = np.array([[0, 255, 3], [1, 2, 0]])
    large = np.array([[256, 2**31], [2**63 - 1, 2**24]])
    decoded, bounds = planes.from_planes_with_bounds(
        pa.array(planes.to_planes(small, [0, 0, 3]) + planes.to_planes(large)), 2
    )
    assert (decoded.tolist(), bounds.tolist()) == (
        np.hstack([small, large]).tolist(),
        [0, 0, 3, 5],
    )
    assert (
        planes.from_planes(pa.array(planes.to_planes(small)), 2).tolist()
        == small.tolist()
    )


def test_reference_probabilities_sum_to_one_per_context():
    reference = ReferenceKatzModel(
        [*corpus(1, 200), *["always the same"] * 9], katz.SmoothingConfig()
    )
    for context in [
        (),
        (BEGIN,),
        ("always", "the"),
        (UNKNOWN, "the"),
        *Random(0).sample(list(reference.masses), 20),
    ]:
        assert sum(
            reference.prob(context, word) for word in [*reference.masses[()], UNKNOWN]
        ) == pytest.approx(1, abs=1e-12)


def test_total_good_turing_discount_equals_singleton_count():
    count_freqs = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    discounts = katz.good_turing_discounts(count_freqs, 5)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert sum(
        (1 - ratio) * count * count_freqs[count] for count, ratio in discounts.items()
    ) == pytest.approx(1000)
    assert (
        katz.good_turing_discounts({}, 5)
        == katz.good_turing_discounts({1: 5, 6: 9}, 5)
        == {}
    )


def test_empty_model_treats_all_tokens_as_unknown_when_shards_are_split(
    spark, tmp_path, monkeypatch
):
    model = katz.train(frame(spark, []), str(tmp_path), katz.SmoothingConfig(order=2))
    monkeypatch.setattr(katz, "TOKENS_PER_SHARD", 2)
    scores_df = katz.score(frame(spark, [(1, "a b " * 20), (2, None)]), model)
    assert collect_by_id(scores_df, "n_tokens", "n_known", "log_prob") == {
        1: (41, 0, 0),
        2: (1, 0, 0),
    }
