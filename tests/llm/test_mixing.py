from collections import Counter
from random import Random

import numpy as np
import pytest

from marketlens.llm.cube import balanced_sample, run_flight_phase, land
from marketlens.llm.mixing import (
    Mixture,
    cyclic_source_weights,
    mix_sources,
    plan_mixture,
)
from tests.llm.support import collect_by_id, frame

SOURCED_DOCS_DDL = "doc_id bigint, text string, source string"
WEIGHTS_DDL = "source string, weight double"


def test_flight_phase_preserves_totals_and_expected_inclusion_probabilities():
    sizes = [0, 1, 5, 5, 5, 5, 40, 90, 700]
    probabilities = [0.5, 0.1, 0.3, 0.3, 1, 0.9, 0.6, 0, 0.2]
    trials = np.array(
        [run_flight_phase(probabilities, sizes, Random(seed)) for seed in range(4000)]
    )
    assert np.allclose(trials @ sizes, np.dot(probabilities, sizes))
    assert np.allclose(trials.sum(1), sum(probabilities))
    assert (
        ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2
        and trials.min() == 0
        and trials.max() == 1
    )
    assert trials.mean(axis=0) == pytest.approx(probabilities, abs=0.03)
    assert sum(run_flight_phase([0.5] * 10, [7] * 10, Random(0))) == 5


def test_landing_phase_selects_sample_closest_to_target_size():
    assert land([1, 0.4, 0.4], [3, 10, 12]) == [1, 1, 0]


def test_multi_cell_strata_are_balanced_regardless_of_partitioning(spark):
    rng = Random(0)
    units = [
        (i, rng.choice(["hot", "hot", None, "b"]), int(rng.lognormvariate(4, 1)), 0.3)
        for i in range(1500)
    ]
    ddl = "unit bigint, stratum string, words bigint, probability double"
    columns = "unit AS id", "stratum", "words AS size", "probability"
    dfs = (
        frame(spark, units, ddl, partitions).selectExpr(*columns)
        for partitions in (1, 4)
    )
    sampled_ids, repartitioned_ids = (
        {row.id for row in balanced_sample(df, cell_size=16).collect()} for df in dfs
    )
    assert sampled_ids == repartitioned_ids
    for stratum in ("hot", None, "b"):
        sizes = {
            unit_id: size
            for unit_id, unit_stratum, size, _ in units
            if unit_stratum == stratum
        }
        assert abs(len(sampled_ids & sizes.keys()) - 0.3 * len(sizes)) < 2
        assert (
            abs(
                sum(sizes.get(unit_id, 0) for unit_id in sampled_ids)
                - 0.3 * sum(sizes.values())
            )
            <= max(sizes.values()) / 2
        )


def test_targets_are_capped_at_two_epochs_and_excess_is_redistributed(spark):
    sources = ["Z"] * 10 + ["a"] * 30 + ["é"] * 100 + [None] * 160
    docs = [(doc_id, "ten words " * 5, source) for doc_id, source in enumerate(sources)]
    docs = frame(
        spark,
        [*docs, docs[0], (None, "no id", "a"), (900, None, "a"), (901, " \n", None)],
        SOURCED_DOCS_DDL,
    )
    weights_df = cyclic_source_weights(docs, (5, 2, 1))
    assert collect_by_id(weights_df, "weight") == {"Z": 5, "a": 2, "é": 1, None: 5}
    plan_df = plan_mixture(docs, weights_df)
    totals = collect_by_id(
        plan_df.groupBy("source", "source_size", "target").sum("taken"),
        "source_size",
        "target",
        "sum(taken)",
    )
    assert totals == {
        "Z": (100, 200, 200),
        "a": (300, 600, 600),
        "é": (1000, pytest.approx(3700 / 6), 620),
        None: (1600, pytest.approx(3700 * 5 / 6), 3080),
    }
    sizes = collect_by_id(plan_df, "size", "taken")
    assert (
        len(sizes) == 302
        and sizes[900] == sizes[901] == (0, 0)
        and max(taken for _, taken in sizes.values()) == 20
    )


def test_mix_sources_upsamples_rows_unchanged_and_skips_unweighted_sources(spark):
    rows = [
        (1, "word " * 200_000, "a"),
        (2, "b", "zero"),
        (3, "c", "unlisted"),
        (4, "d", "null"),
        (5, "", "wordless"),
    ]
    weights_df = frame(
        spark,
        [
            ("a", 1),
            ("a", 1),
            ("zero", 0),
            ("null", None),
            ("wordless", 3),
            ("absent", 9),
        ],
        WEIGHTS_DDL,
    )
    docs_df = frame(spark, rows, SOURCED_DOCS_DDL)
    mixed_df = mix_sources(docs_df, weights_df, Mixture(volume=10, max_epochs=3))
    assert mixed_df.columns == docs_df.columns and Counter(mixed_df.collect()) == {
        docs_df.filter("doc_id = 1").first(): 3
    }
