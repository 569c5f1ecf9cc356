"""Compare each distributed operator with a brute-force reference on data split across many partitions."""

from collections import defaultdict
from itertools import accumulate
from random import Random
from statistics import fmean, median_low

import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, desc

from marketlens.operators import paging
from marketlens.operators.dominance import dominance_totals
from marketlens.operators.joins import lookup_join, salted_join
from marketlens.operators.medians import lower_medians
from marketlens.operators.nearest import with_nearest_site
from marketlens.operators.ordered import (
    BLOCK_COLUMN,
    OrderedScan,
    with_global_row_number,
    running_max,
    running_sum,
)
from marketlens.operators.paging import Page, paginate, sort_key
from marketlens.operators.ranking import latest_year_per_key, deduplicate_by_key
from marketlens.operators.tiles import reduce_tiles
from marketlens.operators.trimming import trim_until_stable
from tests.support.brute_force import great_circle_km, compute_trimmed_stats
from tests.support.comparison import sorted_rows
from tests.support.rows import frame

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


@pytest.mark.parametrize("max_bytes_sorted_whole", [0, 2**62])
def test_lower_medians(spark, monkeypatch, max_bytes_sorted_whole):
    monkeypatch.setattr(
        "marketlens.operators.medians.MAX_BYTES_SORTED_WHOLE", max_bytes_sorted_whole
    )
    rng = Random(1)
    keys = (
        ["hot"] * 400
        + [None] * 6
        + [f"k{size}" for size in range(1, 9) for _ in range(size)]
    )
    rows = [
        (key, float(rng.randrange(1000, 1030)), rng.uniform(-0.1, 0.1)) for key in keys
    ]
    df = frame(spark, "k string, a double, b double", rows)
    expected = {
        (
            key,
            median_low(a for a, _ in pairs),
            median_low(b for _, b in pairs),
            len(pairs),
            fmean(a for a, _ in pairs),
        )
        for key, pairs in group_rows(rows).items()
    }
    assert (
        set(
            sorted_rows(
                lower_medians(df, ["k"], {"a": "a", "b": "b"}, "n", mean="mean")
            )
        )
        == expected
    )


def test_running_aggregates_span_blocks_of_skewed_key(spark):
    rng = Random(2)
    rows = [
        (rng.choice(["hot", "hot", "hot", "cold", None]), position, rng.randrange(100))
        for position in range(600)
    ]
    scan = OrderedScan.of(
        frame(spark, "k string, turn int, x int", rows), ["k"], ["turn"]
    )
    result_df = scan.add(
        total=running_sum("x"), record=running_max("x").before_row()
    ).rows()

    expected = set()
    for key, group in group_rows(rows).items():
        positions, values = zip(*group, strict=True)
        previous_maxima = [None, *accumulate(values, max)]
        expected |= {
            (key, *row)
            for row in zip(
                positions, values, accumulate(values), previous_maxima, strict=False
            )
        }
    assert set(sorted_rows(result_df)) == expected
    assert scan.blocks.filter("k = 'hot'").select(BLOCK_COLUMN).distinct().count() >= 4


def test_global_row_number_follows_sort_order(spark):
    df = frame(spark, "x int", [(x,) for x in Random(3).sample(range(500), 500)])
    assert sorted_rows(with_global_row_number(df, [desc("x")], "n")) == [
        (x, 500 - x) for x in range(500)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_splits_skewed_key(spark, how):
    skewed_df = spark.range(0, 2_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 7, 6)) AS k"
    )
    lookup_df = frame(
        spark,
        "k bigint, answer string",
        [(0, "a"), (0, "b"), (1, "c"), (9, "d"), (None, "e")],
    )
    joined_df = salted_join(skewed_df, lookup_df, ["k"], how, rows_per_slice=200)
    assert sorted_rows(joined_df) == sorted_rows(skewed_df.join(lookup_df, "k", how))
    partitions = {
        partition
        for key, partition in sorted_rows(
            joined_df.selectExpr("k", "spark_partition_id()")
        )
        if key == 0
    }
    assert len(partitions) >= 3


@pytest.mark.parametrize(("max_bytes", "is_shuffled"), [(10_000, False), (100, True)])
def test_lookup_join_broadcasts_only_small_tables(
    spark, capsys, max_bytes, is_shuffled
):
    lookup_df = spark.range(2).selectExpr("id", "repeat('x', 60) AS text")
    joined_df = lookup_join(spark.range(3), lookup_df, ["id"], "left", max_bytes)
    joined_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled
    assert sorted_rows(joined_df) == [(0, "x" * 60), (1, "x" * 60), (2, None)]


def test_deduplication_keeps_one_row_per_key(spark):
    df = frame(
        spark,
        "k string, name string, year int",
        [("a", None, 2022), ("a", "é", 2011), ("a", "Z", 2016)],
    )
    assert sorted_rows(deduplicate_by_key(df, "k")) == [("a", "Z", 2016)]
    assert sorted_rows(latest_year_per_key(df, "k")) == [("a", None, 2022)]


@pytest.mark.parametrize("crowded", [False, True])
def test_nearest_site_is_exact_at_poles_and_antimeridian(spark, crowded):
    rng = Random(4)

    def sample_coords(count: int, stddev: float) -> list[tuple[float, float]]:
        centres = rng.choices(
            [(2.3, 48.8), (0, 0), (180, -20), (30, 89.5), (-100, -90), (362.3, 131.2)],
            k=count,
        )
        return [
            (lon + rng.gauss(0, stddev), lat + rng.gauss(0, stddev))
            for lon, lat in centres
        ]

    equidistant_coords = [(60.25, 10.0), (59.75, 10.0), (69.75, 10.0), (70.25, 10.0)]
    site_coords = sample_coords(150, 0.7) + sample_coords(40, 0.01) + equidistant_coords
    sites = [
        (f"s{i:03}", *coords) for i, coords in enumerate(site_coords + site_coords[:20])
    ]
    point_coords = [
        *sample_coords(1_200, 1.5),
        *sample_coords(200, 0.02),
        *site_coords[:20],
        (60.0, 10.0),
        (70.0, 10.0),
    ]
    points = [(point_id, *coords) for point_id, coords in enumerate(point_coords)]
    expected = {-1: (None, None)}
    for point_id, *coords in points:
        km, site = min(
            (great_circle_km(*coords, lon, lat), name) for name, lon, lat in sites
        )
        expected[point_id] = (
            (site, pytest.approx(km, abs=1e-6)) if km <= 150 else (None, None)
        )

    nearest_df = with_nearest_site(
        frame(
            spark,
            "n int, longitude double, latitude double",
            [*points, (-1, None, 48.8)],
        ),
        frame(
            spark,
            "name string, longitude double, latitude double",
            [*sites, ("nowhere", 2.3, None)],
        ),
        150.0,
        crowded,
    )
    actual = sorted_rows(
        nearest_df.select("n", "nearest.site.name", "nearest.distance_km")
    )
    assert len(actual) == len(expected)
    assert {point_id: (site, km) for point_id, site, km in actual} == expected


@pytest.mark.parametrize("nb_heights", [1, 15, 16, 17, 300])
def test_dominance_totals(spark, nb_heights):
    rng = Random(nb_heights)
    points = [
        (float(rng.randrange(40)), rng.randrange(-2, 2 * nb_heights + 2) / 2, 2)
        for _ in range(500)
    ]
    query_points = {
        (float(rng.randrange(-1, 42)), float(y))
        for y in range(nb_heights)
        for _ in range(2)
    }
    expected = set()
    for x, y in query_points:
        if y_values := [
            point_y for point_x, point_y, _ in points if point_x <= x and point_y >= y
        ]:
            expected.add((x, y, 2 * len(y_values), max(y_values)))
    totals_df = dominance_totals(
        frame(spark, "x double, y double, w int", points),
        frame(spark, "x double, y double", list(query_points) * 2),
        ["w"],
    )
    assert set(sorted_rows(totals_df.dropna())) == expected


def test_tiles_cover_every_cell_once(spark):
    def aggregate_tile(rows: pa.Table, columns: pa.Table) -> pa.Table:
        total = sum(rows["id"].to_pylist()) * sum(columns["id"].to_pylist())
        return pa.table({"cells": [len(rows) * len(columns)], "total": [total]})

    tiles_df = reduce_tiles(
        spark.range(100),
        spark.range(70),
        aggregate_tile,
        "cells bigint, total bigint",
        tile=(30, 25),
    )
    cell_counts, totals = zip(*sorted_rows(tiles_df), strict=True)
    assert (len(cell_counts), sum(cell_counts), sum(totals)) == (
        12,
        7_000,
        sum(range(100)) * sum(range(70)),
    )


@pytest.mark.parametrize("batch_size", ["7", "10000"])
def test_outlier_trimming_iterates_until_convergence(spark, configure, batch_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    rng = Random(5)
    groups = {
        f"g{n}": [1 + int(rng.lognormvariate(4, 1.2)) for _ in range(n)]
        for n in (*range(1, 60), 3_000)
    }
    groups |= {
        "flat": [7] * 20 + [8],
        "doubling": [2**power for power in range(30)],
        "fence": [*range(1, 12), 18],
    }
    df = frame(
        spark,
        "k string, x bigint",
        [(key, x) for key, values in groups.items() for x in values],
    )
    expected = sorted(
        (key, *compute_trimmed_stats(values)) for key, values in groups.items()
    )
    assert sorted_rows(trim_until_stable(df, ["k"], "x", 10)) == expected
    assert max(row[3] for row in expected) >= 4


@pytest.mark.parametrize("top_k_depth", [paging.TOP_K_DEPTH, 0])
def test_top_k_and_deep_pagination_return_same_rows(spark, monkeypatch, top_k_depth):
    monkeypatch.setattr(paging, "TOP_K_DEPTH", top_k_depth)
    df = frame(
        spark, "k string, x int", [("a", None), ("b", 2), ("c", 9), ("d", 2), ("e", 5)]
    )

    def get_page(page_number: int) -> list[tuple]:
        return sorted_rows(
            paginate(df, [sort_key("x", "desc"), asc("k")], Page(page_number, 3))
        )

    assert get_page(2) == [(4, 5, 2, "d", 2), (5, 5, 2, "a", None)]
    assert get_page(3) == []


@pytest.mark.parametrize(
    "ask",
    [
        lambda: Page(0),
        lambda: Page(1, 0),
        lambda: Page(1, 40_001),
        lambda: sort_key("x", "up"),
    ],
)
def test_rejects_invalid_pagination_arguments(ask):
    with pytest.raises(ValueError):
        ask()
