"""Find each sale's comparables: the nearest sales of the same dwelling type in the preceding year.

Sales are shuffled once to every large tile within their search radius, and each tile's task runs a k-nearest-neighbour
search for the sales located in it. Sales with the same location and date share one query, and only the first few of
them can be candidate comparables (`offers`).

A skewed tile, too large for one task, is first reduced to those queries and candidates, and its results are joined
back. If it is still too large it is split into smaller tiles with a shorter radius, and only the queries that still
lack comparables are then run against the full tile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from marketlens.functions.sql import call, exprs, aliased_columns, struct
from marketlens.operators.cells import (
    CELL_COLUMNS,
    with_grid_cell,
    explode_to_cells_in_radius,
)
from marketlens.operators.frames import group_for_cogroup, union_all
from marketlens.operators.joins import lookup_join, salted_join
from marketlens.operators.neighbours import find_nearest_earlier
from marketlens.operators.points import Points
from marketlens.operators.ranking import top_per_key
from marketlens.storage.scratch import materialize

SEARCH_KEY = ["type_local", "date_mutation", "longitude", "latitude"]
SALE_COLUMNS = ("id_mutation", *SEARCH_KEY, "prix_m2")
TILE_KEY = [*CELL_COLUMNS, "type_local", "period"]
NEAREST_FIELD = (
    "nearest array<struct<rank int, metres int, id_mutation string, prix_m2 double>>"
)
RESULT_SCHEMA = f"type_local string, date_mutation date, longitude double, latitude double, {NEAREST_FIELD}"
# Minimum tile width in search radii, so that few sales are replicated to a second tile.
TILE_SIZE_IN_RADII = 32
# Approximate maximum number of queries per task. The same limit applies to candidates.
MAX_TILE_SALES = 250_000
REFINEMENT_FACTOR = 8
# Cells up to this fraction of the task limit aren't split by period. Merging larger ones would use more task memory.
SMALL_CELL_SHARE = 1 / 8


@dataclass(frozen=True)
class ComparableCriteria:
    """Limits on comparables: at most `count` sales, within `max_metres` and from 1 to `max_days` days earlier."""

    count: int = 5
    max_metres: int = 2000
    max_days: int = 365

    @property
    def period(self) -> str:
        """SQL expression for a sale's time bucket. Its comparables fall in the same or the previous bucket."""
        return f"floor(unix_date(date_mutation) / {self.max_days:d})"


def _search_radius_km(metres: int) -> float:
    """Convert the radius to kilometres, adding half a metre because distances are rounded to whole metres."""
    return (metres + 0.5) / 1000


def _assign_tile(
    df: DataFrame, tile_size_m: int, criteria: ComparableCriteria
) -> DataFrame:
    return with_grid_cell(df, tile_size_m / 1000).withColumns(
        exprs(period=criteria.period)
    )


def _explode_to_tiles_in_radius(
    df: DataFrame, tile_size_m: int, radius_m: int, criteria: ComparableCriteria
) -> DataFrame:
    periods = exprs(period=f"explode(array({criteria.period}, {criteria.period} + 1))")
    return explode_to_cells_in_radius(
        df, tile_size_m / 1000, _search_radius_km(radius_m)
    ).withColumns(periods)


def _extract_points_and_dates(table: pa.Table) -> tuple[Points, np.ndarray]:
    return Points.of(table), table["date_mutation"].cast(pa.int32()).to_numpy()


def _compute_knn_lists(
    queries: pa.Table, offers: pa.Table, radius_m: int, criteria: ComparableCriteria
) -> pa.ListArray:
    """Return each query's nearest candidates within the radius, ordered by distance."""
    offers = offers.select(SALE_COLUMNS).sort_by("id_mutation")
    indices = distances = np.full((len(queries), 1), -1, np.int32)
    if len(queries) and len(offers):
        indices, distances = find_nearest_earlier(
            *_extract_points_and_dates(queries),
            *_extract_points_and_dates(offers),
            criteria.count,
            radius_m,
            criteria.max_days,
        )
    query_idx, rank = np.nonzero(indices >= 0)
    neighbours = offers.select(["id_mutation", "prix_m2"]).take(
        indices[query_idx, rank]
    )
    fields = [
        rank.astype(np.int32) + 1,
        distances[query_idx, rank],
        *(column.combine_chunks() for column in neighbours.columns),
    ]
    entries = pa.StructArray.from_arrays(
        fields, ["rank", "metres", *neighbours.column_names]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(query_idx, np.arange(len(queries) + 1)).astype(np.int32),
        entries,
    )


def _find_large_tiles(replicated_sales: DataFrame) -> DataFrame:
    """Return the tiles of large cells, flagging those with sales of their own and those too large for one task."""
    tile_counts = replicated_sales.groupBy(*TILE_KEY).agg(
        *aliased_columns(nb_sales="count(*)", is_searched="any(is_own)")
    )
    cell_total = exprs(
        in_cell=f"sum(nb_sales) OVER (PARTITION BY {', '.join(CELL_COLUMNS)}, type_local)"
    )
    large_tiles = tile_counts.withColumns(cell_total).filter(
        f"in_cell > {SMALL_CELL_SHARE * MAX_TILE_SALES}"
    )
    return materialize(
        large_tiles.select(
            *TILE_KEY,
            "is_searched",
            *aliased_columns(is_crowded=f"nb_sales > {MAX_TILE_SALES}"),
        )
    )


def _find_nearest_in_tiles(
    replicated_sales: DataFrame, large_tiles: DataFrame, criteria: ComparableCriteria
) -> DataFrame:
    """Return the sales outside skewed tiles with their `nearest` comparables.

    All periods of a small cell go to one task, which avoids replicating its sales to the following period.
    """

    def search_tile(sales: pa.Table) -> pa.Table:
        sales = sales.sort_by(
            [(name, "ascending") for name in (*SEARCH_KEY, "id_mutation")]
        )
        (points, days), is_own = (
            _extract_points_and_dates(sales),
            sales["is_own"].to_numpy(),
        )
        is_group_start = np.append(True, np.diff([days, *points]).any(axis=0))
        rank = (
            np.arange(len(sales))
            - np.flatnonzero(is_group_start)[np.cumsum(is_group_start) - 1]
        )
        queries = sales.filter(is_own & is_group_start)
        offers = sales.filter(rank < criteria.count)
        nearest = _compute_knn_lists(
            queries, offers, criteria.max_metres, criteria
        ).take(np.cumsum(is_group_start[is_own]) - 1)
        return (
            sales.select(["id_mutation", "prix_m2"])
            .filter(is_own)
            .append_column("nearest", nearest)
        )

    is_small_cell = "is_crowded IS NULL"
    is_needed = f"if({is_small_cell}, period = {criteria.period}, is_searched AND NOT is_crowded)"
    tile_sales = lookup_join(replicated_sales, large_tiles, TILE_KEY, "left").filter(
        is_needed
    )
    tiles = tile_sales.select(
        *SALE_COLUMNS,
        "is_own",
        *CELL_COLUMNS,
        *aliased_columns(period=f"if({is_small_cell}, 0, period)"),
    ).groupBy(*TILE_KEY)
    return tiles.applyInArrow(
        search_tile,
        f"{tile_sales.select('id_mutation', 'prix_m2').schema.toDDL()}, {NEAREST_FIELD}",
    )


def _expand_to_neighbour_tiles(tiles: DataFrame) -> DataFrame:
    """Return the given tiles and the neighbouring tiles that can supply candidates to them."""
    for name in CELL_COLUMNS:
        tiles = tiles.withColumns(
            exprs(**{name: f"explode(sequence({name} - 1, {name} + 1))"})
        )
    return materialize(
        tiles.withColumns(exprs(period="explode(array(period - 1, period))"))
        .select(*TILE_KEY)
        .distinct()
    )


def _compute_band_counts(
    tiled_queries: DataFrame, tiled_candidates: DataFrame
) -> DataFrame:
    """Return the number of bands (hash buckets) each side needs, for tiles with both queries and candidates."""
    band_count = f"int(ceil(count(*) / {MAX_TILE_SALES}))"
    query_tiles = materialize(
        tiled_queries.groupBy(*TILE_KEY).agg(*aliased_columns(search_bands=band_count))
    )
    grouped_candidates = lookup_join(tiled_candidates, query_tiles, TILE_KEY).groupBy(
        *TILE_KEY, "search_bands"
    )
    return materialize(grouped_candidates.agg(*aliased_columns(offer_bands=band_count)))


def _find_nearest_per_band(
    tiled_queries: DataFrame,
    tiled_candidates: DataFrame,
    band_counts: DataFrame,
    radius_m: int,
    criteria: ComparableCriteria,
) -> DataFrame:
    """Return each query's `nearest` list per candidate band for the tiles in `band_counts`, omitting empty lists."""

    def group_by_band(
        df: DataFrame, hashed_col: str, replicated_col: str
    ) -> GroupedData:
        band = f"int(pmod({call('xxhash64', SEARCH_KEY)}, {hashed_col}s))"
        all_bands = f"explode(sequence(0, {replicated_col}s - 1))"
        banded = lookup_join(df, band_counts, TILE_KEY).select(
            *df.columns,
            *aliased_columns(**{hashed_col: band, replicated_col: all_bands}),
        )
        return group_for_cogroup(banded, [*TILE_KEY, "search_band", "offer_band"])

    def search_band(queries: pa.Table, offers: pa.Table) -> pa.Table:
        nearest = _compute_knn_lists(queries, offers, radius_m, criteria)
        return (
            queries.select(SEARCH_KEY)
            .append_column("nearest", nearest)
            .filter(nearest.value_lengths().to_numpy() > 0)
        )

    cogrouped = group_by_band(tiled_queries, "search_band", "offer_band").cogroup(
        group_by_band(tiled_candidates, "offer_band", "search_band")
    )
    return cogrouped.applyInArrow(search_band, RESULT_SCHEMA)


def _find_nearest(
    queries: DataFrame,
    offers: DataFrame,
    tile_size_m: int,
    criteria: ComparableCriteria,
) -> DataFrame:
    """Return the sorted `nearest` candidates of each query with a match, capping the radius to suit the tile size."""
    radius_m = min(criteria.max_metres, tile_size_m // TILE_SIZE_IN_RADII)
    tiled_queries = _assign_tile(queries, tile_size_m, criteria)
    tiled_candidates = _explode_to_tiles_in_radius(
        offers, tile_size_m, radius_m, criteria
    )
    band_counts = _compute_band_counts(tiled_queries, tiled_candidates)
    fits_one_task = "greatest(search_bands, offer_bands) = 1"
    results = [
        _find_nearest_per_band(
            tiled_queries,
            tiled_candidates,
            band_counts.filter(fits_one_task),
            radius_m,
            criteria,
        )
    ]
    if (skewed_tiles := band_counts.filter(f"NOT {fits_one_task}")).isEmpty():
        return results[0]

    pending_queries = lookup_join(tiled_queries, skewed_tiles, TILE_KEY, "left_semi")
    if (refined_size_m := tile_size_m // REFINEMENT_FACTOR) >= TILE_SIZE_IN_RADII:
        refined_results = _find_nearest(
            pending_queries.select(*SEARCH_KEY), offers, refined_size_m, criteria
        )
        results.append(
            complete_results := materialize(
                refined_results.filter(f"size(nearest) = {criteria.count}")
            )
        )
        pending_queries = materialize(
            pending_queries.join(complete_results, SEARCH_KEY, "left_anti")
        )
    band_results = _find_nearest_per_band(
        pending_queries,
        tiled_candidates,
        _compute_band_counts(pending_queries, tiled_candidates),
        radius_m,
        criteria,
    )
    candidates = band_results.selectExpr(*SEARCH_KEY, "inline(nearest)").drop("rank")
    top_candidates = top_per_key(
        candidates,
        SEARCH_KEY,
        ["metres", "id_mutation NULLS LAST"],
        criteria.count,
        "rank",
    )
    nearest_agg = aliased_columns(
        nearest="sort_array(collect_list(struct(rank, metres, id_mutation, prix_m2)))"
    )
    return union_all([*results, top_candidates.groupBy(*SEARCH_KEY).agg(*nearest_agg)])


def comparable_sales(
    sales: DataFrame, criteria: ComparableCriteria = ComparableCriteria()
) -> DataFrame:
    """Return comparables, ordered by distance and id, and a price ratio for each dated sale with valid coordinates."""
    is_valid = (
        "date_mutation IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    valid_sales = materialize(sales.filter(is_valid).select(*SALE_COLUMNS))
    tile_size_m = TILE_SIZE_IN_RADII * max(
        criteria.max_metres, ComparableCriteria.max_metres
    )

    def filter_to_tiles(df: DataFrame, tiles: DataFrame) -> DataFrame:
        return lookup_join(
            _assign_tile(df, tile_size_m, criteria), tiles, TILE_KEY, "left_semi"
        ).select(*SALE_COLUMNS)

    tiled_sales = _assign_tile(
        valid_sales.filter("type_local IS NOT NULL"), tile_size_m, criteria
    )
    replicated_sales = _explode_to_tiles_in_radius(
        tiled_sales.withColumns(exprs(own_tile=struct(*TILE_KEY))),
        tile_size_m,
        criteria.max_metres,
        criteria,
    )
    replicated_sales = replicated_sales.withColumns(
        exprs(is_own=f"own_tile = {struct(*TILE_KEY)}")
    ).drop("own_tile")
    large_tiles = _find_large_tiles(replicated_sales)

    skewed_tiles = large_tiles.filter("is_searched AND is_crowded")
    nearby_sales = filter_to_tiles(
        valid_sales, _expand_to_neighbour_tiles(skewed_tiles)
    )
    offers = materialize(
        top_per_key(
            nearby_sales, SEARCH_KEY, ["id_mutation NULLS LAST"], criteria.count, "rank"
        )
    )
    neighbours = _find_nearest(
        filter_to_tiles(offers.filter("rank = 1"), skewed_tiles).select(*SEARCH_KEY),
        offers.drop("rank"),
        tile_size_m,
        criteria,
    )

    median = "get(sort_array(nearest.prix_m2), int((size(nearest) - 1) div 2))"
    summary_cols = aliased_columns(
        ids="nearest.id_mutation",
        farthest_m="array_max(nearest.metres)",
        comparable_prix_m2=median,
    )
    regular_results = _find_nearest_in_tiles(
        replicated_sales, large_tiles, criteria
    ).select("id_mutation", "prix_m2", *summary_cols)
    skewed_results = salted_join(
        filter_to_tiles(valid_sales, skewed_tiles),
        neighbours.select(*SEARCH_KEY, *summary_cols),
        SEARCH_KEY,
        "left",
    ).drop(*SEARCH_KEY)
    untyped_sales = valid_sales.filter("type_local IS NULL").drop(*SEARCH_KEY)
    results = union_all([regular_results, skewed_results]).unionByName(
        untyped_sales, allowMissingColumns=True
    )
    return results.select(
        "id_mutation",
        *aliased_columns(
            comparable_ids="coalesce(ids, array())",
            nb_comparables="coalesce(array_size(ids), 0)",
        ),
        "farthest_m",
        "comparable_prix_m2",
        *aliased_columns(price_ratio="prix_m2 / comparable_prix_m2"),
    )
