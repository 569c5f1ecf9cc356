"""Top-k and aggregation kernels for one tile of the city-by-search score matrix.

This module runs inside Spark tasks. It imports nothing from the library and is pickled by value, so the
executors need only numpy and Arrow.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The budget sub-score is 0 at a budget-to-price ratio of BUDGET_FLOOR and rises linearly to 1 over BUDGET_SPAN.
BUDGET_FLOOR, BUDGET_SPAN = 0.6, 0.9
HALF_UP_OFFSET = 0.5 + 1e-9
# Cities per block. One block's scores for all searches in a tile take about 2 MB.
BLOCK_CITIES = 64
ALL = slice(None)


def _column_to_matrix(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per table row. Nulls become NaN."""
    return (
        pc.list_flatten(table[name])
        .to_numpy(zero_copy_only=False)
        .reshape(len(table), -1)
    )


class Scorer:
    """Vectorised scorer for all searches, for cities whose non-null sub-scores match `non_null_mask` exactly."""

    def __init__(self, searches: pa.Table, non_null_mask: np.ndarray) -> None:
        weights = _column_to_matrix(searches, "weights").T[non_null_mask]
        price_weight = searches["price_weight"].to_numpy()
        points_per_weight = 100 / np.maximum(weights.sum(axis=0) + price_weight, 1)
        self._known = non_null_mask
        self._points = weights * points_per_weight
        self._target_price = searches["target_price"].to_numpy()
        self._price_points = price_weight * points_per_weight / BUDGET_SPAN

    def scores(
        self,
        prices: np.ndarray,
        sub_scores: np.ndarray,
        searches: np.ndarray | slice = ALL,
    ) -> np.ndarray:
        """Return the rounded scores, with one row per city and one column per search."""
        scores = np.multiply.outer(1 / prices, self._target_price[searches])
        np.clip(scores, BUDGET_FLOOR, BUDGET_FLOOR + BUDGET_SPAN, out=scores)
        scores *= self._price_points[searches]
        scores += sub_scores[:, self._known] @ self._points[:, searches]
        scores += HALF_UP_OFFSET - BUDGET_FLOOR * self._price_points[searches]
        return np.floor(scores, out=scores)


def _group_indices(group_keys: np.ndarray, members: np.ndarray) -> list[np.ndarray]:
    """Group the row indices in `members` by `group_keys`, preserving their order within each group."""
    group_ids = np.unique(group_keys[members], axis=0, return_inverse=True)[1].ravel()
    return np.split(
        members[np.argsort(group_ids, kind="stable")],
        np.bincount(group_ids).cumsum()[:-1],
    )


def _iter_city_blocks(
    searches: pa.Table, cities: pa.Table, group_keys: np.ndarray
) -> Iterator[tuple[Scorer, np.ndarray]]:
    """Yield (scorer, city indices) for price-sorted blocks that share a group key and sub-score null mask."""
    non_null_mask = ~np.isnan(_column_to_matrix(cities, "sub_scores"))
    for mask_group in _group_indices(
        non_null_mask, np.argsort(cities["price"].to_numpy())
    ):
        scorer = Scorer(searches, non_null_mask[mask_group[0]])
        for group in _group_indices(group_keys, mask_group):
            for start in range(0, len(group), BLOCK_CITIES):
                yield scorer, group[start : start + BLOCK_CITIES]


def _passes(offers: np.ndarray, needs: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce(
        [np.greater_equal.outer(*pair) for pair in zip(offers.T, needs.T, strict=True)]
    )


def contenders(cities: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """Return the top-k candidates for any search: cities dominated by fewer than `size` others (the k-skyband).

    A city dominates one with the same sub-score null mask and a higher code if it is no worse in price, sub-scores or offers.
    """
    cities = cities.sort_by("code_commune")
    sub_scores = _column_to_matrix(cities, "sub_scores")
    objectives = np.column_stack(
        [
            -cities["price"].to_numpy(),
            np.nan_to_num(sub_scores),
            _column_to_matrix(cities, "offers"),
        ]
    )
    is_candidate = np.ones(len(cities), bool)
    for mask_group in _group_indices(np.isnan(sub_scores), np.arange(len(cities))):
        for start in range(0, len(mask_group), BLOCK_CITIES):
            block = mask_group[start : start + BLOCK_CITIES]
            prefix = mask_group[: start + BLOCK_CITIES]
            candidates = prefix[is_candidate[prefix]]
            is_candidate[block] = (
                _passes(objectives[candidates], objectives[block])
                & np.less.outer(candidates, block)
            ).sum(axis=0) < size
    return cities.filter(is_candidate)


def best_cities(searches: pa.Table, cities: pa.Table, size: int) -> pa.Table:
    """Return the top `size` cities that meet each search's criteria, ranked by score and then code.

    A block is scored only for searches whose current top-k it could improve, using an upper bound built from
    the block's best value for each attribute. This prunes most of the tile without changing the result.
    """
    cities = cities.sort_by([("code_commune", "descending")])
    prices = cities["price"].to_numpy()
    sub_scores = _column_to_matrix(cities, "sub_scores")
    offers = _column_to_matrix(cities, "offers")
    needs = _column_to_matrix(searches, "needs")

    def encode_sort_keys(
        scores: np.ndarray, passes: np.ndarray, city_indices: np.ndarray
    ) -> np.ndarray:
        """Pack score and code order into one sort key, or -1 for a city that fails the criteria."""
        return np.where(passes, scores * len(cities) + city_indices[:, None], -1)

    def compute_upper_bound(scorer: Scorer, block: np.ndarray) -> np.ndarray:
        scores = scorer.scores(
            prices[block].min(keepdims=True),
            sub_scores[block].max(axis=0, keepdims=True),
        )
        return encode_sort_keys(
            scores,
            _passes(offers[block].max(axis=0, keepdims=True), needs),
            block.max(keepdims=True),
        )[0]

    levels = offers[:, :2]
    bounded_blocks = [
        (compute_upper_bound(scorer, block), scorer, block)
        for scorer, block in _iter_city_blocks(searches, cities, levels)
    ]
    top_keys = np.full((len(searches), size), -1.0)
    for upper_bound, scorer, block in sorted(
        bounded_blocks, key=lambda entry: -entry[0].mean()
    ):
        active_searches = np.flatnonzero(upper_bound > top_keys[:, 0])
        scores = scorer.scores(prices[block], sub_scores[block], active_searches)
        candidate_keys = encode_sort_keys(
            scores, _passes(offers[block], needs[active_searches]), block
        )
        top_keys[active_searches] = np.partition(
            np.hstack([top_keys[active_searches], candidate_keys.T]), -size
        )[:, -size:]

    score, city_idx = np.divmod(top_keys[top_keys >= 0].astype(np.int64), len(cities))
    return pa.table(
        {
            "search_id": searches["search_id"].take(np.nonzero(top_keys >= 0)[0]),
            "code_commune": cities["code_commune"].take(city_idx),
            "price": prices[city_idx],
            "score": score,
        }
    )


def department_totals(searches: pa.Table, cities: pa.Table) -> pa.Table:
    """Compute the city count, total score and number of matching cities per search and department."""
    prices = cities["price"].to_numpy()
    sub_scores = _column_to_matrix(cities, "sub_scores")
    offers = _column_to_matrix(cities, "offers")
    codes = cities["code_departement"].combine_chunks().dictionary_encode()
    department_ids = codes.indices.to_numpy()
    needs = _column_to_matrix(searches, "needs")

    total_score = np.zeros((len(codes.dictionary), len(searches)))
    for scorer, block in _iter_city_blocks(searches, cities, department_ids):
        total_score[department_ids[block[0]]] += scorer.scores(
            prices[block], sub_scores[block]
        ).sum(axis=0)
    # Each (department, levels) group is sorted by station proximity, so a binary search counts the cities in range.
    nb_matching = np.zeros(total_score.shape, np.int64)
    for group in _group_indices(
        np.column_stack([department_ids, offers[:, :2]]), np.argsort(offers[:, 2])
    ):
        nb_near_station = len(group) - np.searchsorted(offers[group, 2], needs[:, 2])
        nb_matching[department_ids[group[0]]] += (
            nb_near_station * _passes(offers[group[:1], :2], needs[:, :2])[0]
        )

    department_idx, search_idx = np.indices(total_score.shape).reshape(2, -1)
    return pa.table(
        {
            "search_id": searches["search_id"].take(search_idx),
            "code_departement": codes.dictionary.take(department_idx),
            "nb_cities": np.bincount(department_ids)[department_idx],
            "total_score": total_score.astype(np.int64).ravel(),
            "nb_matching": nb_matching.ravel(),
        }
    )
