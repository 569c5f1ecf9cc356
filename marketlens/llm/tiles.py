"""Tiled pairwise comparison for buckets that may be too large for one task, without materialising a row per pair.

Each bucket is split into blocks, and a tile is a pair of blocks. The first pass compares compact sketches of
the members and records each tile's candidate pairs in a bitmap. Full data is then fetched only for the
candidates, once per tile, and a second pass verifies those pairs.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.functions.sql import exprs
from marketlens.llm.tasks import Columns, map_groups, pack_bits, unpack_bits


def replicate_to_tiles(
    members: DataFrame, bucket_keys: Sequence[str], block: str, meets: str
) -> DataFrame:
    """Replicate each member to every `tile` that pairs its `block` with one of the bucket's first `meets` blocks.

    `block` and `meets` are SQL expressions.
    """
    replicated = members.withColumns(exprs(block=block)).selectExpr(
        "*", f"explode(sequence(0, {meets} - 1)) AS other"
    )
    tile_key_sql = f"concat_ws(':', {', '.join(bucket_keys)}, least(block, other), greatest(block, other))"
    return replicated.withColumns(
        exprs(tile=tile_key_sql, in_first="block <= other", in_second="block >= other")
    )


def find_candidate_pairs(
    tiles: DataFrame, prefilter: Callable[[pa.Table, pa.Table], np.ndarray]
) -> DataFrame:
    """Return `tile`, `id` and a `partners` bitmap for each member of a candidate pair.

    `prefilter` takes a tile's two blocks and returns a boolean matrix marking the candidate pairs.
    """

    def find_tile_candidates(tile: pa.Table) -> Columns:
        tile = tile.sort_by("id")
        left_indices, right_indices = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("in_first", "in_second")
        )
        pair_mask = np.zeros((len(tile), len(tile)), bool)
        if len(left_indices) and len(right_indices):
            pair_mask[np.ix_(left_indices, right_indices)] = prefilter(
                tile.take(left_indices), tile.take(right_indices)
            )
        pair_mask = np.triu(pair_mask | pair_mask.T, 1)
        candidate_indices = np.flatnonzero(
            pair_mask.any(axis=0) | pair_mask.any(axis=1)
        )
        candidates = tile.select(["tile", "id"]).take(candidate_indices)
        return {
            "tile": candidates["tile"],
            "id": candidates["id"],
            "partners": pack_bits(
                pair_mask[np.ix_(candidate_indices, candidate_indices)]
            ),
        }

    return map_groups(
        tiles, ["tile"], find_tile_candidates, "tile string, id bigint, partners binary"
    )


def iter_candidate_pairs(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each candidate's row index with the later rows to compare it against. `tile` must be sorted by id."""
    for row_index, partner_mask in enumerate(unpack_bits(tile["partners"])):
        if partner_mask.any():
            yield row_index, np.flatnonzero(partner_mask)
