"""Near-duplicate detection for embeddings: filter candidates on binary codes, then verify on the full vectors.

A vector's code is its sign bits after a random rotation. Scaled by a stored factor, a code is an unbiased
estimate of the unit vector; the error has a stored norm and a uniformly random direction. Each vector is encoded
under two independent rotations, so the dot product of one vector's first estimate and another's second is an
unbiased estimate of their cosine similarity. Only pairs whose confidence bound reaches the threshold are verified.

Small groups are screened exhaustively. Large groups are bucketed with random-hyperplane locality-sensitive
hashing (LSH), using enough hash tables for a similar pair to collide with the same confidence. The cost then
grows far more slowly than the number of pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.functions.sql import exprs, identifier, aliased_columns
from marketlens.llm.components import connected_components, label_components
from marketlens.llm.documents import deduplicate_by_id
from marketlens.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    to_matrix,
    pack_bits,
    unpack_bits,
)
from marketlens.llm.tiles import (
    find_candidate_pairs,
    iter_candidate_pairs,
    replicate_to_tiles,
)
from marketlens.llm.workspace import Workspace, stored

MAX_BUCKET_BITS = 32
# Tolerance for rounding error in single-precision estimates.
ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for embedding near-duplicate detection.

    Two vectors match if their cosine similarity is at least `cosine`. `miss_rate` bounds the false negative
    probability for a pair exactly at that threshold. A code has `code_bits` bits, or one per dimension if that
    is more. `block_size` is the target number of vectors per block.
    """

    cosine: float = 0.93
    miss_rate: float = 1e-6
    code_bits: int = 256
    block_size: int = 512
    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not 0 < self.cosine < 1:
            raise ValueError("cosine must lie between 0 and 1")

    def tables(self, group_size: int) -> tuple[int, int]:
        """Return the number of LSH tables and hyperplanes per table that minimise replication of a group's codes."""
        collision_prob = 1 - math.acos(self.cosine) / math.pi
        required_tables = (
            math.log(self.miss_rate / 2) / math.log1p(-(collision_prob**n_bits))
            for n_bits in range(1, MAX_BUCKET_BITS)
        )
        choices = [
            (1, 0),
            *(
                (math.ceil(n_tables), n_bits)
                for n_bits, n_tables in enumerate(required_tables, start=1)
            ),
        ]
        return min(
            choices,
            key=lambda choice: choice[0]
            * math.ceil(group_size / 2 ** choice[1] / self.block_size),
        )

    def rotations(self, dimensions: int) -> np.ndarray:
        """Return two uniformly random isometries into the code space, seeded to be identical in every task."""
        if dimensions not in self._rotations:
            shape = 2, 8 * math.ceil(max(self.code_bits, dimensions) / 8), dimensions
            q, r = np.linalg.qr(
                np.random.default_rng([self.seed, 0]).standard_normal(shape)
            )
            self._rotations[dimensions] = (
                q * np.sign(r.diagonal(0, 1, 2))[:, None]
            ).astype(np.float32)
        return self._rotations[dimensions]

    def encode(self, vectors: np.ndarray, group_size: int) -> Columns:
        """Encode each vector as two binary codes with their `scales` and `errors`, plus one bucket per LSH table."""
        unit_vectors = _l2_normalise(vectors)
        rotations = self.rotations(unit_vectors.shape[1])
        rotated = unit_vectors @ rotations.mT
        scales = 1 / np.abs(rotated).sum(axis=2)
        errors = np.linalg.norm(
            scales[..., None] * (np.where(rotated > 0, 1.0, -1.0) @ rotations)
            - unit_vectors,
            axis=2,
        )
        (n_tables, n_bits), rng = self.tables(group_size), np.random.default_rng(
            [self.seed, 1]
        )
        signatures = (
            unit_vectors @ rng.standard_normal((unit_vectors.shape[1], n_bits)) > 0
            for _ in range(n_tables)
        )
        return {
            "codes": pack_bits(np.hstack(rotated > 0)),
            "scales": list(scales.T.astype(np.float32)),
            "errors": list(errors.T.astype(np.float32)),
            "buckets": list(
                np.column_stack(
                    [signature @ (1 << np.arange(n_bits)) for signature in signatures]
                )
            ),
        }

    def estimates(
        self, left: pa.Table, right: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise cosine estimates for two blocks, and margins bounding the underestimate for similar pairs."""
        dimensions = left["dimensions"][0].as_py()

        def decode(block: pa.Table, code_idx: int) -> np.ndarray:
            signs = np.where(
                np.hsplit(unpack_bits(block["codes"]), 2)[code_idx],
                np.float32(1),
                np.float32(-1),
            )
            return to_matrix(block["scales"])[:, [code_idx]] * (
                signs @ self.rotations(dimensions)[code_idx]
            )

        # Quantisation error is orthogonal to its own vector, so only the other vector's orthogonal component matters.
        orthogonal_norm = math.sqrt(1 - self.cosine**2)
        left_error = to_matrix(left["errors"])[:, [0]]
        right_error = to_matrix(right["errors"])[:, 1]
        projection_bound = min(
            1.0, math.sqrt(2 * math.log(4 / self.miss_rate) / max(1, dimensions - 1))
        )
        margins = projection_bound * (
            left_error * orthogonal_norm + right_error * (orthogonal_norm + left_error)
        )
        return decode(left, 0) @ decode(right, 1).T, margins + ROUNDING_MARGIN

    def promising(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        estimates, margins = self.estimates(left, right)
        return estimates + margins >= self.cosine

    def recomputed(self, tile: pa.Table) -> Columns:
        """Verify a tile's candidate pairs by exact cosine and return each vector's component root and match count.

        A pair is counted only in the first LSH table where it collides.
        """
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        unit_vectors = _l2_normalise(to_matrix(tile["vector"]))
        table_idx = int(tile["tile"][0].as_py().partition(":")[0])
        prev_buckets = to_matrix(tile["buckets"])[:, :table_idx]
        adjacency = np.zeros((len(ids), len(ids)), bool)
        for row, candidates in iter_candidate_pairs(tile):
            candidates = candidates[
                (prev_buckets[candidates] != prev_buckets[row]).all(axis=1)
            ]
            adjacency[row, candidates] = (
                unit_vectors[candidates] @ unit_vectors[row] >= self.cosine
            )
        roots = ids[label_components(len(ids), *np.nonzero(adjacency))]
        return {"id": ids, "root": roots, "n_links": (adjacency | adjacency.T) @ copies}


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise to unit length in double precision. Scaling first keeps the norm from overflowing or underflowing."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _encode_vectors(
    distinct_vectors: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    """Encode the distinct vectors. Those with the same group and dimension share a `space`, their smallest id."""
    with_dimensions = distinct_vectors.withColumns(exprs(dimensions="size(vector)"))
    spaces = with_dimensions.groupBy("label", "dimensions").agg(
        *aliased_columns(space="min(id)", size_log="ceil(log2(count(*)))")
    )
    members = with_dimensions.join(
        workspace.store(spaces), ["label", "dimensions"]
    ).drop("label")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            encoding_keys = np.column_stack([batch["dimensions"], batch["size_log"]])
            for key in np.unique(encoding_keys, axis=0):
                sub_batch = batch.filter((encoding_keys == key).all(axis=1))
                codes = config.encode(
                    to_matrix(sub_batch["vector"]), group_size=2 ** int(key[1])
                )
                yield {
                    **codes,
                    **{name: sub_batch[name] for name in ("id", "space", "dimensions")},
                }

    schema = "id bigint, space bigint, dimensions int, codes binary, scales array<float>, errors array<float>"
    return map_batches(members, encode_batches, f"{schema}, buckets array<bigint>")


def _find_edges_by_tile(
    distinct_vectors: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> DataFrame:
    encoded = workspace.store(_encode_vectors(distinct_vectors, config, workspace))
    bucket_keys = ["table", "space", "bucket"]
    entries = encoded.selectExpr("*", "posexplode(buckets) AS (table, bucket)").drop(
        "buckets"
    )
    bucket_sizes = workspace.store(
        entries.groupBy(*bucket_keys).count().filter("count > 1")
    )
    n_blocks_expr = f"ceil(count / {config.block_size})"
    tiles = replicate_to_tiles(
        entries.join(bucket_sizes, bucket_keys),
        bucket_keys,
        block=f"pmod(xxhash64(id), {n_blocks_expr})",
        meets=n_blocks_expr,
    )
    full_vectors = distinct_vectors.drop("label").join(
        encoded.select("id", "buckets"), "id"
    )
    candidates = workspace.store(find_candidate_pairs(tiles, config.promising)).join(
        full_vectors, "id"
    )
    return map_groups(
        candidates,
        ["tile"],
        config.recomputed,
        "id bigint, root bigint, n_links bigint",
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    group_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings (`vec_id`, `embedding`) into connected components.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the component) and `kept` for each vector.
    Vectors are compared only if they have the same dimension and the same non-null value in `group_column`;
    pass None to disable grouping. Null, empty and zero vectors, and those with a null or non-finite element,
    never match. Identical vectors are compared once and count as matches of each other.
    Rows are deduplicated by id and those with a null id are dropped. Other columns are ignored, and
    empty input returns no rows.
    """
    label_expr = identifier(group_column) if group_column else "0"
    deduplicated = deduplicate_by_id(vectors, "vec_id", "embedding").select(
        *aliased_columns(vec_id="bigint(vec_id)", label=label_expr, vector="embedding")
    )
    is_finite_expr = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_vectors = deduplicated.filter(
        f"label IS NOT NULL AND {is_finite_expr} AND exists(vector, x -> x != 0)"
    )
    with Workspace() as workspace:
        distinct_vectors = workspace.store(
            valid_vectors.groupBy("label", "vector").agg(
                *aliased_columns(id="min(vec_id)", copies="count(*)")
            )
        )
        tile_edges = workspace.store(
            _find_edges_by_tile(distinct_vectors, config, workspace)
        )
        degrees = tile_edges.groupBy("id").agg(*aliased_columns(n_links="sum(n_links)"))
        components = connected_components(
            tile_edges.filter("id != root").select("id", "root"), workspace
        )
        nodes = distinct_vectors.join(degrees, "id", "left").join(
            components.withColumnRenamed("node", "id"), "id", "left"
        )
        result_columns = aliased_columns(
            n_links="coalesce(n_links, 0) + copies - 1",
            component_id="coalesce(component, id)",
        )
        duplicates = workspace.store(
            nodes.select("label", "vector", *result_columns).filter("n_links > 0")
        )
        result = deduplicated.select("vec_id").join(
            valid_vectors.join(duplicates, ["label", "vector"]), "vec_id", "left"
        )
        columns_with_defaults = aliased_columns(
            n_links="coalesce(n_links, 0)",
            component_id="coalesce(component_id, vec_id)",
        )
        return stored(
            result.select("vec_id", *columns_with_defaults).withColumns(
                exprs(kept="vec_id = component_id")
            )
        )
