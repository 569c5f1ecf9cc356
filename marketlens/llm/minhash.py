"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Two signatures agree at a coordinate with probability equal to the Jaccard similarity of their shingle sets,
so a similar pair is expected to collide at `min_matches` coordinates or more. Each document is indexed by its
(coordinate, value) tokens. Prefix filtering skips its `min_matches - 1` longest posting lists, which come from
boilerplate: a pair with enough collisions still shares a token in the remaining prefix. Each candidate pair's
collisions are counted over the whole signature, and pairs with enough are verified on their full shingle sets.

A posting list may hold a huge group of duplicates, so it is processed in two passes. First its leader (the
most representative member) is compared with the others, which connects such a group in linear time. Then all
remaining pairs are compared, except those already in the same connected component. No posting list is capped.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from hashlib import blake2b
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.functions.sql import exprs, aliased_columns
from marketlens.llm.components import connected_components, label_components
from marketlens.llm.documents import texts_by_id, exclude_documents
from marketlens.llm.tasks import (
    Columns,
    flat,
    list_sizes,
    map_groups,
    map_texts,
    to_matrix,
)
from marketlens.llm.tiles import (
    find_candidate_pairs,
    iter_candidate_pairs,
    replicate_to_tiles,
)
from marketlens.llm.words import TokenizedTexts
from marketlens.llm.workspace import Workspace, stored
from marketlens.operators.ranking import first_per_key

SHINGLE_BATCH_SIZE = 2048
# A document occupies one slot in a block, plus one more per this many shingles.
SHINGLES_PER_SLOT = 2000


@dataclass(frozen=True)
class MinHash:
    """Match documents whose sets of `shingle_words`-word shingles reach the Jaccard `similarity` threshold.

    `miss_rate` bounds the false negative rate: the chance that a pair exactly at the threshold has too few collisions.
    `block_size` is the number of documents per block of a long posting list, and does not affect results.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_size: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.shingle_words < 1:
            raise ValueError("similarity must lie in (0, 1] and a shingle needs a word")
        if self.min_matches < 1:
            raise ValueError("this similarity and miss rate need more coordinates")

    @cached_property
    def min_matches(self) -> int:
        """Required collisions: the binomial quantile a similar pair misses with probability at most `miss_rate`."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    def reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether numerator / denominator meets the similarity threshold, using exact arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(10**6)
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def sets(self, batch: pa.RecordBatch) -> Columns:
        tokenized = TokenizedTexts(batch["text"].to_pylist())
        shingles = tokenized.shingles(self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(tokenized.bounds):
            ordered = np.sort(
                shingles[start:end][: max(1, end - start - self.shingle_words + 1)]
            )
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        return {"id": batch["id"], "shingles": shingle_sets}

    def sketches(self, batch: pa.RecordBatch) -> Columns:
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 2**32, (self.coordinates, 1), np.uint32
            )
            | 1
        )
        shingle_sets = self.sets(batch)["shingles"]
        return {
            "id": batch["id"],
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [
                blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets
            ],
            "signature": [
                _signature(shingles, multipliers) if len(shingles) else None
                for shingles in shingle_sets
            ],
        }

    def colliding(self, left: pa.Table, right: pa.Table) -> np.ndarray:
        """Return a mask of cross-component pairs with enough collisions that share no `earlier` posting list."""
        right_tokens = to_matrix(right["signature"])
        right_earlier = to_matrix(right["earlier"])
        sizes = left["size"].to_numpy()[:, None], right["size"].to_numpy()
        pair_mask = (
            left["component"].to_numpy()[:, None] != right["component"].to_numpy()
        )
        pair_mask &= self.reaches(np.minimum(*sizes), np.maximum(*sizes))
        for row, left_tokens, left_earlier in zip(
            pair_mask, to_matrix(left["signature"]), to_matrix(left["earlier"])
        ):
            equal = right_tokens[row] == left_tokens
            row[row] = (equal.sum(axis=1) >= self.min_matches) & ~(
                equal & left_earlier & right_earlier[row]
            ).any(axis=1)
        return pair_mask

    def confirmed(self, tile: pa.Table) -> Columns:
        """Verify candidate pairs by exact Jaccard similarity and return a spanning forest of the matches."""
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        sizes = list_sizes(tile["shingles"]).astype(np.int64)
        vocabulary, codes = np.unique(flat(tile["shingles"]), return_inverse=True)
        sets = np.split(codes, np.cumsum(sizes)[:-1])
        last_seen_row = np.full(len(vocabulary), -1, np.int32)
        edges = []
        for row, candidates in iter_candidate_pairs(tile):
            last_seen_row[sets[row]] = row
            is_shared = (
                last_seen_row[
                    np.concatenate([sets[candidate] for candidate in candidates])
                ]
                == row
            )
            overlap = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[candidates]) - sizes[candidates],
                dtype=np.int64,
            )
            matches = candidates[
                self.reaches(overlap, sizes[row] + sizes[candidates] - overlap)
            ]
            edges.append([np.full_like(matches, row), matches])
        roots = ids[label_components(len(ids), *np.concatenate(edges, axis=1))]
        return {"node": ids[ids != roots], "component": roots[ids != roots]}


def _signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute one MinHash token per coordinate: the shingle with the lowest permuted hash plus the coordinate index."""

    def select_min_shingles(batch: np.ndarray) -> np.ndarray:
        return batch[(multipliers * batch.astype(np.uint32)).argmin(axis=1)]

    if len(shingles) > SHINGLE_BATCH_SIZE:
        batches = np.array_split(
            shingles, math.ceil(len(shingles) / SHINGLE_BATCH_SIZE)
        )
        shingles = np.concatenate([select_min_shingles(batch) for batch in batches])
    return select_min_shingles(shingles) + np.arange(len(multipliers))


def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` (true for the
    document with that id).

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with fewer words than a shingle forms a
    single shingle; a text that is null or has no words matches nothing.
    Rows are deduplicated by id, rows with a null id are dropped and other columns are ignored.
    Empty input returns no rows.
    """
    texts = texts_by_id(docs).withColumnRenamed("doc_id", "id")
    with Workspace() as workspace:
        schema = "id bigint, size bigint, digest binary, signature array<bigint>"
        sketches = workspace.store(map_texts(texts, minhash.sketches, schema))
        unique_sketches = workspace.store(
            first_per_key(sketches.filter("size > 0"), ["digest"], ["id"])
        )
        indexed = workspace.store(
            _with_prefixes(unique_sketches, minhash.min_matches, workspace)
        )
        candidate_texts = texts.join(indexed.select("id"), "id", "left_semi")
        shingle_sets = workspace.store(
            map_texts(
                candidate_texts, minhash.sets, "id bigint, shingles array<bigint>"
            )
        )

        def find_edges(tiles: DataFrame) -> DataFrame:
            candidates = workspace.store(
                find_candidate_pairs(tiles, minhash.colliding)
            ).join(shingle_sets, "id")
            return workspace.store(
                map_groups(
                    candidates,
                    ["tile"],
                    minhash.confirmed,
                    "node bigint, component bigint",
                )
            )

        followers = workspace.store(
            _posting_list_followers(indexed, minhash, workspace)
        )
        first_pass = connected_components(
            find_edges(_leader_tiles(followers, indexed, workspace)), workspace
        )
        new_edges = find_edges(
            _remaining_tiles(followers, first_pass, indexed, workspace)
        )
        components = (
            first_pass
            if new_edges.isEmpty()
            else connected_components(first_pass.unionByName(new_edges), workspace)
        )

        digest_components = workspace.store(
            _with_components(unique_sketches.select("id", "digest"), components).drop(
                "id"
            )
        )
        result = sketches.join(digest_components, "digest", "left").selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(component, id) AS component_id",
        )
        return stored(result.withColumns(exprs(kept="doc_id = component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each component and preserving all columns."""
    return exclude_documents(
        docs, stored(near_duplicates(docs, minhash).filter("NOT kept").select("doc_id"))
    )


def _with_prefixes(
    sketches: DataFrame, min_matches: int, workspace: Workspace
) -> DataFrame:
    """Keep documents that share enough tokens to have a match, adding the `prefix` of tokens to index them by."""
    postings = sketches.selectExpr("id", "explode(signature) AS token")
    token_counts = workspace.store(
        postings.groupBy("token").count().filter("count > 1")
    )
    by_doc = postings.join(token_counts, "token").groupBy("id")
    tokens = by_doc.agg(
        *aliased_columns(
            tokens="sort_array(collect_list(struct(count, token))).token",
            typicality="sum(count)",
        )
    )
    prefixes = tokens.filter(f"size(tokens) >= {min_matches}").selectExpr(
        "id",
        "typicality",
        f"slice(tokens, 1, size(tokens) - {min_matches - 1}) AS prefix",
    )
    in_prefix_sql = "transform(signature, token -> array_contains(prefix, token))"
    return (
        sketches.drop("digest")
        .join(prefixes, "id")
        .withColumns(exprs(in_prefix=in_prefix_sql))
    )


def _posting_list_followers(
    indexed: DataFrame, minhash: MinHash, workspace: Workspace
) -> DataFrame:
    """Return each posting list's members other than its `leader`. `fill` is the fraction of a block each occupies."""
    fill_sql = f"(1 + size / {SHINGLES_PER_SLOT}) / {minhash.block_size} AS fill"
    postings = indexed.selectExpr(
        "id", "typicality", fill_sql, "explode(prefix) AS token"
    )
    leaders = workspace.store(
        postings.groupBy("token").agg(
            *aliased_columns(leader="min_by(id, struct(-typicality, id))")
        )
    )
    return postings.join(leaders, "token").filter("id != leader").drop("typicality")


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumns(exprs(component="coalesce(component, id)"))


def _leader_tiles(
    followers: DataFrame, indexed: DataFrame, workspace: Workspace
) -> DataFrame:
    """Build first-pass tiles pairing each leader, in its own block, with its followers from all posting lists."""
    pairs = workspace.store(followers.select("leader", "id", "fill").distinct())
    leaders = workspace.store(
        pairs.groupBy("leader").agg(*aliased_columns(blocks="ceil(sum(fill))"))
    )
    members = (
        pairs.drop("fill")
        .join(leaders, "leader")
        .unionByName(leaders.withColumns(exprs(id="leader")))
    )
    sketches = members.join(indexed.select("id", "size", "signature"), "id")
    block = "if(id = leader, 0, 1 + pmod(xxhash64(id), blocks))"
    num_paired_blocks = "if(id = leader, 1 + blocks, 1)"
    defaults = exprs(component="id", earlier="array_repeat(false, size(signature))")
    return replicate_to_tiles(
        sketches.withColumns(defaults), ["leader"], block, num_paired_blocks
    ).filter("in_first != in_second")


def _remaining_tiles(
    followers: DataFrame,
    components: DataFrame,
    indexed: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Build second-pass tiles for each posting list.

    Members outside the list's largest component are paired with each other and with that component's members.
    """
    members = workspace.store(_with_components(followers.drop("leader"), components))
    component_sizes = members.groupBy("token", "component").agg(
        *aliased_columns(fill="sum(fill)")
    )
    aggregations = aliased_columns(
        nb_components="count(*)",
        largest="min_by(component, struct(-fill, component))",
        inner_blocks="ceil(max(fill))",
        outer_blocks="ceil(sum(fill) - max(fill))",
    )
    unmerged_lists = workspace.store(
        component_sizes.groupBy("token").agg(*aggregations).filter("nb_components > 1")
    )
    sketches = workspace.store(members.join(unmerged_lists, "token")).join(
        indexed.drop("prefix", "typicality"), "id"
    )
    earlier_sql = (
        "zip_with(signature, in_prefix, (other, posted) -> posted AND other < token)"
    )
    inner_block = "outer_blocks + pmod(xxhash64(id), inner_blocks)"
    outer_block = "pmod(xxhash64(id), outer_blocks)"
    return replicate_to_tiles(
        sketches.withColumns(exprs(earlier=earlier_sql)).drop("in_prefix"),
        ["token"],
        block=f"if(component = largest, {inner_block}, {outer_block})",
        meets="outer_blocks + if(component = largest, 0, inner_blocks)",
    )
