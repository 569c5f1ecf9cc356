"""A distributed n-gram language model with Katz backoff, for training and scoring on corpora of any size.

    P(w | h) = d(c) c / total(h)       if hw is stored, with count c and Good-Turing discount d
             = backoff(h) P(w | h')    otherwise, where h' is h without its first word

The backoff weight redistributes exactly the probability mass left over by discounting to the words not stored after h.
The leftover unigram mass is assigned to the unknown word.

Words are encoded as integer IDs, with lower IDs for frequent words. An n-gram is a sequence of word IDs, which also
identify its context and suffix. Only the highest order is counted from the texts; each lower order is aggregated from
the one above it. The model is a table sharded by context hash, so a single lookup returns either an n-gram's
probability or its context's backoff, and only unmatched tokens continue to the next order. Skewed shards are salted
across several tasks. Nothing is broadcast. Documents are batched into blocks, n-grams stay packed throughout, at a few
bytes each, and a task unpacks one block or shard at a time. Blocks and shards are bucketed, so a lookup shuffles only
its requests and responses.

Terminology: a cell is a packed batch of entries sent to or from one shard, a lane is a salt value of a shard, and a
slot is a shard's bucket key.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, from_json, lit, pmod, sequence, xxhash64

from marketlens.functions.sql import exprs
from marketlens.llm.documents import texts_by_id
from marketlens.llm.planes import from_planes, to_planes, from_planes_with_bounds
from marketlens.llm.tasks import (
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    map_texts,
    pack_values,
    unpack_values,
)
from marketlens.llm.words import TokenizedTexts, mix64, offsets_within_groups
from marketlens.llm.workspace import BucketSpec, Workspace, stored, write_table
from marketlens.operators.frames import estimate_size_bytes, union_all
from marketlens.storage import files

# Sentinel hashes for the begin-of-text and end-of-text tokens, and the two reserved word IDs.
BEGIN, END = 2**40, 2**41
UNKNOWN_NUMBER, BEGIN_NUMBER = 0, 1
# Two word IDs must fit in one 64-bit key.
MAX_WORD_NUMBER = 2**32 - 1
BLOCK_BYTES = 4 * 2**20
KEYS_PER_SEARCH = 1024
TOKENS_PER_SHARD = 1_000_000
# A shard is skewed if its load exceeds TOKENS_PER_SHARD by this factor, as happens with a very frequent word or phrase.
SKEW_FACTOR = 1.5
# A large corpus is shuffled in several passes, each of which frees its shuffle files before the next.
MIN_BYTES_PER_PASS, MAX_PASSES = 50 * 2**20, 3
# The multiplier is odd, so hashing 32-bit integers with it is collision-free.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
BLOCK_SCHEMA = "block bigint, n_tokens bigint, doc_ids binary, lengths binary, vocabulary binary, tokens binary"
# `entries` is a matrix with one column per n-gram: its word IDs, followed by any counts.
CELL_SCHEMA = "shard int, entries binary"
VOCABULARY_SCHEMA = f"{CELL_SCHEMA}, key binary"
SHARD_SCHEMA = f"{CELL_SCHEMA}, contexts binary, suffix_mass binary, slot int"
COUNTS_OF_COUNTS_FIELD = "counts_of_counts array<bigint>"
# The number of n-grams a block will send to each shard.
LOAD_FIELD = "load array<bigint>"
ENCODED_BLOCK_SCHEMA = f"{BLOCK_SCHEMA}, counts binary, {LOAD_FIELD}"
SCORING_STATE_SCHEMA = f"block bigint, docs binary, log_probs binary, grams binary, pending binary, backoff binary, {LOAD_FIELD}"
SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, unigram_log_prob double, log_prob double"
CONTEXT, SUFFIX = slice(None, -1), slice(1, None)

type Matrix = np.ndarray | Sequence[np.ndarray]

# Freeing an array this large raises glibc's mmap threshold, so smaller arrays reuse memory instead of mapping new pages.
np.empty(31 * 2**20, np.uint8)


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing settings. Counts up to `max_discounted` are discounted, and by default every n-gram is stored.
    Raising `min_count` prunes rarer n-grams of order 2 and above, whose full counts go to the backoff mass.
    """

    order: int = 3
    max_discounted: int = 5
    min_count: int = 1


@dataclass(frozen=True)
class KatzModel:
    """A persisted model. `n_tokens` and `n_types` count total and distinct training tokens, including end tokens.

    `discounts` holds each order's discount ratios, indexed by count; the last ratio also applies to all higher counts.
    `buckets` is the bucket count of the n-gram and document tables; if it is 0, they are shuffled on every use.
    `slots` holds the bucket key of each shard.
    """

    folder: str
    order: int
    shards: int
    n_tokens: int
    n_types: int
    unknown_log_prob: float
    discounts: list[list[float]]
    has_documents: bool = False
    buckets: int = 0
    slots: Sequence[int] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            **{**files.read_json(spark, f"{folder}/model.json"), "folder": folder}
        )

    def _read(self, spark: SparkSession, name: str, ddl: str, key: str) -> DataFrame:
        if self.buckets:
            return BucketSpec(key, self.buckets).read(
                spark, f"{self.folder}/{name}", ddl
            )
        return spark.read.schema(ddl).parquet(
            f"{self.folder}/{name}", recursiveFileLookup=True
        )

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Read the vocabulary: one row per `shard`, with sorted word hashes in `key` and IDs and counts in `entries`."""
        return spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{self.folder}/words")

    def documents(self, spark: SparkSession) -> DataFrame:
        """Read the training documents as blocks of word IDs."""
        if not self.has_documents:
            raise ValueError("the model was trained without keep_documents")
        return self._read(spark, "documents", ENCODED_BLOCK_SCHEMA, "block")

    def table(self, spark: SparkSession, order: int) -> DataFrame:
        """Read the stored n-gram table for an order of 2 or higher, with one row per `shard`.

        `contexts` holds each context's words, number of continuations and total. `entries` holds the last word and count
        of each continuation. `suffix_mass` is the per-context sum of the discounted counts of their suffixes.
        """
        return self._read(spark, f"ngrams/order={order}", SHARD_SCHEMA, "slot")

    def ngrams(self, spark: SparkSession) -> DataFrame:
        """Return all n-grams as little-endian 64-bit arrays, with one row per `order` and `shard`.

        `key`, `words` and `count` are per n-gram. `contexts` holds each context's words, and `mass` and `suffix_mass`
        hold the summed discounted counts of its continuations and of their suffixes, respectively.
        """
        ngram_fields = "key binary, words binary, count binary"
        context_fields = "contexts binary, mass binary"
        ddl = f"shard int, {ngram_fields}, {context_fields}, suffix_mass binary, order int"

        def decode_shard(shard: pa.RecordBatch) -> Columns:
            order = shard["order"][0].as_py()
            context_columns = dict.fromkeys(("contexts", "mass", "suffix_mass"), [b""])
            *words, counts = from_planes(shard["entries"], 2).astype("<i8")
            if order > 1:
                *contexts, sizes, _ = from_planes(shard["contexts"], order + 1).astype(
                    "<i8"
                )
                mass = _sum_by_group(
                    context_ids := _run_ids(sizes),
                    _apply_discounts(counts, self.discounts[order - 1]),
                )
                words = [*_gather(contexts, context_ids), *words]
                context_columns = {
                    "contexts": pack_values(np.transpose(contexts)),
                    "mass": pack_values(mass),
                }
            ngram_columns = {
                "key": pack_values(_ngram_keys(words)),
                "words": pack_values(np.transpose(words)),
                "count": pack_values(counts),
            }
            return {**_to_column_dict(shard), **ngram_columns, **context_columns}

        tables = {
            order: self.table(spark, order) for order in range(2, self.order + 1)
        } | {1: self.vocabulary(spark)}
        return union_all(
            _map_rows(df.withColumn("order", lit(n)), decode_shard, ddl)
            for n, df in tables.items()
        )


def good_turing_discounts(
    counts_of_counts: Mapping[int, int], max_discounted: int
) -> dict[int, float]:
    """Return the Katz discount ratio for each small count. Counts with an estimate outside (0, 1) are not discounted."""
    mass = [
        count * counts_of_counts.get(count, 0) for count in range(max_discounted + 2)
    ]
    if mass[1] <= mass[-1]:
        return {}
    correction = mass[-1] / mass[1]
    ratios = {
        c: (mass[c + 1] / mass[c] - correction) / (1 - correction)
        for c in range(1, max_discounted + 1)
        if mass[c]
    }
    return {count: ratio for count, ratio in ratios.items() if 0 < ratio < 1}


def _apply_discounts(counts: np.ndarray, ratios: Sequence[float]) -> np.ndarray:
    return counts * np.take(ratios, counts, mode="clip")


def _run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's run index, given the run lengths."""
    return np.repeat(np.arange(len(sizes)), sizes)


def _sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, values).astype("<f8", copy=False)


def _unigram_denominator(n_tokens: int, ratios: Sequence[float]) -> int:
    """Return the token count, plus one if no word was discounted, so the unknown word keeps a nonzero probability."""
    return n_tokens + (min(ratios) == 1)


def _unpack_int64(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return unpack_values(batch[name], "<i8")


def _to_column_dict(batch: pa.RecordBatch | pa.Table) -> dict:
    return dict(zip(batch.column_names, batch.columns))


def _map_rows(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    return map_batches(
        df,
        lambda batches: (
            func(b.slice(row, 1)) for b in batches for row in range(len(b))
        ),
        ddl,
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and the indices that sort them.

    A plain sort with the indices packed into the low bits is several times faster than `argsort`. Keys too wide to
    leave room for the indices lose their own low bits, and the few runs that end up out of order are re-sorted.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    spare_bits = (
        63 - max(int(keys.max(initial=0)), ~int(keys.min(initial=0))).bit_length()
    )
    packed = np.left_shift(keys, spare_bits, dtype=np.int64)
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.int32)
    packed.sort()
    indices = packed & index_mask
    if spare_bits >= index_mask.bit_length():
        return np.right_shift(packed, spare_bits, out=packed), indices
    sorted_keys = keys.take(indices)
    runs = np.unique(packed[1:][sorted_keys[1:] < sorted_keys[:-1]] & ~index_mask)
    starts = np.searchsorted(packed, runs)
    sizes = np.searchsorted(packed, runs | index_mask, side="right") - starts
    unsorted_idx = np.repeat(starts, sizes) + offsets_within_groups(sizes)
    resorted_idx = unsorted_idx.take(
        np.argsort(sorted_keys.take(unsorted_idx), kind="stable")
    )
    sorted_keys[unsorted_idx], indices[unsorted_idx] = sorted_keys.take(
        resorted_idx
    ), indices.take(resorted_idx)
    return sorted_keys, indices


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the indices that sort all keys, and each group's start offset in those indices."""
    sorted_keys, indices = _sort_with_indices(keys)
    starts = _run_starts(sorted_keys)
    return sorted_keys.take(starts), indices, starts


def _factorise(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    sorted_keys, indices = _sort_with_indices(keys)
    is_first = _run_start_mask(sorted_keys)
    return sorted_keys.take(np.flatnonzero(is_first)), _scatter(
        np.cumsum(is_first, dtype=np.int32) - 1, indices
    )


def _scatter(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Write each value to its index in a new array. This is the inverse of `take(indices)`."""
    result = np.empty_like(values)
    result[indices] = values
    return result


def _search_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return each key's index in `sorted_keys`, or -1 if it is absent.

    Keys are searched in small batches, each bounded by its min and max, which is fast if they are roughly sorted.
    """
    indices = np.full(len(keys), -1)
    if not len(sorted_keys):
        return indices
    starts = np.arange(0, len(keys), KEYS_PER_SEARCH)
    lows, highs = (
        np.searchsorted(sorted_keys[:-1], ufunc.reduceat(keys, starts)).tolist()
        for ufunc in (np.minimum, np.maximum)
    )
    for start, low, high in zip(starts.tolist(), lows, highs):
        batch = slice(start, start + KEYS_PER_SEARCH)
        np.add(sorted_keys[low:high].searchsorted(keys[batch]), low, out=indices[batch])
    indices[sorted_keys.take(indices) != keys] = -1
    return indices


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_run_start_mask(sorted_values))


def _run_values_and_bounds(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the boundaries of their runs."""
    starts = _run_starts(sorted_values)
    return sorted_values[starts], np.append(starts, len(sorted_values))


def _run_sums(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    cumulative = np.cumsum(counts, dtype=np.int64)
    return np.diff(cumulative.take(starts[1:] - 1), prepend=0, append=cumulative[-1])


def _ngram_keys(grams: Matrix) -> np.ndarray:
    factors = mix64(np.arange(1, len(grams) + 1)) | 1
    keys = grams[0] * factors[0]
    for words, factor in zip(grams[1:], factors[1:]):
        keys += words * factor
    return keys


def _sort_keys(grams: Matrix) -> np.ndarray:
    """Return the sort keys within a shard. Up to two 32-bit IDs are sorted by the first, which then compresses well."""
    if len(grams) > 2:
        return _ngram_keys(grams)
    if len(grams) == 1:
        return grams[0].astype(np.int64)
    keys = np.left_shift(grams[0], 32, dtype=np.int64)
    keys |= grams[-1].astype(np.uint32) * HASH_MULTIPLIER
    return keys


def _entry_keys(
    context: np.ndarray, last_words: np.ndarray, word_bits: int = 32
) -> np.ndarray:
    """Return composite sort keys for continuations: the context index, then the word ID."""
    keys = context << word_bits
    keys |= last_words
    return keys


def _gather(entries: Matrix, indices: np.ndarray) -> list[np.ndarray]:
    return [row.take(indices) for row in entries]


def _shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    shard_ids = keys >> 33
    shard_ids += 2**30
    shard_ids *= n_shards
    shard_ids >>= 31
    return shard_ids


def _split_by_shard(sorted_shard_ids: np.ndarray, entries: Matrix) -> dict:
    """Split entries that are already sorted by shard into one row per non-empty `shard`."""
    shard_ids, bounds = _run_values_and_bounds(sorted_shard_ids)
    return {"shard": shard_ids, "entries": to_planes(entries, bounds)}


def _route(words: Matrix, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's destination index when sorted by the shard of `words`, and the boundaries of all shards.

    Scattering entries to their destinations scans memory once, whereas gathering them scans it once per shard.
    """
    shard_ids = _shard_ids(_ngram_keys(words), n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    sort_idx = np.argsort(shard_ids, kind="stable")
    destinations = _scatter(np.arange(len(sort_idx), dtype=np.int32), sort_idx).astype(
        np.intp
    )
    return destinations, np.searchsorted(
        shard_ids, np.arange(n_shards + 1).astype(shard_ids.dtype), sorter=sort_idx
    )


def _pack_cells(words: Matrix, n_shards: int, entries: Matrix) -> list[bytes | None]:
    """Hash-partition entries by `words` into one packed cell per shard, with None for empty shards."""
    destinations, bounds = _route(words, n_shards)
    cells = to_planes([_scatter(row, destinations) for row in entries], bounds)
    return [cell if size else None for cell, size in zip(cells, np.diff(bounds))]


def _partition_entries(words: Matrix, n_shards: int, entries: Matrix) -> dict:
    """Hash-partition entries by `words` into one row per non-empty `shard`."""
    cells = {
        shard: cell
        for shard, cell in enumerate(_pack_cells(words, n_shards, entries))
        if cell
    }
    return {"shard": list(cells), "entries": list(cells.values())}


def _filter_by_shard(grams: Matrix, key_slice: slice, wanted: np.ndarray) -> Matrix:
    """Keep the n-grams whose context or suffix (`key_slice`) hashes to a shard in the `wanted` mask."""
    return _gather(
        grams,
        np.flatnonzero(
            wanted.take(_shard_ids(_ngram_keys(grams[key_slice]), len(wanted)))
        ),
    )


def _shard_load(words: Matrix, n_shards: int) -> np.ndarray:
    return np.bincount(_shard_ids(_ngram_keys(words), n_shards), minlength=n_shards)


def _sum_arrays(df: DataFrame, array_col: str) -> dict[int, int]:
    return dict(
        df.selectExpr(f"posexplode({array_col})").groupBy("pos").sum("col").collect()
    )


def _total_load(blocks: DataFrame, n_shards: int) -> np.ndarray:
    loads = _sum_arrays(blocks, "load")
    return np.array([loads.get(shard, 0) for shard in range(n_shards)])


def _lanes(load: np.ndarray) -> np.ndarray:
    """Return the number of tasks each shard needs to keep the load per task within the skew threshold."""
    return np.maximum(1, np.ceil(load / (SKEW_FACTOR * TOKENS_PER_SHARD))).astype(int)


def _lookup_by_shard(values: Sequence[int]) -> Column:
    """Return a column that indexes `values` by each row's `shard`."""
    return from_json(lit(json.dumps(list(values))), "array<int>")[col("shard")]


def _passes(docs: DataFrame) -> int:
    return min(MAX_PASSES, 1 + estimate_size_bytes(docs) // MIN_BYTES_PER_PASS)


def _shard_ranges(n_shards: int, passes: int) -> list[range]:
    """Split the shards into one contiguous range per pass."""
    return [
        range(*part)
        for part in pairwise(
            np.linspace(0, n_shards, min(passes, n_shards) + 1, dtype=int)
        )
    ]


def _shard_mask(part: range | np.ndarray, n_shards: int) -> np.ndarray:
    return np.isin(np.arange(n_shards), part)


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]


def _build_token_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize texts into blocks, wrapping each in BEGIN and END. `tokens` indexes the sorted hashes in `vocabulary`."""

    def build_block(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"].to_pylist())
        doc_ids = batch["doc_id"].to_numpy()
        padded = np.insert(
            words.hashes, np.repeat(words.bounds, 2)[1:-1], [BEGIN, END] * len(batch)
        )
        vocabulary, tokens = _factorise(padded)
        columns = {
            "doc_ids": pack_values(doc_ids),
            "lengths": pack_values(words.counts + 2),
            "vocabulary": pack_values(vocabulary),
        }
        return {
            "block": doc_ids[:1],
            "n_tokens": [len(padded) - len(doc_ids)],
            **columns,
            "tokens": to_planes([tokens]),
        }

    return map_texts(texts, build_block, BLOCK_SCHEMA, BLOCK_BYTES)


def _unpack_tokens(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    return from_planes(block["tokens"], 1)[0]


def _count_histogram(counts: np.ndarray, smoothing: SmoothingConfig) -> dict:
    return {
        "counts_of_counts": [
            np.bincount(np.minimum(counts, smoothing.max_discounted + 2))
        ]
    }


def _discount_ratios(
    counts_of_counts: Mapping[int, int], smoothing: SmoothingConfig
) -> list[float]:
    discounts = good_turing_discounts(counts_of_counts, smoothing.max_discounted)
    return [discounts.get(count, 1.0) for count in range(smoothing.max_discounted + 2)]


def _build_vocabulary(
    blocks: DataFrame, smoothing: SmoothingConfig, n_shards: int
) -> DataFrame:
    """Count every word and assign it an ID, round-robin across shards and by descending frequency within each."""
    max_word_id = MAX_WORD_NUMBER

    def count_block_words(block: pa.RecordBatch) -> Columns:
        words = _unpack_int64(block, "vocabulary")
        counts = np.bincount(_unpack_tokens(block))
        shard_ids, bounds = _run_values_and_bounds(_shard_ids(words, n_shards))
        return {
            "shard": shard_ids,
            "key": pack_values(words, bounds),
            "times": to_planes([counts], bounds),
        }

    def assign_word_ids(cells: pa.Table) -> Columns:
        words, word_idx = _factorise(_unpack_int64(cells, "key"))
        counts = np.bincount(word_idx, from_planes(cells["times"], 1)[0]).astype(
            np.int64
        )
        available_ids = (
            BEGIN_NUMBER
            + 1
            + cells["shard"][0].as_py()
            + n_shards * np.arange(len(words))
        )
        if available_ids[-1] > max_word_id:
            raise OverflowError(
                f"the corpus has too many distinct words to number them up to {max_word_id}"
            )
        word_ids = _scatter(available_ids, np.argsort(-counts, kind="stable"))
        word_ids[words == BEGIN] = BEGIN_NUMBER
        columns = {"key": pack_values(words), "entries": to_planes([word_ids, counts])}
        return {
            "shard": cells["shard"][:1],
            **columns,
            **_count_histogram(counts[words != BEGIN], smoothing),
        }

    cells = _map_rows(
        blocks.select("vocabulary", "tokens"),
        count_block_words,
        "shard int, key binary, times binary",
    )
    return map_groups(
        cells,
        ["shard"],
        assign_word_ids,
        f"{VOCABULARY_SCHEMA}, {COUNTS_OF_COUNTS_FIELD}",
    )


def _served(
    blocks: DataFrame,
    build_requests: Callable[[pa.RecordBatch], Columns],
    table: DataFrame,
    lookup: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
    lanes: Column,
    slots: Sequence[int] = (),
) -> DataFrame:
    """Look up each block's requests in a sharded table, returning one response row per `block` and `shard`.

    Each shard is salted across `lanes` groups to keep the number of requests per group small.
    If `slots` is given, the requests are instead shuffled to the shards' buckets, which avoids shuffling the table.
    """

    def emit_requests(block: pa.RecordBatch) -> Columns:
        cells = build_requests(block)
        return {
            "block": np.repeat(block["block"].to_numpy(), len(cells["shard"])),
            **cells,
        }

    def emit_responses(requests: pa.Table, shard: pa.Table) -> Columns:
        return {
            "block": requests["block"],
            "shard": requests["shard"],
            **lookup(requests, shard),
        }

    requests, ddl = (
        _map_rows(blocks, emit_requests, f"block bigint, {CELL_SCHEMA}"),
        f"block bigint, {ddl}",
    )
    if slots:
        return map_cogroups(
            requests.withColumn("slot", _lookup_by_shard(slots)),
            table,
            ["slot"],
            emit_responses,
            ddl,
        )
    requests = requests.withColumn("lane", pmod(F.hash("block"), lanes))
    salted_table = table.withColumn("lane", explode(sequence(lit(0), lanes - 1)))
    return map_cogroups(requests, salted_table, ["shard", "lane"], emit_responses, ddl)


def _with_word_ids(
    blocks: DataFrame,
    vocabulary: DataFrame,
    n_shards: int,
    order: int,
    scoring: bool = False,
    lanes: int = 1,
) -> DataFrame:
    """Replace the hashes in each block's `vocabulary` with word IDs, and add the per-shard n-gram `load`.

    Each n-gram's suffix is the next one's context, so the load applies whichever of the two is the partition key.
    If `scoring` is set, the word `counts` are added as well.
    """
    n_fields = 2 if scoring else 1

    def build_requests(block: pa.RecordBatch) -> Columns:
        shard_ids, bounds = _run_values_and_bounds(
            _shard_ids(words := _unpack_int64(block, "vocabulary"), n_shards)
        )
        return {"shard": shard_ids, "entries": pack_values(words, bounds)}

    def lookup_words(requests: pa.Table, shard: pa.Table) -> Columns:
        bounds = np.cumsum([0, *pc.binary_length(requests["entries"]).to_numpy() // 8])
        words, word_idx = _factorise(_unpack_int64(requests, "entries"))
        ids_and_counts = np.append(
            from_planes(shard["entries"], 2), np.int32([[UNKNOWN_NUMBER], [0]]), axis=1
        )
        indices = _search_sorted(words, _unpack_int64(shard, "key")).take(word_idx)
        return {
            "entries": to_planes(_gather(ids_and_counts[:n_fields], indices), bounds)
        }

    def encode_block(block: pa.Table, cells: pa.Table) -> Columns:
        word_ids, *counts = from_planes(cells.sort_by("shard")["entries"], n_fields)
        block = block.append_column("vocabulary", [to_planes([word_ids])])
        load = (
            _shard_load(_extract_ngrams(block, order)[CONTEXT], n_shards)
            if order > 1
            else None
        )
        return {
            **_to_column_dict(block),
            "counts": to_planes(counts) if counts else [None],
            "load": [load],
        }

    responses = _served(
        blocks.select("block", "vocabulary"),
        build_requests,
        vocabulary,
        lookup_words,
        CELL_SCHEMA,
        lit(lanes),
    )
    return map_cogroups(
        blocks.drop("vocabulary"),
        responses,
        ["block"],
        encode_block,
        ENCODED_BLOCK_SCHEMA,
    )


def _extract_ngrams(block: pa.RecordBatch | pa.Table, order: int) -> Matrix:
    """Return the n-gram ending at each token, including those that cross a document boundary."""
    vocabulary = from_planes(block["vocabulary"], 1)[0]
    words = np.pad(
        vocabulary.take(_unpack_tokens(block)),
        (order - 1, 0),
        constant_values=UNKNOWN_NUMBER,
    )
    return [words[offset : len(words) - order + 1 + offset] for offset in range(order)]


def _emit_ngram_occurrences(
    blocks: DataFrame, order: int, wanted: np.ndarray
) -> DataFrame:
    """Emit every n-gram occurrence whose suffix hashes to a shard in the `wanted` mask, as cells for those shards."""

    def partition_ngrams(block: pa.RecordBatch) -> Columns:
        grams = _filter_by_shard(_extract_ngrams(block, order), SUFFIX, wanted)
        return _partition_entries(grams[SUFFIX], len(wanted), grams)

    return _map_rows(
        blocks.select("vocabulary", "tokens"), partition_ngrams, CELL_SCHEMA
    )


def _count_ngrams(blocks: DataFrame, order: int, wanted: np.ndarray) -> DataFrame:
    """Emit distinct n-grams with counts for the `wanted` suffix shards. Grouping by the full n-gram avoids suffix skew."""
    n_shards = len(wanted)

    def count_block_ngrams(block: pa.RecordBatch) -> Columns:
        distinct_keys, indices, starts = _group_keys(
            _ngram_keys(
                grams := _filter_by_shard(_extract_ngrams(block, order), SUFFIX, wanted)
            )
        )
        partial_counts = np.diff(starts, append=len(indices))
        return _split_by_shard(
            _shard_ids(distinct_keys, n_shards),
            [*_gather(grams, indices.take(starts)), partial_counts],
        )

    def merge_counts(cells: pa.Table) -> Columns:
        *grams, partial_counts = from_planes(cells["entries"], order + 1)
        _, indices, starts = _group_keys(_ngram_keys(grams))
        grams = _gather(grams, indices.take(starts))
        counts = _run_sums(partial_counts.take(indices), starts)
        return _partition_entries(grams[SUFFIX], n_shards, [*grams, counts])

    return map_groups(
        _map_rows(
            blocks.select("vocabulary", "tokens"), count_block_ngrams, CELL_SCHEMA
        ),
        ["shard"],
        merge_counts,
        CELL_SCHEMA,
    )


def _highest_order_ngrams(
    blocks: DataFrame, order: int, shard_ranges: Sequence[range]
) -> list[tuple[DataFrame, bool]]:
    """Return each pass's n-grams and whether they are pre-aggregated, which is the case for skewed shards."""
    is_skewed = _lanes(_total_load(blocks, n_shards := shard_ranges[-1].stop)) > 1
    passes = [
        (
            _emit_ngram_occurrences(
                blocks, order, _shard_mask(part, n_shards) & ~is_skewed
            ),
            False,
        )
        for part in shard_ranges
    ]
    return (
        [(_count_ngrams(blocks, order, is_skewed), True), *passes]
        if is_skewed.any()
        else passes
    )


def _aggregate_by_suffix(
    cells: DataFrame,
    has_counts: bool,
    order: int,
    smoothing: SmoothingConfig,
    target_ranges: Mapping[str, Sequence[range]],
) -> DataFrame:
    """Sum n-gram counts by suffix, first counting the raw occurrences unless `has_counts` is set.

    N-grams within a single document are repartitioned by `context`, along with their suffix counts. The suffixes form
    the next lower order's n-grams and are repartitioned by their own `suffix`. Each shard range in `target_ranges` gets
    its own array column, so it can be read independently.
    """
    n_shards = target_ranges["context"][-1].stop
    targets = ("context", "suffix") if order > 2 else ("context",)
    columns = {
        f"{target}_{part.start}": (target, part)
        for target in targets
        for part in target_ranges[target]
    }

    def aggregate_shard(cells: pa.Table) -> Columns:
        entries = from_planes(cells["entries"], order + has_counts)
        _, indices, starts = _group_keys(_ngram_keys(entries[1:order]))
        suffix_entries = _gather(entries[1:order], indices.take(starts))
        sizes = np.diff(starts, append=len(indices))
        suffix_ids = _run_ids(sizes)
        first_words = entries[0].take(indices)
        if has_counts:
            suffix_entries.append(
                _run_sums(counts := entries[-1].take(indices), starts)
            )
        else:
            pairs, bounds = _run_values_and_bounds(
                np.sort(suffix_ids << 32 | first_words)
            )
            suffix_ids = pairs >> 32
            first_words = pairs.astype(np.uint32)
            counts = np.diff(bounds).astype(np.int32)
            suffix_entries.append(sizes.astype(np.int32))
        # Drop n-grams with a BEGIN after the first word, since they span two documents.
        valid_idx = np.flatnonzero(
            np.all(
                [words != BEGIN_NUMBER for words in suffix_entries[:-1]], axis=0
            ).take(suffix_ids)
        )
        suffix_ids, first_words, counts = _gather(
            [suffix_ids, first_words, counts], valid_idx
        )
        *grams, suffix_counts = first_words, *_gather(suffix_entries, suffix_ids)
        cells_by_target = {
            "context": _pack_cells(
                grams[CONTEXT], n_shards, [*grams, counts, suffix_counts]
            )
        }
        if order > 2:
            cells_by_target["suffix"] = _pack_cells(
                suffix_entries[1:-1], n_shards, suffix_entries
            )
        arrays = {
            name: [cells_by_target[target][part.start : part.stop]]
            for name, (target, part) in columns.items()
        }
        return {**arrays, **_count_histogram(counts, smoothing)}

    ddl = ", ".join(
        [*(f"{name} array<binary>" for name in columns), COUNTS_OF_COUNTS_FIELD]
    )
    return map_groups(cells, ["shard"], aggregate_shard, ddl)


def _explode_shard_entries(
    target: str, part: range, aggregates: Sequence[DataFrame]
) -> DataFrame:
    cells = (
        union_all(aggregates)
        .selectExpr(f"posexplode({target}_{part.start})")
        .filter("col IS NOT NULL")
    )
    return cells.selectExpr(f"pos + {part.start} AS shard", "col AS entries")


def _aggregate_by_context(
    cells: DataFrame,
    order: int,
    min_count: int,
    ratios: Mapping[int, Sequence[float]],
    slots: Sequence[int],
) -> DataFrame:
    """Build the model shards, sorted for binary search. A context's total includes its pruned continuations."""

    def build_shard(cells: pa.Table) -> Columns:
        *words, last_words, counts, suffix_counts = from_planes(
            cells["entries"], order + 2
        )
        _, indices, starts = _group_keys(_sort_keys(words))
        context_ids, (last_words, counts) = _run_ids(
            np.diff(starts, append=len(last_words))
        ), _gather([last_words, counts], indices)
        retained_idx = _sort_with_indices(
            _entry_keys(context_ids, last_words, int(last_words.max()).bit_length())
        )[1]
        retained_idx = retained_idx[counts.take(retained_idx) >= min_count]
        retained_contexts, bounds = _run_values_and_bounds(
            context_ids := context_ids.take(retained_idx)
        )
        raw_totals = _run_sums(counts, starts).take(retained_contexts)
        words = _gather(words, indices.take(starts.take(retained_contexts)))
        last_words, counts, suffix_counts = _gather(
            [last_words, counts, suffix_counts.take(indices)], retained_idx
        )
        # If no continuation was discounted, add one to the total so unseen words keep a nonzero probability.
        totals = raw_totals + (
            _sum_by_group(context_ids, _apply_discounts(counts, ratios[order])).take(
                retained_contexts
            )
            >= raw_totals
        )
        return {
            "shard": cells["shard"][:1],
            "entries": to_planes([last_words, counts]),
            "contexts": to_planes([*words, np.diff(bounds), totals]),
            "suffix_mass": pack_values(
                _sum_by_group(
                    context_ids, _apply_discounts(suffix_counts, ratios[order - 1])
                ).take(retained_contexts)
            ),
            "slot": cells["slot"][:1],
        }

    return map_groups(
        cells.withColumn("slot", _lookup_by_shard(slots)),
        ["slot"],
        build_shard,
        SHARD_SCHEMA,
    )


def train(
    docs: DataFrame,
    folder: str,
    smoothing: SmoothingConfig = SmoothingConfig(),
    keep_documents: bool = False,
) -> KatzModel:
    """Train a model on all n-grams in `docs` and write it to a new folder.

    Each text is split on ASCII whitespace, with A-Z lower-cased, and followed by one end token.
    If the corpus is empty, every token is unknown and has probability 1.
    If `keep_documents` is set, the documents are also stored as word IDs, ready for scoring.
    """
    spark = docs.sparkSession
    texts = texts_by_id(docs)
    passes = _passes(docs)
    block_buckets, slot_buckets = (
        BucketSpec.like_shuffle(spark, key) for key in ("block", "slot")
    )
    with Workspace(packed=True) as workspace:
        hashed_blocks = workspace.store(_build_token_blocks(texts))
        n_tokens = _count_tokens(hashed_blocks)
        n_shards = max(
            passes * spark.sparkContext.defaultParallelism,
            math.ceil(n_tokens / TOKENS_PER_SHARD),
        )
        slots = slot_buckets.keys_in_turn(spark, n_shards)
        vocabulary = write_table(
            _build_vocabulary(hashed_blocks, smoothing, n_shards),
            f"{folder}/words",
            packed=True,
        )
        unigram_histogram = _sum_arrays(vocabulary, "counts_of_counts")
        shard_ranges = _shard_ranges(n_shards, passes)
        blocks = _with_word_ids(
            hashed_blocks,
            vocabulary.drop("counts_of_counts"),
            n_shards,
            smoothing.order,
            scoring=keep_documents,
        )
        if keep_documents:
            block_buckets.write(blocks, f"{folder}/documents")
            blocks = block_buckets.read(
                spark, f"{folder}/documents", ENCODED_BLOCK_SCHEMA
            )
        else:
            blocks = workspace.store(blocks)
        workspace.release(hashed_blocks)

        # Disk usage peaks while writing the highest order, so write it in smaller shard ranges.
        write_ranges = dict.fromkeys(range(2, smoothing.order), shard_ranges)
        write_ranges[smoothing.order] = _shard_ranges(n_shards, 2 * passes - 1)
        aggregates = {}
        ratios = {1: _discount_ratios(unigram_histogram, smoothing)}
        for order in range(smoothing.order, 1, -1):
            if order == smoothing.order:
                sources = _highest_order_ngrams(blocks, order, shard_ranges)
            else:
                sources = [
                    (
                        _explode_shard_entries("suffix", part, aggregates[order + 1]),
                        True,
                    )
                    for part in shard_ranges
                ]
            target_ranges = {"context": write_ranges[order], "suffix": shard_ranges}
            aggregates[order] = [
                workspace.store(
                    _aggregate_by_suffix(*source, order, smoothing, target_ranges)
                )
                for source in sources
            ]
            ratios[order] = _discount_ratios(
                _sum_arrays(union_all(aggregates[order]), "counts_of_counts"), smoothing
            )
            workspace.release(blocks)
        for order in sorted(aggregates):
            for part in write_ranges[order]:
                table = _aggregate_by_context(
                    _explode_shard_entries("context", part, aggregates[order]),
                    order,
                    smoothing.min_count,
                    ratios,
                    slots,
                )
                slot_buckets.write(
                    table, f"{folder}/ngrams/order={order}/part={part.start}"
                )
            workspace.release(*aggregates[order])

    mass = n_tokens - sum(
        (1 - ratio) * count * unigram_histogram.get(count, 0)
        for count, ratio in enumerate(ratios[1])
    )
    unknown_log_prob = math.log10(1 - mass / _unigram_denominator(n_tokens, ratios[1]))
    n_types = sum(unigram_histogram.values())
    discounts = [ratios[order] for order in sorted(ratios)]
    layout = {
        "has_documents": keep_documents,
        "buckets": slot_buckets.count,
        "slots": slots,
    }
    model = KatzModel(
        folder,
        smoothing.order,
        n_shards,
        n_tokens,
        n_types,
        unknown_log_prob,
        discounts,
        **layout,
    )
    files.write_json(spark, f"{folder}/model.json", asdict(model))
    return model


class _BackoffState(NamedTuple):
    """A block's running scores and its pending tokens, whose n-grams have not been matched yet.

    Per document, `docs` holds the ID and the total and known token counts, and `log_probs` holds the unigram baseline
    and model scores. Per token, `grams` holds the next n-gram to look up, `pending` holds the document index and
    unigram count, and `backoff` holds the leftover probability and suffix mass of the last context looked up.
    """

    docs: Matrix
    log_probs: Matrix
    grams: Matrix
    pending: Matrix
    backoff: Matrix

    @classmethod
    def start(
        cls, block: pa.RecordBatch | pa.Table, model: KatzModel, pseudocount: float
    ) -> Self:
        tokens = _unpack_tokens(block)
        lengths = _unpack_int64(block, "lengths")
        counts = from_planes(block["counts"], 1)[0]
        starts = np.cumsum(lengths) - lengths
        doc_idx = _run_ids(lengths)
        word_count = counts.take(tokens)
        unigram_log_probs = np.log10(
            (counts + pseudocount)
            / (model.n_tokens + pseudocount * (model.n_types + 1))
        ).take(tokens)
        # BEGIN tokens are not predicted, so exclude them from every document's totals.
        doc_idx[starts], word_count[starts], unigram_log_probs[starts] = (
            len(lengths),
            0,
            0,
        )
        docs = [
            _unpack_int64(block, "doc_ids"),
            lengths - 1,
            np.add.reduceat(word_count > 0, starts, dtype=np.int64),
        ]
        log_probs = [np.add.reduceat(unigram_log_probs, starts), np.zeros(len(lengths))]
        return cls(
            docs,
            log_probs,
            _extract_ngrams(block, model.order),
            [doc_idx, word_count],
            [],
        )

    @classmethod
    def resume(cls, block: pa.Table, order: int) -> Self:
        log_probs, backoff = (
            unpack_values(block[name], "<f8").reshape(2, -1)
            for name in ("log_probs", "backoff")
        )
        grams = from_planes(block["grams"], order)
        pending = from_planes(block["pending"], 2)
        return cls(
            _unpack_int64(block, "docs").reshape(3, -1),
            log_probs,
            grams,
            pending,
            backoff,
        )

    def as_row(self) -> dict:
        columns = {
            name: pack_values(np.stack(getattr(self, name)))
            for name in ("docs", "log_probs", "backoff")
        }
        return {
            **columns,
            "grams": to_planes(self.grams),
            "pending": to_planes(self.pending),
        }

    def answered(self, cells: pa.Table, model: KatzModel) -> Self:
        """Score the tokens whose n-grams matched, and back off the rest to the next lower order."""
        destinations = _route(self.grams[CONTEXT], model.shards)[0]
        count, total = _gather(from_planes(cells["entries"], 2), destinations)
        weight = _apply_discounts(count, model.discounts[len(self.grams) - 1]) / total
        missing = np.flatnonzero(count == 0)
        weight[missing] = 1
        # `mass` and `suffix_mass` are returned in request order.
        missing = missing.take(_sort_with_indices(destinations.take(missing))[1])
        mass, suffix_mass = (
            unpack_values(cells[name], "<f8") for name in ("mass", "suffix_mass")
        )
        return self._replace(
            log_probs=self._weighted(weight, total),
            grams=_gather(self.grams[SUFFIX], missing),
            pending=_gather(self.pending, missing),
            backoff=[1 - mass / total.take(missing), suffix_mass],
        )

    def finished(self, model: KatzModel) -> Columns:
        """Score the tokens that backed off to unigrams and return one row per document."""
        count = self.pending[1]
        total = _unigram_denominator(model.n_tokens, model.discounts[0])
        unigram_log_prob, log_prob = self._weighted(
            np.where(
                count == 0, 1, _apply_discounts(count, model.discounts[0]) / total
            ),
            total,
        )
        log_prob = log_prob + self._per_doc(count == 0) * model.unknown_log_prob
        doc_columns = dict(zip(("doc_id", "n_tokens", "n_known"), self.docs))
        return {
            **doc_columns,
            "unigram_log_prob": unigram_log_prob,
            "log_prob": log_prob,
        }

    def _weighted(self, weight: np.ndarray, total: np.ndarray | int) -> Matrix:
        """Return `log_probs` updated with each token's weight and any backoff weight, given its current context's `total`."""
        (unigram_log_prob, log_prob), weights = self.log_probs, [weight]
        if len(self.backoff):
            leftover_prob, suffix_mass = self.backoff
            weights.append(leftover_prob / (1 - suffix_mass / total))
        return [
            unigram_log_prob,
            log_prob
            + sum(self._per_doc(np.log10(w).astype(np.float32)) for w in weights),
        ]

    def _per_doc(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.pending[0], values, len(self.docs[0]) + 1)[:-1]


def _lookup_ngram_counts(
    blocks: DataFrame, table: DataFrame, model: KatzModel, order: int, lanes: np.ndarray
) -> DataFrame:
    """Look up each pending n-gram's count and context total, returning one row per block and shard.

    N-grams with a count of 0 also get their context's `mass` and `suffix_mass`.
    A context that is not stored has a total of 1 and masses of 0, which makes its backoff weight 1.
    Only shards with a nonzero entry in `lanes` are queried.
    """
    is_highest_order = order == model.order
    shard_mask = lanes > 0

    def build_requests(block: pa.RecordBatch) -> Columns:
        grams = (
            _extract_ngrams(block, order)
            if is_highest_order
            else from_planes(block["grams"], order)
        )
        grams = _filter_by_shard(grams, CONTEXT, shard_mask)
        return _partition_entries(grams[CONTEXT], model.shards, grams)

    def lookup_ngrams(requests: pa.Table, shard: pa.Table) -> Columns:
        grams, bounds = from_planes_with_bounds(requests["entries"], order)
        *contexts, sizes, totals = from_planes(shard["contexts"], order + 1)
        (last_words, counts), entry_context_ids = from_planes(
            shard["entries"], 2
        ), _run_ids(sizes)
        keys, indices = _sort_with_indices(_sort_keys(grams[CONTEXT]))
        context_idx = _search_sorted(keys, _sort_keys(contexts))
        entry_idx = _search_sorted(
            _entry_keys(context_idx, grams[-1].take(indices)),
            _entry_keys(entry_context_ids, last_words),
        )
        count = _scatter(np.pad(counts, (0, 1)).take(entry_idx), indices)
        total = _scatter(
            np.pad(totals, (0, 1), constant_values=1).take(context_idx), indices
        )
        missing, request_order = _sort_with_indices(
            indices.take(not_found := np.flatnonzero(entry_idx < 0))
        )
        mass = _sum_by_group(
            entry_context_ids, _apply_discounts(counts, model.discounts[order - 1])
        )
        masses = {
            "mass": mass,
            "suffix_mass": unpack_values(shard["suffix_mass"], "<f8"),
        }
        backoff_contexts = context_idx.take(not_found.take(request_order))
        missing_bounds = np.searchsorted(missing, bounds)
        masses = {
            name: pack_values(
                np.append(values, 0).take(backoff_contexts), missing_bounds
            )
            for name, values in masses.items()
        }
        return {"entries": to_planes([count, total], bounds), **masses}

    lanes_col = _lookup_by_shard(lanes.tolist())
    query_blocks = (
        blocks.select("block", "vocabulary", "tokens")
        if is_highest_order
        else blocks.select("block", "grams")
    )
    first_shard, last_shard = np.flatnonzero(shard_mask)[[0, -1]]
    table = table.filter(f"shard BETWEEN {first_shard} AND {last_shard}").filter(
        lanes_col > 0
    )
    slots = model.slots if lanes.max() == 1 else ()
    return _served(
        query_blocks,
        build_requests,
        table,
        lookup_ngrams,
        f"{CELL_SCHEMA}, mass binary, suffix_mass binary",
        lanes_col,
        slots,
    )


def _lanes_per_pass(load: np.ndarray, load_per_pass: int) -> list[np.ndarray]:
    """Return per-shard lane counts for each lookup pass. Skewed shards get separate passes, so only they are shuffled."""
    lanes, passes = _lanes(load), []
    for shard_group in (np.flatnonzero(lanes == 1), np.flatnonzero(lanes > 1)):
        for part in _shard_ranges(
            len(shard_group), max(1, math.ceil(load[shard_group].sum() / load_per_pass))
        ):
            passes.append(lanes * _shard_mask(shard_group[part], len(lanes)))
    return passes


def _apply_backoff_step(
    blocks: DataFrame,
    responses: DataFrame,
    model: KatzModel,
    order: int,
    pseudocount: float,
) -> DataFrame:
    """Apply one step of the backoff recursion. The final step, from bigrams to unigrams, returns one row per document."""

    def update_state(block: pa.Table, cells: pa.Table) -> Columns:
        state = (
            _BackoffState.start(block, model, pseudocount)
            if order == model.order
            else _BackoffState.resume(block, order)
        )
        next_state = state.answered(cells.sort_by("shard"), model)
        if order == 2:
            return next_state.finished(model)
        return {
            "block": block["block"],
            **next_state.as_row(),
            "load": [_shard_load(next_state.grams, model.shards)],
        }

    return map_cogroups(
        blocks.drop("load"),
        responses,
        ["block"],
        update_state,
        SCORES_SCHEMA if order == 2 else SCORING_STATE_SCHEMA,
    )


def _split_by_pass(df: DataFrame, passes: int) -> list[DataFrame]:
    """Split `df` into one DataFrame per pass by the hash of `block`."""
    return [
        df.filter(f"pmod(xxhash64(block), {passes}) = {pass_idx}")
        for pass_idx in range(passes)
    ]


def _score_with_backoff(
    tables: list[DataFrame],
    model: KatzModel,
    pseudocount: float,
    passes: int,
    workspace: Workspace,
) -> DataFrame:
    """Run the backoff recursion for every token, from the model's order down to unigrams, and sum per document.

    Each lookup pass covers a subset of the shards, so the model is read once regardless of the number of passes.
    """

    def score_unigrams(block: pa.RecordBatch) -> Columns:
        return _BackoffState.start(block, model, pseudocount).finished(model)

    if model.order == 1:
        return stored(_map_rows(union_all(tables), score_unigrams, SCORES_SCHEMA))
    spark, peak_load = tables[0].sparkSession, 1
    for order in range(model.order, 1, -1):
        load = _total_load(blocks := union_all(tables), model.shards)
        peak_load = max(peak_load, load.sum())
        table, pass_lanes = model.table(spark, order), _lanes_per_pass(
            load, math.ceil(peak_load / passes)
        )
        responses = [
            workspace.store(_lookup_ngram_counts(blocks, table, model, order, lanes))
            for lanes in pass_lanes
        ]
        previous_tables, persist = tables, (
            partial(workspace.store_in, BucketSpec.like_shuffle(spark, "block"))
            if order > 2
            else stored
        )
        n_splits = max(1, math.ceil(passes * load.sum() / peak_load))
        splits = zip(
            _split_by_pass(blocks, n_splits),
            _split_by_pass(union_all(responses), n_splits),
        )
        tables = [
            persist(
                _apply_backoff_step(
                    pass_blocks, pass_responses, model, order, pseudocount
                )
            )
            for pass_blocks, pass_responses in splits
        ]
        workspace.release(*previous_tables, *responses)
    return union_all(tables)


def score(
    docs: DataFrame,
    model: KatzModel,
    pseudocount: float = 0.1,
    with_training: bool = False,
) -> DataFrame:
    """Score each document, returning `doc_id`, `n_tokens`, `n_known`, `log_prob` (base 10) and `perplexity`.

    `n_known` counts the tokens seen in training. `unigram_log_prob` is a baseline: the log probability under a unigram
    model with additive smoothing by `pseudocount`.
    A null or empty text consists of just its end token. Rows are deduplicated by ID and rows without an ID are
    dropped; other columns are ignored, and empty input yields no rows.
    `with_training` adds a row for each training document stored with the model, without tokenizing it again.
    """
    spark = docs.sparkSession
    passes = _passes(docs)
    tables = []
    if with_training:
        tables.append(model.documents(spark))
        passes = max(passes, _passes(tables[0]))
    block_buckets = BucketSpec.like_shuffle(spark, "block")
    with Workspace(packed=True) as workspace:
        # A block's ID is its first document's ID, so hash it to avoid colliding with a training block.
        input_blocks = _build_token_blocks(texts_by_id(docs)).withColumn(
            "block", xxhash64("block")
        )
        hashed_blocks = workspace.store(input_blocks)
        vocabulary = model.vocabulary(spark)
        n_tokens = max(1, _count_tokens(hashed_blocks))
        input_passes = math.ceil(
            passes * n_tokens / (n_tokens + with_training * model.n_tokens)
        )
        lanes = math.ceil(n_tokens / (input_passes * model.shards * TOKENS_PER_SHARD))
        for pass_blocks in _split_by_pass(hashed_blocks, input_passes):
            blocks = _with_word_ids(
                pass_blocks,
                vocabulary,
                model.shards,
                model.order,
                scoring=True,
                lanes=lanes,
            )
            tables.append(workspace.store_in(block_buckets, blocks))
        workspace.release(hashed_blocks)
        scores = _score_with_backoff(tables, model, pseudocount, passes, workspace)
    return scores.withColumns(exprs(perplexity="pow(10, -log_prob / n_tokens)"))
