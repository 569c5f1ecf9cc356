"""Write token ids to binary shards as shuffled, fixed-length sequences in training order.

Documents are hash-partitioned into runs. Each run is tokenised, with an EOS token after every document, and packed
into sequences. A keyed permutation maps each sequence number to a slot, and each shard stores a range of slots
at a fixed stride. A trainer reads the shards sequentially and needs only a slot number to resume.
"""

import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from marketlens.functions.sql import exprs
from marketlens.llm.feistel import Permutation
from marketlens.llm.tasks import map_rows, with_utf8_text
from marketlens.llm.vocabulary import Encoder, Vocabulary
from marketlens.llm.workspace import Workspace, write_table
from marketlens.operators.frames import union_all
from marketlens.storage import files
from marketlens.storage.scratch import ManagedFolder

DOCUMENTS_PER_RUN = 256
SWEEPS = 64
# Each run's starting sequence number is sent to every task. This caps that array at 8 MB.
MAX_RUNS = 2**20
# Shards are written in passes so that shuffle files hold only a subset of the tokens at any time.
MAX_PASSES = 3
MANIFEST = "manifest.json"
INDEX_SCHEMA = "slot bigint, shard int, byte_offset bigint, n_tokens int, doc_ids array<bigint>, crc32 bigint"


@dataclass(frozen=True)
class ShardLayout:
    """Sequence and shard sizes. `key` seeds the sequence order; use a different key for each epoch."""

    sequence_length: int = 2048
    sequences_per_shard: int = 4096
    key: str = "epoch-1"


def _file_system(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


@dataclass(frozen=True)
class TokenShards:
    """A fully written set of shards. Token ids are unsigned little-endian integers of `id_bytes` bytes."""

    folder: str
    sequence_length: int
    sequences_per_shard: int
    key: str
    n_sequences: int
    id_bytes: int
    end_id: int
    tokenizer_version: str
    index_name: str

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(
            **{
                **files.read_json(spark, f"{folder}/{MANIFEST}"),
                "folder": files.qualify_path(spark, folder),
            }
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Return one row per `slot`: `shard`, `byte_offset`, unpadded `n_tokens`, ordered `doc_ids` and `crc32`."""
        return spark.read.schema(INDEX_SCHEMA).parquet(
            f"{self.folder}/{self.index_name}/slots"
        )

    def read(self, start_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order from `start_slot`, reading sequentially and without Spark."""
        fs, folder = _file_system(self.folder)
        stride = self.sequence_length * self.id_bytes
        for shard, slots in groupby(
            range(start_slot, self.n_sequences),
            lambda slot: slot // self.sequences_per_shard,
        ):
            with fs.open_input_file(_shard_path(folder, shard)) as file:
                for slot in slots:
                    token_bytes = file.read_at(
                        stride, slot % self.sequences_per_shard * stride
                    )
                    yield np.frombuffer(
                        token_bytes, f"<u{self.id_bytes}", self.sequence_length
                    )


def _pack_sequences(
    docs: Iterable[dict], encoder: Encoder, sequence_length: int
) -> Iterator[tuple[int, list[int], bytes]]:
    """Yield (token count, document ids, token ids) for each sequence in a run, padding the last with EOS tokens."""
    eos_bytes = encoder.end_id.to_bytes(encoder.width, "little")
    stride = sequence_length * encoder.width
    buffer, doc_ids = bytearray(), []
    for doc in docs:
        buffer += encoder.encode(doc["text"].decode(errors="replace")) + eos_bytes
        doc_ids.append(doc["doc_id"])
        while len(buffer) >= stride:
            yield sequence_length, doc_ids, bytes(buffer[:stride])
            del buffer[:stride]
            doc_ids = [doc["doc_id"]] if buffer else []
    if buffer:
        yield len(buffer) // encoder.width, doc_ids, bytes(
            buffer + eos_bytes * sequence_length
        )[:stride]


def _partition_into_runs(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the texts, partitioned by `run` and sorted within each run, and the number of runs.

    Duplicate rows go to separate sweeps (passes over a run) to keep them apart. A row with more than `SWEEPS`
    copies overflows into other runs. That requires an extra shuffle, which is skipped if no such row exists.
    """
    n_rows, max_copies = (
        docs.groupBy("doc_id").count().selectExpr("sum(count)", "max(count)").first()
    )
    n_runs = min(MAX_RUNS, 1 + (n_rows or 0) // DOCUMENTS_PER_RUN)
    texts = with_utf8_text(docs.selectExpr("bigint(doc_id) AS doc_id", "text")).filter(
        "length(text) > 0"
    )
    hash_column = exprs(mark="xxhash64(doc_id, text, lot)")
    run_column = exprs(run=f"int(pmod(mark, {n_runs}))")
    if (max_copies or 0) <= SWEEPS:
        salted = texts.withColumns(exprs(lot="0L"))
        sweep_sql = "row_number() OVER (PARTITION BY run, mark ORDER BY doc_id)"
    else:
        copy_counts = texts.groupBy("doc_id", "text").count()
        salted = copy_counts.withColumns(
            exprs(lot=f"explode(sequence(0L, (count - 1) div {SWEEPS}))")
        )
        sweep_sql = f"explode(sequence(1, least({SWEEPS}, count - lot * {SWEEPS})))"
    partitioned = (
        salted.withColumns(hash_column)
        .withColumns(run_column)
        .repartition("run")
        .withColumns(exprs(sweep=sweep_sql))
    )
    return (
        partitioned.sortWithinPartitions("run", "sweep", "mark").select(
            "run", "doc_id", "text"
        ),
        n_runs,
    )


def _build_sequences(
    runs: DataFrame, vocabulary: Vocabulary, sequence_length: int
) -> DataFrame:
    """Tokenise and pack each run into sequences, numbered by `position` within the run."""

    def pack_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        get_encoder = cache(vocabulary.encoder)
        for run, run_docs in groupby(rows, itemgetter("run")):
            yield from (
                (run, position, *sequence)
                for position, sequence in enumerate(
                    _pack_sequences(run_docs, get_encoder(), sequence_length)
                )
            )

    ddl = "run int, position bigint, n_tokens int, doc_ids array<bigint>, ids binary"
    return map_rows(runs, pack_partition, ddl)


def _assign_slots(
    sequences: DataFrame, n_runs: int, layout: ShardLayout
) -> tuple[DataFrame, int]:
    """Return the sequences with `slot` and `shard` columns added, and the total sequence count."""
    run_counts = sequences.groupBy("run").count().toArrow()
    run_sizes = np.zeros(n_runs, np.int64)
    run_sizes[run_counts["run"].to_numpy()] = run_counts["count"].to_numpy()
    run_offsets = np.cumsum(run_sizes) - run_sizes
    permutation = Permutation(int(run_sizes.sum()), layout.key)

    @arrow_udf("bigint")
    def compute_slot(run: pa.Array, position: pa.Array) -> pa.Array:
        return pa.array(
            permutation.forward(run_offsets[run.to_numpy()] + position.to_numpy())
        )

    # Mark the UDF nondeterministic so that Spark does not evaluate it a second time inside the shard filter.
    with_slots = sequences.withColumn(
        "slot", compute_slot.asNondeterministic()("run", "position")
    )
    return (
        with_slots.withColumns(
            exprs(shard=f"int(slot div {layout.sequences_per_shard})")
        ),
        permutation.size,
    )


def _write_shard_range(
    sequences: DataFrame, shard_ids: range, folder: str
) -> DataFrame:
    """Write a range of shards, one per task, and return their index.

    Each shard is written to a temporary file and renamed once complete. Task retries are idempotent.
    """

    def write_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        fs, path = _file_system(folder)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, buffer_size=2**20) as file:
                for row in shard_rows:
                    yield row["slot"], shard, file.tell(), row["n_tokens"], row[
                        "doc_ids"
                    ], zlib.crc32(row["ids"])
                    file.write(row["ids"])
            fs.move(temp_path, _shard_path(path, shard))

    in_range = sequences.filter(
        f"shard >= {shard_ids.start} AND shard < {shard_ids.stop}"
    )
    partitioned = in_range.repartitionById(
        len(shard_ids), col("shard") - shard_ids.start
    ).sortWithinPartitions("slot")
    return map_rows(partitioned, write_partition, INDEX_SCHEMA)


def write_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    layout: ShardLayout = ShardLayout(),
) -> TokenShards:
    """Tokenise all rows and write them as shards to `folder`.

    The folder must be shared by all executors and must not already contain a completed set of shards.

    Duplicate rows and rows with null ids are kept, because a mixture repeats documents on purpose. Null and
    empty texts are skipped, long texts span multiple sequences and other columns are ignored. Empty input
    produces no shards. The manifest is written last, so a failed job can safely be rerun.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds shards")
    runs, n_runs = _partition_into_runs(docs)
    index_folder = ManagedFolder(spark, folder, "index")
    with Workspace() as workspace:
        sequences = workspace.store(
            _build_sequences(runs, vocabulary, layout.sequence_length)
        )
        with_slots, n_sequences = _assign_slots(sequences, n_runs, layout)
        shard_ids = range(max(1, math.ceil(n_sequences / layout.sequences_per_shard)))
        shards_per_pass = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(len(shard_ids) / MAX_PASSES),
        )
        index_parts = [
            workspace.store(
                _write_shard_range(
                    with_slots, shard_ids[start:][:shards_per_pass], folder
                )
            )
            for start in shard_ids[::shards_per_pass]
        ]
        write_table(union_all(index_parts), f"{index_folder.path}/slots")
    encoder = vocabulary.encoder()
    token_shards = TokenShards(
        folder,
        **asdict(layout),
        n_sequences=n_sequences,
        id_bytes=encoder.width,
        end_id=encoder.end_id,
        tokenizer_version=vocabulary.version,
        index_name=index_folder.name,
    )
    files.write_json(spark, f"{folder}/{MANIFEST}", asdict(token_shards))
    return token_shards
