"""Apply NumPy functions to chunks or groups of a DataFrame with bounded memory usage."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.operators.frames import group_for_cogroup

CHUNK_BYTES = 2**20
ROWS_PER_BATCH = 256

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply `work` to each partition's Arrow batches, with output schema `ddl`."""
    schema = arrow_schema(ddl)
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(columns, schema) for columns in work(batches)
        ),
        ddl,
    )


def map_rows(
    df: DataFrame, work: Callable[[Iterator[dict]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through `work` in order. Intended for a small number of large rows."""
    column_names = arrow_schema(ddl).names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch.slice(start, ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
        )
        results = work(row for chunk in chunks for row in chunk.to_pylist())
        return (
            dict(zip(column_names, zip(*output_rows)))
            for output_rows in batched(results, ROWS_PER_BATCH)
        )

    return map_batches(df, process_batches, ddl)


def map_groups(
    df: DataFrame, keys: Sequence[str], work: Callable[[pa.Table], Columns], ddl: str
) -> DataFrame:
    """Apply `work` to each group, with output schema `ddl`. The caller must ensure that groups fit in memory."""
    schema = arrow_schema(ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(work(group), schema), ddl
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table, pa.Table], Columns],
    ddl: str,
) -> DataFrame:
    """Like `map_groups`, but for two cogrouped DataFrames. Either side of a cogroup may be empty."""
    schema = arrow_schema(ddl)
    cogrouped = group_for_cogroup(left, keys).cogroup(group_for_cogroup(right, keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: pa.Table.from_pydict(
            work(left_group, right_group), schema
        ),
        ddl,
    )


def with_utf8_text(df: DataFrame) -> DataFrame:
    return df.withColumn("text", expr("binary(coalesce(string(text), ''))"))


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `chunk_bytes` of text, not counting each chunk's last row."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        chunk_starts = np.unique(
            (np.cumsum(text_sizes) - text_sizes) // chunk_bytes, return_index=True
        )[1]
        for start, end in pairwise([*chunk_starts, len(text_sizes)]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work` to chunks of rows, with `text` converted to non-null UTF-8 bytes."""
    return map_batches(
        with_utf8_text(df),
        lambda batches: map(work, iter_text_chunks(batches, chunk_bytes)),
        ddl,
    )


def decode_texts(chunk: pa.RecordBatch) -> list[str]:
    return [text.decode(errors="replace") for text in chunk["text"].to_pylist()]


def pack_values(
    values: np.ndarray, offsets: Sequence[int] | None = None
) -> list[bytes]:
    """Serialise `values` as one binary value per range between consecutive `offsets`, or one value by default.

    Spark copies a binary value in bulk, but converts an array element by element.
    """
    return [
        values[start:end].tobytes()
        for start, end in pairwise([0, len(values)] if offsets is None else offsets)
    ]


def unpack_values(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Deserialise a binary column into a flat NumPy array, in row order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an array column into a NumPy array, in row order."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy()


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix."""
    return flat(column).reshape(len(column), -1)


def pack_bits(bits: np.ndarray) -> list[bytes]:
    """Bit-pack each row of a boolean matrix into a binary value."""
    return [row.tobytes() for row in np.packbits(bits, axis=1)]


def unpack_bits(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.unpackbits(
        unpack_values(column, "u1").reshape(len(column), -1), axis=1
    ).view(bool)
