"""Block-wise reduction of a dense matrix without materializing it."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate maximum number of rows that a task holds from each input, regardless of input size.
TILE_ROWS = 4_000
TILE_COLUMNS = 100_000
# A tile with fewer cells than this does not justify the overhead of a separate task.
MIN_TILE_CELLS = 2_000_000


def reduce_tiles(
    rows: DataFrame,
    columns: DataFrame,
    reducer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile: tuple[int, int] = (TILE_ROWS, TILE_COLUMNS),
) -> DataFrame:
    """Call `reducer` once per tile of the matrix whose axes are `rows` and `columns`.

    Each input is hash-partitioned into blocks on its first column, which must be unique. A tile pairs
    one row block with one column block. Tasks emit only the reducer's output, so cells never become
    Spark rows and nothing is broadcast. The caller merges the partial results from a row's tiles.
    Both inputs are counted first and should be stored or checkpointed. Empty tiles are skipped.
    """
    num_rows = rows.count()
    num_columns = columns.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_column_blocks = max(math.ceil(num_columns / tile[1]), 1)
    num_row_blocks = max(
        math.ceil(num_rows / tile[0]),
        min(parallelism, num_rows * num_columns // MIN_TILE_CELLS),
        1,
    )
    num_tiles = num_row_blocks * num_column_blocks
    num_tasks = min(
        num_tiles,
        max(
            parallelism, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ),
    )

    def group_by_tile(
        df: DataFrame,
        num_blocks: int,
        stride: int,
        num_other_blocks: int,
        other_stride: int,
    ) -> GroupedData:
        first_tile_id = pmod(xxhash64(df.columns[0]), lit(num_blocks)) * stride
        tile_ids = sequence(
            first_tile_id,
            first_tile_id + (num_other_blocks - 1) * other_stride,
            lit(other_stride),
        )
        replicated = df.withColumn("_tile", explode(tile_ids)).withColumn(
            "_task", (col("_tile") % num_tasks).cast("int")
        )
        return replicated.repartitionById(num_tasks, "_task").groupBy("_task", "_tile")

    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def reduce_tile(row_block: pa.Table, column_block: pa.Table) -> pa.Table:
        return (
            reducer(row_block, column_block)
            if len(row_block) and len(column_block)
            else empty_result
        )

    grouped_rows = group_by_tile(
        rows, num_row_blocks, num_column_blocks, num_column_blocks, 1
    )
    grouped_columns = group_by_tile(
        columns, num_column_blocks, 1, num_row_blocks, num_column_blocks
    )
    return grouped_rows.cogroup(grouped_columns).applyInArrow(reduce_tile, schema)
