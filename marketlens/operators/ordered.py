"""Running aggregates over groups of any size.

A window function processes each group in a single task. This module range-partitions the rows into evenly sized
blocks, scans each block independently, and carries state across block boundaries with one summary row per block.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from marketlens.functions.sql import exprs, aliased_columns, only_if, struct
from marketlens.storage.scratch import materialize

BLOCK_COLUMN = "_block"
# Constant grouping key, used when no keys are given.
GLOBAL_GROUP_COLUMN = "_group"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate up to the current row, ignoring nulls.

    `combine` is a SQL template that merges the `{carried}` state of preceding blocks with the `{local}` result.
    """

    value: str
    fold: str
    combine: str
    last_row: int = Window.currentRow

    @property
    def aggregate(self) -> str:
        return f"{self.fold}({self.value})"

    def before_row(self) -> Self:
        """Return a copy whose window frame excludes the current row."""
        return replace(self, last_row=-1)


def running_sum(expr: str) -> RunningAggregate:
    return RunningAggregate(
        expr, "sum", "coalesce({carried} + {local}, {carried}, {local})"
    )


def running_min(expr: str) -> RunningAggregate:
    return RunningAggregate(expr, "min", "least({carried}, {local})")


def running_max(expr: str) -> RunningAggregate:
    return RunningAggregate(expr, "max", "greatest({carried}, {local})")


@dataclass(frozen=True)
class OrderedScan:
    """A distributed prefix scan that computes running aggregates per key, sorted by `order`."""

    blocks: DataFrame
    keys: Sequence[str]
    order: Sequence[str | Column]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
    ) -> Self:
        """Range-partition `df` into blocks. The boundaries are sampled, so a checkpoint keeps them stable."""
        blocks = df.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, spark_partition_id()
        )
        if not keys:
            blocks = blocks.withColumn(GLOBAL_GROUP_COLUMN, lit(0))
            keys = [GLOBAL_GROUP_COLUMN]
        return cls(materialize(blocks), keys, order)

    def add(self, **columns: RunningAggregate) -> Self:
        """Add running aggregate columns, which subsequent calls can reference."""
        block_window = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)
        local_aggs = {
            name: F.expr(agg.aggregate).over(
                block_window.rowsBetween(Window.unboundedPreceding, agg.last_row)
            )
            for name, agg in columns.items()
        }
        # Only a block's first key can continue from an earlier block, so this broadcasts at most one row per partition.
        carried_state = broadcast(self._carried(columns))
        joined = self.blocks.withColumns({**local_aggs, **exprs(_run=self._run)}).join(
            carried_state, "_run", "left"
        )
        merged_aggs = {
            name: agg.combine.format(carried=f"_carried.{name}", local=name)
            for name, agg in columns.items()
        }
        return replace(
            self,
            blocks=joined.withColumns(exprs(**merged_aggs)).drop("_run", "_carried"),
        )

    def rows(self) -> DataFrame:
        return self.blocks.drop(BLOCK_COLUMN, GLOBAL_GROUP_COLUMN)

    @property
    def _run(self) -> str:
        """The join key for one group's rows within one block. Using a struct makes the join null-safe."""
        return struct(*self.keys, BLOCK_COLUMN)

    def _carried(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        summaries = self.blocks.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *aliased_columns(**{name: agg.aggregate for name, agg in columns.items()})
        )
        partition_clause = f"PARTITION BY {', '.join(self.keys)}"
        over_preceding = f"OVER ({partition_clause} ORDER BY {BLOCK_COLUMN} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        state = struct(
            **{
                name: f"{agg.fold}({name}) {over_preceding}"
                for name, agg in columns.items()
            }
        )
        carried_state = only_if(f"count(*) {over_preceding} > 0", state)
        return summaries.select(
            *aliased_columns(_run=self._run, _carried=carried_state)
        ).filter("_carried IS NOT NULL")


def with_global_row_number(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number following a total order, without a single-partition sort."""
    return OrderedScan.of(df, [], order).add(**{output_col: running_sum("1")}).rows()
