"""Pagination of sorted DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    desc_nulls_last,
    row_number,
)

from marketlens.operators.ordered import with_global_row_number

MAX_PAGE_SIZE = 40_000
# Pages ending within this many rows use a top-k query; deeper pages use distributed row numbering.
TOP_K_DEPTH = 100_000


@dataclass(frozen=True)
class Page:
    """A 1-based page number and a page size."""

    number: int = 1
    size: int = 50

    def __post_init__(self) -> None:
        if self.number < 1:
            raise ValueError(f"pages are numbered from 1, got {self.number}")
        if not 1 <= self.size <= MAX_PAGE_SIZE:
            raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} rows, got {self.size}")


FIRST_PAGE = Page()


def sort_key(column: str, direction: str) -> Column:
    """Return an ascending or descending sort expression, always with nulls last."""
    if direction not in ("asc", "desc"):
        raise ValueError(f"the direction is 'asc' or 'desc', got {direction!r}")
    return asc_nulls_last(column) if direction == "asc" else desc_nulls_last(column)


def paginate(df: DataFrame, order: Sequence[Column], page: Page) -> DataFrame:
    """Return one page, prepending `row_no` (global row number), `total` (row count) and `pages` (page count)."""
    end_row = page.number * page.size
    total_rows = df.agg(count("*")).scalar()
    if end_row <= TOP_K_DEPTH:
        top_rows = df.orderBy(*order).limit(end_row).withColumn("total", total_rows)
        numbered = top_rows.withColumn(
            "row_no", row_number().over(Window.partitionBy("total").orderBy(*order))
        )
    else:
        numbered = with_global_row_number(df, order, "row_no").withColumn(
            "total", total_rows
        )
    return numbered.filter(
        col("row_no").between(end_row - page.size + 1, end_row)
    ).select(
        col("row_no").cast("bigint"),
        "total",
        ceil(col("total") / page.size).alias("pages"),
        *df.columns,
    )
