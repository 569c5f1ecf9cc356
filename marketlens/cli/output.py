"""Console output helpers."""

from pyspark.sql import DataFrame


def print_rows(df: DataFrame) -> int:
    """Print each row as JSON and return the row count. The driver holds one partition at a time."""
    row_count = 0
    for (line,) in df.selectExpr(
        "to_json(struct(*), map('ignoreNullFields', 'false'))"
    ).toLocalIterator():
        print(line)
        row_count += 1
    return row_count
