"""Helpers for deduplicating and filtering documents by id."""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, md5, row_number, struct, to_json

from marketlens.functions.sql import identifier


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_column` value for each id.

    Only the ids are shuffled unless duplicates are found.
    """
    valid_rows = df.filter(col(id_column).isNotNull())
    if valid_rows.groupBy(id_column).count().filter("count > 1").count() == 0:
        return valid_rows
    rank_column = temp_column_name()
    window_spec = Window.partitionBy(id_column).orderBy(
        col(content_column).desc(), md5(to_json(struct("*")))
    )
    return (
        valid_rows.withColumn(rank_column, row_number().over(window_spec))
        .filter(col(rank_column) == 1)
        .drop(rank_column)
    )


def texts_by_id(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate documents by id and select `doc_id`, `text` and any `extra_columns`."""
    return deduplicate_by_id(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text", *extra_columns
    )


def select_input_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*map(identifier, docs.columns))


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `doc_id` is not in `excluded_ids`, preserving all input columns."""
    return select_input_columns(
        deduplicate_by_id(docs).join(
            excluded_ids.select("doc_id"), "doc_id", "left_anti"
        ),
        docs,
    )
