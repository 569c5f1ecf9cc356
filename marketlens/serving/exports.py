"""File exports: JSON feeds and a district CSV for spreadsheets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.functions.ladders import AFFORDABILITY
from marketlens.functions.sql import aliased_columns
from marketlens.operators.frames import literal_rows
from marketlens.operators.ordered import with_global_row_number
from marketlens.operators.paging import sort_key
from marketlens.storage import files
from marketlens.storage.stores import overwrite_snapshot

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
SEPARATOR = ";"


def write_json_feed(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite a feed with one JSON object per row, including null fields, and read it back."""
    feed = overwrite_snapshot(df, folder, "json", ignoreNullFields="false")
    return df.sparkSession.read.schema(df.schema).json(feed.path)


def rank_districts(
    districts: DataFrame, sort: str = "affordability_rank", direction: str = "asc"
) -> DataFrame:
    """Shorten district names and assign row numbers ordered by `sort`, most affordable first by default."""
    export_df = districts.select(
        "code_arrondissement",
        regexp_replace(
            "nom_arrondissement", r"(?U:\s*)(?i:arrondissement)\z", ""
        ).alias("short_name"),
        "prix_m2_median",
        "surface_median",
        "revenu_median",
        "population",
        "nb_transactions",
        "affordability_years",
        "m2_par_an",
        *aliased_columns(affordability_rank=AFFORDABILITY.rank("affordability_class")),
    )
    ranked = with_global_row_number(
        export_df, [sort_key(sort, direction), "code_arrondissement"], "row_no"
    )
    return ranked.select(
        "code_arrondissement", col("row_no").cast("int"), *export_df.columns[1:]
    )


def _cell(column: StructField) -> Column:
    value = col(column.name)
    text = value.cast("string")
    if isinstance(column.dataType, DoubleType):
        text = call_function("format_number", value, lit("0.0" + "#" * 16))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",;\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def write_spreadsheet(df: DataFrame, row_number_column: str, folder: str) -> str:
    """Write a single semicolon-delimited UTF-8 CSV file sorted by `row_number_column` and return its path.

    Row numbers must start at 1. Lines are built manually because Spark's CSV writer can neither
    emit a byte order mark nor quote values containing commas when using another delimiter.
    """
    spark = df.sparkSession
    csv_line = concat_ws(SEPARATOR, *map(_cell, df.schema))
    body = df.select(row_number_column, csv_line)
    header = [{"position": 0, "line": BYTE_ORDER_MARK + SEPARATOR.join(df.columns)}]
    lines = literal_rows(spark, header, "position bigint, line string").union(body)
    sorted_lines = lines.repartition(1).sortWithinPartitions("position").select("line")
    part_path = files.first_match(
        spark, f"{overwrite_snapshot(sorted_lines, folder, 'text').path}/part-*.txt"
    )
    csv_path = part_path.removesuffix(".txt") + ".csv"
    files.rename(spark, part_path, csv_path)
    return csv_path


def read_spreadsheet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file written by `write_spreadsheet`. Empty strings are read as null."""
    return spark.read.schema(schema).csv(
        path, sep=SEPARATOR, escape='"', header=True, multiLine=True, mode="FAILFAST"
    )
