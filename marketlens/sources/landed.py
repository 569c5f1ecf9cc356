"""Readers for the raw store: `<dataset>/year=<year>/departement=<department>/<files>`.

A year can also have a file for the whole country, beside or instead of its departments' folders. It
supplies the departments that have no files of their own, so that every row is read once.
"""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketlens.functions.codes import (
    commune_code,
    geo_commune_code,
    geo_level,
    is_communal_geo,
)
from marketlens.functions.sql import case, exprs, is_in
from marketlens.operators.frames import literal_rows, union_all
from marketlens.sources.schemas import (
    RAW_TABLES,
    SALES_DATASET,
    TRANSACTION_COLUMNS,
    Cube,
    Export,
)
from marketlens.storage import files

PARTITION_GLOB = "year=*/departement=*"
CSV_FORMAT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
JSON_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
CSV_FILES = "*.csv*"
JSON_FILES = "*.{json,json.gz}"
JSON_LINES_FILES = f"part-{JSON_FILES}"
# The department partition value. Spark reads an empty partition value as null.
PARTITION_DEPARTMENT = "coalesce(departement, '')"


def resolve_department_path(spark: SparkSession, root: str) -> str:
    """Return a path or glob that reads a dataset without its national files."""
    return (
        f"{root}/{PARTITION_GLOB}"
        if files.first_match(spark, f"{root}/year=*/*.{{csv,gz,json}}")
        else root
    )


def _build_has_own_files_predicate(
    spark: SparkSession, root: str, file_glob: str
) -> Callable[[str], str]:
    """Return a builder for the SQL predicate that checks whether a department has its own files for a row's `year`."""
    paths = files.iter_matches(spark, f"{root}/{PARTITION_GLOB}/{file_glob}")
    partitions = sorted(
        {re.sub(r".*/year=(.*)/departement=(.*)/.*", r"\1/\2", path) for path in paths}
    )
    return (
        lambda department: f"({is_in(f"concat(year, '/', {department})", partitions)}) IS TRUE"
    )


def read_transactions(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read all landed transactions as strings, with the source file's year, department and modification time.

    Columns are selected by header name, so files may have extra or reordered columns, as long as all department
    files share one header and all national files share one. National rows are assigned to their own department.
    """
    root, dfs = f"{bronze_path}/{SALES_DATASET}", []

    def read_csv(path: str, first_file: str, partition_ddl: str) -> DataFrame:
        header = spark.read.options(**CSV_FORMAT).csv(first_file).columns
        reader = spark.read.schema(
            "".join(f"`{name}` string, " for name in header) + partition_ddl
        )
        df = reader.options(
            **CSV_FORMAT, multiLine=True, enforceSchema=False, basePath=root
        ).csv(path)
        return df.withColumns(
            exprs(file_year="year", ingested_at="_metadata.file_modification_time")
        )

    if first_file := files.first_match(spark, f"{root}/{PARTITION_GLOB}/{CSV_FILES}"):
        dfs.append(
            read_csv(
                resolve_department_path(spark, root),
                first_file,
                "year int, departement string",
            )
        )
    if first_file := files.first_match(
        spark, national_glob := f"{root}/year=*/{CSV_FILES}"
    ):
        national = read_csv(national_glob, first_file, "year int").withColumns(
            exprs(departement="code_departement")
        )
        dfs.append(
            national.filter(
                f"NOT {_build_has_own_files_predicate(spark, root, CSV_FILES)(PARTITION_DEPARTMENT)}"
            )
        )
    if not dfs:
        return literal_rows(spark, [], RAW_TABLES["mutations"])
    columns = (
        *TRANSACTION_COLUMNS,
        "file_year",
        f"{PARTITION_DEPARTMENT} AS file_departement",
        "ingested_at",
    )
    return union_all(df.selectExpr(*columns) for df in dfs)


def read_documents(spark: SparkSession, bronze_path: str, cube: Cube) -> DataFrame:
    """Read all landed documents of a cube from JSON Lines (plain or gzipped) and the publisher's original files.

    Documents without a commune list, such as older ones, get a null list. National documents get an
    empty department.
    """
    root, dfs = f"{bronze_path}/{cube.dataset}", []

    def build_reader(schema: str, file_glob: str) -> DataFrameReader:
        return spark.read.schema(schema).options(
            **JSON_FORMAT, basePath=root, pathGlobFilter=file_glob, mode="FAILFAST"
        )

    if files.count_matches(spark, f"{root}/{PARTITION_GLOB}/{JSON_LINES_FILES}"):
        dfs.append(
            build_reader(cube.ddl, JSON_LINES_FILES).json(
                resolve_department_path(spark, root)
            )
        )
    if files.count_matches(spark, f"{root}/{PARTITION_GLOB}/{cube.file_name}"):
        text_reader = build_reader(
            "value string, year bigint, departement string", cube.file_name
        )
        dfs.append(
            _parse_published(
                text_reader.text(resolve_department_path(spark, root), wholetext=True),
                cube,
            )
        )
    if files.count_matches(spark, national_glob := f"{root}/year=*/{cube.file_name}"):
        text_df = build_reader("value string, year bigint", cube.file_name).text(
            national_glob, wholetext=True
        )
        national = _parse_published(text_df.withColumn("departement", lit("")), cube)
        dfs.append(
            _exclude_covered_departments(
                national, _build_has_own_files_predicate(spark, root, JSON_FILES)
            )
        )
    columns = StructType.fromDDL(cube.ddl).fieldNames()
    documents = union_all(dfs or [literal_rows(spark, [], cube.ddl)])
    return documents.withColumn("departement", expr(PARTITION_DEPARTMENT)).select(
        *columns
    )


def _exclude_covered_departments(
    documents: DataFrame, has_own_files: Callable[[str], str]
) -> DataFrame:
    """Drop national document entries whose department, identified by code prefix, has its own files."""
    geo = "place.dimensions.geo"
    branches = {
        is_communal_geo(geo): geo_commune_code(geo),
        f"{geo_level(geo)} = 'DEP'": f"split_part({geo}, '-', 3)",
    }
    for column, code_expr in {
        "communes": commune_code("place.code"),
        "observations": case(branches),
    }.items():
        if column in documents.columns:
            is_covered = " OR ".join(
                has_own_files(f"left({code_expr}, {length})") for length in (2, 3)
            )
            documents = documents.withColumn(
                column, expr(f"filter({column}, place -> NOT ({is_covered}))")
            )
    return documents


def _parse_published(text_df: DataFrame, cube: Cube) -> DataFrame:
    """Parse one JSON document per file, in either field naming style. File metadata supplies its ID and timestamp."""
    text = col("value")
    json_options = {"mode": "FAILFAST"}
    published_content = from_json(
        text, cube.content(published=True), json_options
    ).cast(f"struct<{cube.content()}>")
    content = when(
        text.contains('"GEO"') | text.contains('"codeDepartement"'), published_content
    ).otherwise(from_json(text, cube.content(), json_options))
    return text_df.select(
        xxhash64("_metadata.file_path").alias("doc_id"),
        lit(cube.dataset).alias("dataset"),
        "year",
        "departement",
        col("_metadata.file_modification_time").alias("ingested_at"),
        inline(array(content)),
    )


def infer_schemas(
    spark: SparkSession, bronze_path: str, cube: Cube
) -> list[StructType]:
    """Infer one schema per format present in a cube's landed files: JSON Lines and the publisher's files."""
    root = f"{bronze_path}/{cube.dataset}"
    return [
        spark.read.json(
            root,
            multiLine=glob == cube.file_name,
            pathGlobFilter=glob,
            recursiveFileLookup=True,
        ).schema
        for glob in (JSON_LINES_FILES, cube.file_name)
        if any(
            files.first_match(spark, f"{root}/{dir_glob}/{glob}")
            for dir_glob in (PARTITION_GLOB, "year=*")
        )
    ]


def read_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a national reference list landed as JSON Lines."""
    return (
        spark.read.schema(schema).option("mode", "FAILFAST").json(path).drop("snapshot")
    )


def read_export(spark: SparkSession, bronze_path: str, export: Export) -> DataFrame:
    """Read a landed export as a single row with its `dataset` name and `records` array."""
    reader = spark.read.schema(
        f"dataset string, records array<struct<{RAW_TABLES[export.table]}>>"
    )
    return reader.json(
        f"{bronze_path}/{export.object_key}",
        multiLine=True,
        mode="FAILFAST",
        encoding="UTF-8",
    )
