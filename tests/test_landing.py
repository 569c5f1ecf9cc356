import csv
import gzip
import hashlib
import json
import math
from dataclasses import astuple
from pathlib import Path

import pytest

from marketlens import catalog
from marketlens.bronze.manifests import LandedDataset, get_landed_dataset
from marketlens.bronze.requests import object_key
from marketlens.plans.landing import audit, land, repair
from marketlens.plans.scope import Scope
from marketlens.plans.tables import Tables
from marketlens.sources.raw import RawSource
from marketlens.sources.schemas import (
    CENSUS_CUBE,
    CUBES,
    NATIONAL_LISTS,
    TRANSACTION_COLUMNS,
)
from marketlens.storage import files, stores
from tests.support.comparison import assert_same_rows, sorted_rows
from tests.support.rows import (
    make_commune,
    make_document,
    evaluate_expression,
    get_file_mtimes,
    make_population_observation,
    make_sale,
    make_station,
)

TWO_PARTITION_SALES = [
    make_sale("a"),
    make_sale("a"),
    make_sale("b", file_departement="2A"),
]


def read_landed_ids(lake) -> list[str]:
    return sorted(
        row.id_mutation
        for row in RawSource(lake.spark, lake.root).transactions().collect()
    )


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_landing_preserves_transaction_text(spark, awkward_folder, lake):
    raw = RawSource(spark, str(awkward_folder))
    land("dvf", raw, lake)
    expected_df = raw.transactions().drop("ingested_at").replace("", None)
    assert_same_rows(
        RawSource(spark, lake.root).transactions().drop("ingested_at"), expected_df
    )

    streets = []
    for path in Path(lake.bronze, "dvf").rglob("*.csv.gz"):
        with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
            streets += [
                record["adresse_nom_voie"] for record in csv.DictReader(csv_file)
            ]
    assert sorted(streets) == sorted(
        row.adresse_nom_voie or "" for row in expected_df.collect()
    )


@pytest.mark.parametrize("cube", CUBES, ids=lambda cube: cube.dataset)
def test_landing_preserves_documents(spark, awkward_folder, lake, cube):
    raw = RawSource(spark, str(awkward_folder))
    land(cube.dataset, raw, lake)
    assert_same_rows(RawSource(spark, lake.root).documents(cube), raw.documents(cube))


def test_documents_are_compressed_and_read_with_uncompressed_and_national_files(
    spark, source, lake
):
    observations = [make_population_observation(f"01{i:03}", i) for i in range(500)]
    raw = source(
        population_docs=[make_document(1, *observations, year=2022, departement="01")]
    )
    land("insee", raw, lake)
    [path] = Path(lake.bronze, "insee").rglob("part-*")
    content = gzip.decompress(path.read_bytes())
    assert len(json.loads(content.decode())["observations"]) == 500
    assert path.stat().st_size < len(content) / 5

    write_file(
        Path(lake.bronze, "insee/year=2016/departement=01/part-00000.json"), content
    )
    national_doc = {
        "observations": [
            make_population_observation("01053", 1),
            make_population_observation("02001", 1),
        ]
    }
    write_file(
        Path(lake.bronze, "insee/year=2022/population.json"),
        json.dumps(national_doc).encode(),
    )
    landed_source = RawSource(spark, lake.root)
    counts_df = landed_source.documents(CENSUS_CUBE).selectExpr(
        "year", "departement", "size(observations)"
    )
    assert sorted_rows(counts_df) == [
        (2016, "01", 500),
        (2022, "", 1),
        (2022, "01", 500),
    ]
    assert [
        "doc_id" in schema.names for schema in landed_source.found_schemas(CENSUS_CUBE)
    ] == [True, False]


@pytest.mark.parametrize("name", NATIONAL_LISTS)
def test_landing_preserves_national_lists(spark, awkward_folder, lake, name):
    raw = RawSource(spark, str(awkward_folder))
    assert [land(name, raw, lake).landed for _ in range(2)] == [1, 0]
    assert_same_rows(getattr(RawSource(spark, lake.root), name)(), raw.table(name))


def test_manifest_records_metadata_for_each_file(source, lake):
    land("dvf", source(mutations=TWO_PARTITION_SALES), lake)
    entries = LandedDataset(lake.spark, lake.bronze, "dvf").manifests().collect()
    assert {entry.departement: entry.folder_records for entry in entries} == {
        "01": 2,
        "2A": 1,
    }
    for entry in entries:
        content = Path(
            lake.bronze,
            "dvf",
            "year=2024",
            f"departement={entry.departement}",
            entry.file,
        ).read_bytes()
        assert (entry.bytes, entry.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        assert entry.landed_at is not None


def test_landed_partitions_are_skipped_unless_overwrite_is_set(source, lake):
    raw = source(mutations=TWO_PARTITION_SALES)
    assert astuple(land("dvf", raw, lake, Scope(2024, ("2A",)))) == ("dvf", 1, 1, 0)
    assert astuple(land("dvf", raw, lake)) == ("dvf", 2, 1, 1)
    mtimes_before = get_file_mtimes(lake.root)
    assert astuple(land("dvf", raw, lake)) == ("dvf", 2, 0, 2)
    assert get_file_mtimes(lake.root) == mtimes_before
    assert astuple(
        land("dvf", source(mutations=[make_sale("c")]), lake, overwrite=True)
    ) == ("dvf", 1, 1, 0)
    assert read_landed_ids(lake) == ["b", "c"]


@pytest.mark.parametrize("landed_before", [False, True])
def test_rerun_completes_interrupted_landing(source, lake, monkeypatch, landed_before):
    raw = source(mutations=TWO_PARTITION_SALES)
    if landed_before:
        land("dvf", raw, lake)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LandedDataset, "write_manifests", lambda *_: 1 / 0)
        land("dvf", raw, lake, overwrite=True)
    assert land("dvf", raw, lake).landed == 2
    assert read_landed_ids(lake) == ["a", "a", "b"]


def test_audit_detects_altered_missing_and_unlisted_files(source, lake):
    land(
        "dvf",
        source(
            mutations=[
                make_sale(code, file_departement=code) for code in ("01", "02", "03")
            ]
        ),
        lake,
    )
    intact, altered, missing = sorted(Path(lake.bronze, "dvf").rglob("*.csv.gz"))
    # Simulate corrupted, missing and unlisted files.
    altered.write_bytes(altered.read_bytes()[::-1])
    altered.with_name(f".{altered.name}.crc").unlink()
    missing.unlink()
    intact.with_name("stray.csv.gz").write_bytes(intact.read_bytes())
    audit_df = (
        LandedDataset(lake.spark, lake.bronze, "dvf")
        .audit()
        .selectExpr("right(folder, 2)", "status")
    )
    assert sorted_rows(audit_df) == [
        ("01", "intact"),
        ("01", "unlisted"),
        ("02", "altered"),
        ("03", "missing"),
    ]


def test_reads_files_in_original_publisher_formats(spark, lake):
    bronze = Path(lake.bronze)
    columns = ["numero_disposition", *reversed(TRANSACTION_COLUMNS)]
    lines = [
        ",".join(columns),
        ",".join(make_sale("a").get(name, "") for name in columns),
    ]
    for name in ("departement=01/01.csv.gz", "full.csv.gz"):
        write_file(
            bronze / "dvf/year=2024" / name, gzip.compress("\n".join(lines).encode())
        )
    total_dimensions = {"GEO": "2025-COM-01053", "SEX": "_T", "AGE": "_T"}
    census = {
        "communes": [
            {
                "code": "01053",
                "nom": "Bourg-en-Bresse",
                "codeDepartement": "01",
                "codeRegion": "84",
            }
        ],
        "observations": [
            {
                "dimensions": total_dimensions,
                "measures": {"OBS_VALUE_NIVEAU": {"value": 42065}},
            }
        ],
    }
    legacy_census = {"observations": [make_population_observation("01053", 41_000)]}
    write_file(
        bronze / "insee/year=2022/departement=01/population.json",
        json.dumps(census, indent=2).encode(),
    )
    write_file(
        bronze / "insee/year=2016/departement=01/population.json",
        json.dumps(legacy_census, indent=2).encode(),
    )
    write_file(
        bronze / "sncf/gares.json",
        json.dumps({"records": [make_station("87")]}, indent=2).encode(),
    )
    traffic = {"records": [{"code_uic_complet": "87", "total_voyageurs_2023": 5}]}
    write_file(bronze / "sncf/frequentation.json", json.dumps(traffic).encode())

    tables = Tables.at(spark, lake.root)
    sales_df = tables[catalog.SALES].select(
        "id_mutation", "code_departement", "prix_m2"
    )
    assert sorted_rows(sales_df) == [("a", "01", 2000)]
    assert sorted_rows(
        tables[catalog.POPULATION].select(
            "year", "nom_commune", "code_region", "population"
        )
    ) == [
        (2016, "Bourg-en-Bresse", "84", 41_000),
        (2022, "Bourg-en-Bresse", "84", 42_065),
    ]
    assert sorted_rows(tables[catalog.STATIONS]) == [
        ("87", "Gare 87", "01053", "C", 5.2, 46.2, 5, 2023)
    ]


def test_departments_without_files_fall_back_to_national_file(spark, lake):
    def write_sales_and_census(folder: str, *codes: str) -> None:
        rows = [
            make_sale(
                f"{folder} {code}",
                code_departement=code[:3] if code > "97" else code[:2],
            )
            for code in codes
        ]
        lines = [
            TRANSACTION_COLUMNS,
            *([row.get(name, "") for name in TRANSACTION_COLUMNS] for row in rows),
        ]
        write_file(
            Path(lake.bronze, "dvf", folder, "full.csv.gz"),
            gzip.compress("\n".join(map(",".join, lines)).encode()),
        )
        census = {
            "observations": [
                make_population_observation(code, len(codes)) for code in codes
            ]
        }
        write_file(
            Path(lake.bronze, "insee", folder, "population.json"),
            json.dumps(census).encode(),
        )

    def read_census_observations() -> list[tuple]:
        observations_df = (
            RawSource(spark, lake.root)
            .documents(CENSUS_CUBE)
            .selectExpr("year", "inline(observations)")
        )
        return sorted_rows(
            observations_df.selectExpr(
                "year", "right(dimensions.geo, 5)", "measures.obs_value_niveau.value"
            )
        )

    write_sales_and_census("year=2016", "01053", "97411", "97501")
    assert len(read_landed_ids(lake)) == len(read_census_observations()) == 3
    write_sales_and_census("year=2016/departement=974", "97411")
    write_sales_and_census("year=2022/departement=01", "01053")
    department_sale_ids = [
        "year=2016/departement=974 97411",
        "year=2022/departement=01 01053",
    ]
    assert read_landed_ids(lake) == [
        "year=2016 01053",
        "year=2016 97501",
        *department_sale_ids,
    ]
    assert read_census_observations() == [
        (2016, "01053", 3),
        (2016, "97411", 1),
        (2016, "97501", 3),
        (2022, "01053", 1),
    ]


def test_inferred_schema_merges_fields_from_all_files(spark, lake):
    for year, extra_fields in {
        2011: {},
        2022: {"communes": [make_commune("01053")]},
    }.items():
        census = json.dumps(
            {"observations": [make_population_observation("01053", 1)], **extra_fields},
            indent=2,
        )
        write_file(
            Path(lake.bronze, f"insee/year={year}/departement=01/population.json"),
            census.encode(),
        )
    [schema] = RawSource(spark, lake.root).found_schemas(CENSUS_CUBE)
    assert schema.fieldNames() == ["communes", "observations"]


def test_sncf_exports_land_idempotently_as_single_documents(source, lake):
    edge_cases = make_station(" 87;88 ", lon=math.inf, nom='"Gare"\né'), make_station(
        None, position_geographique=None
    )
    raw = source(stations=[*edge_cases, edge_cases[0]])
    path = Path(lake.bronze, "sncf/gares.json")
    assert astuple(land("sncf", raw, lake)) == ("sncf", 2, 2, 0)
    sanitised = {**edge_cases[0], "position_geographique": {"lon": None, "lat": 46.2}}
    assert json.loads(path.read_bytes()) == {
        "dataset": "gares-de-voyageurs",
        "records": [sanitised, sanitised, edge_cases[1]],
    }
    assert (
        json.loads(path.with_name("frequentation.json").read_bytes())["records"] == []
    )
    entry = (
        get_landed_dataset(lake.spark, lake.bronze, "sncf")
        .manifests()
        .filter("export = 'gares'")
        .first()
    )
    digest = hashlib.sha256(path.read_bytes()).hexdigest()
    assert (entry.source, entry.folder_records, entry.sha256) == (
        "gares-de-voyageurs",
        3,
        digest,
    )
    mtimes_before = get_file_mtimes(lake.root)
    assert (
        land("sncf", raw, lake).skipped == 2
        and get_file_mtimes(lake.root) == mtimes_before
    )
    land("sncf", source(stations=[make_station("1")]), lake, overwrite=True)
    assert [
        row.code_uic
        for row in Tables.at(lake.spark, lake.root)[catalog.STATIONS].collect()
    ] == ["1"]


def test_sncf_export_is_globally_sorted_and_committed_by_rename(
    source, lake, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(
        files, "copy", lambda *_: pytest.fail("the document was copied")
    )
    codes = [f"{i * 37 % 500:03}" for i in range(500)]
    path = Path(lake.bronze, "sncf/gares.json")
    land("sncf", source(stations=[make_station(code) for code in codes]), lake)
    assert [
        record["codes_uic"] for record in json.loads(path.read_bytes())["records"]
    ] == sorted(codes)
    assert not any(child.is_dir() for child in path.parent.iterdir())


def test_repair_rewrites_only_partitions_that_fail_audit(source, lake):
    raw = source(mutations=[make_sale(code, file_departement=code) for code in "12345"])
    land("dvf", raw, lake)
    intact, altered, missing, copied, _ = sorted(
        Path(lake.bronze, "dvf").rglob("*.csv.gz")
    )
    # Simulate each kind of corruption. The altered file also fails the file system's own checksum.
    altered.write_bytes(altered.read_bytes()[::-1])
    missing.unlink()
    copied.with_name("stray.csv.gz").write_bytes(copied.read_bytes())
    next(Path(lake.bronze, "manifests").rglob("departement=5/*.json")).unlink()
    mtimes_before = get_file_mtimes(lake.bronze)
    findings_df = audit(lake, ["dvf"])
    assert [
        row[1] for row in sorted_rows(findings_df)
    ] == "intact altered missing_file unlisted_file no_manifest".split()
    assert get_file_mtimes(lake.bronze) == mtimes_before
    repair(findings_df, raw, lake)
    assert {row.finding for row in audit(lake, ["dvf"]).collect()} == {"intact"}
    assert (
        read_landed_ids(lake) == list("12345")
        and get_file_mtimes(lake.bronze)[intact] == mtimes_before[intact]
    )


def folder_records(lake) -> dict:
    entries = LandedDataset(lake.spark, lake.bronze, "dvf").manifests().collect()
    return {entry.departement: entry.folder_records for entry in entries}


def test_overwrite_and_repair_each_scan_source_once(spark, source, lake, monkeypatch):
    raw = source(mutations=TWO_PARTITION_SALES)
    rows_read = spark.sparkContext.accumulator(0)
    land("dvf", raw, lake)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = raw.transactions()
    monkeypatch.setattr(
        RawSource, "transactions", lambda _: df.mapInArrow(count_rows_read, df.schema)
    )
    land("dvf", raw, lake, overwrite=True)
    assert rows_read.value == 3
    # Simulate a missing data file.
    next(Path(lake.bronze, "dvf").rglob("departement=01/*.csv.gz")).unlink()
    assert list(map(astuple, repair(audit(lake, ["dvf"]), raw, lake))) == [
        ("dvf", 2, 1, 1)
    ]
    assert rows_read.value == 6 and folder_records(lake) == {"01": 2, "2A": 1}


@pytest.mark.parametrize("room", [2, 13])
def test_edge_case_row_counts_are_exact_for_any_partition_count(
    source, lake, as_on_a_cluster, monkeypatch, room
):
    monkeypatch.setattr(stores, "MAX_OBSERVED_FOLDERS", room)
    row_counts = {"": 2, **{f"{i:02}": i for i in range(1, 13)}}
    rows = [
        make_sale("a", file_departement=code, type_local=None)
        for code, count in row_counts.items()
        for _ in range(count)
    ]
    assert astuple(land("dvf", source(mutations=rows), lake)) == ("dvf", 13, 13, 0)
    assert folder_records(lake) == {
        code or None: count for code, count in row_counts.items()
    }


def test_landing_empty_source_is_noop(source, lake):
    assert astuple(land("dvf", source(), lake)) == ("dvf", 0, 0, 0)
    assert not Path(lake.bronze).exists()
    land("dvf", source(mutations=TWO_PARTITION_SALES), lake)
    assert astuple(land("dvf", source(), lake, overwrite=True)) == ("dvf", 0, 0, 0)
    assert read_landed_ids(lake) == ["a", "a", "b"] and folder_records(lake) == {
        "01": 2,
        "2A": 1,
    }


def test_object_keys(spark):
    key = object_key("dataset", "file", year="year", departement="department")
    inputs = [("dvf", "75.csv.gz", 2024, "75"), ("/dvf/", "full.csv.gz", 2024, None)]
    assert evaluate_expression(
        spark, key, "dataset string, file string, year int, department string", inputs
    ) == [
        "dvf/year=2024/departement=75/75.csv.gz",
        "dvf/year=2024/full.csv.gz",
    ]
