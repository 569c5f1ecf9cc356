"""A complete set of synthetic raw tables with deliberately dirty data.

Covers nulls in every nullable field, non-finite numbers, ties, boundary values, text that needs
escaping, and skew: one transaction, commune and landing object each make up a third of their table.
"""

from datetime import timedelta
from random import Random

from marketlens.functions.ladders import EQUIPMENT, RAIL
from marketlens.silver.cubes import AGE_BANDS
from tests.support.rows import (
    at,
    make_commune,
    make_document,
    make_observation,
    make_sale,
    make_station,
)

NAN, INF = float("nan"), float("inf")
EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, 0.0, -12.5, 0.5, 2.5)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " padded ",
    'say "oui"',
    '"',
    "a,b;c",
    "two\nlines",
    "carriage\r\nreturn",
    "lone\rreturn",
    "back\\slash\\",
    '\\"',
    "#hash",
    '""',
    "nul\0inside",
    "tab\t\N{LINE SEPARATOR}\N{ZERO WIDTH NO-BREAK SPACE}",
    "SAINT-É😀",
    "e\N{COMBINING ACUTE ACCENT}",
    "L'Île-sur-Mer",
    "x" * 5000,
)
DISTRICTS = ("75101", "75102", "75115", "69381", "13201", "13202")
CODES = (
    *DISTRICTS,
    "75056",
    "13055",
    "2A004",
    "97101",
    *(f"{d}{n:03}" for d in ("01", "59") for n in range(1, 21)),
)
EDGE_CASE_CODES = (None, "", "1001", "590012", " 5900", "99999")


class RandomDataGenerator(Random):
    def mostly(self, default, alternatives, probability: float = 0.1):
        return self.choice(alternatives) if self.random() < probability else default

    def instant(self):
        """Return a timestamp from a small set, so ties are common; some fall exactly on a cutoff."""
        timestamp = at("2024-01-01") + timedelta(
            days=61 * self.randrange(16), microseconds=self.randrange(2)
        )
        return self.mostly(
            timestamp,
            [at("2024-07-01"), at("2025-01-01"), at("2025-07-01"), at("2026-01-02")],
        )


def _commune_coordinates(code: str) -> tuple[float, float]:
    index = CODES.index(code)
    return (
        (-61.5, 16.2)
        if code == "97101"
        else (index % 7 * 0.9 - 1.3, 44 + index // 7 * 0.7)
    )


def _commune_name(code: str) -> str:
    return (
        f"Ville {code[-2:]}e  ARRONDISSEMENT"
        if code in DISTRICTS
        else f"Saint-{code[-1]}"
    )


def _transaction(rng: RandomDataGenerator, index: int) -> list[dict]:
    code = rng.mostly(rng.choice(CODES), ["75115"], 0.3)
    year = rng.randrange(2021, 2026)
    lon, lat = (
        f"{degrees + rng.uniform(-0.1, 0.1):.6f}"
        for degrees in _commune_coordinates(code)
    )
    surface = rng.choice([16, 40, 64, 72.125, 80, 200])
    value = round(
        surface * (1500 + CODES.index(code) * 150) * rng.lognormvariate(0, 0.3)
    )
    boundary_values = [
        f"{surface * price:.3f}" for price in (499.99, 499.995, 500, 20000, 20000.005)
    ]
    row = make_sale(
        f"T{index}",
        date_mutation=rng.mostly(
            f"{year}-{rng.randrange(1, 13):02}-15",
            [None, "", "2023-02-30", "2024-3-1", " 2024-03-01", "2024"],
            0.05,
        ),
        nature_mutation=rng.mostly("Vente", [None, "vente", "Echange"], 0.03),
        valeur_fonciere=rng.mostly(
            str(value),
            [None, "", "NaN", "1e5", "1500,00", "-1", "0", " 90000 ", *boundary_values],
        ),
        adresse_nom_voie=rng.choice(EDGE_CASE_TEXTS),
        code_commune=rng.mostly(code, EDGE_CASE_CODES, 0.04),
        nom_commune=rng.mostly(_commune_name(code), EDGE_CASE_TEXTS),
        code_departement=rng.mostly(code[:2], [None, "", "1", "9999", "a/b"], 0.04),
        id_parcelle=rng.mostly(f"{code}-{rng.randrange(12)}", [None, ""]),
        type_local=rng.mostly(
            rng.choice(["Maison", "Appartement"]), [None, "Dépendance", "maison"]
        ),
        surface_reelle_bati=rng.mostly(
            str(surface), [None, "", "0", "9", "9.01", "50.", ".5", "-40"], 0.05
        ),
        nombre_pieces_principales=rng.mostly("3", [None, " 4 ", "2.0", "1234567890"]),
        longitude=rng.mostly(lon, [None, "", lat], 0.03),
        latitude=rng.mostly(lat, [None, "NaN", "134.5"], 0.03),
        file_year=rng.mostly(year, [year + 1]),
        file_departement=code[:2],
        ingested_at=rng.instant(),
    )
    variants = [
        {},
        {"type_local": "Dépendance"},
        {"surface_reelle_bati": "31.5"},
        {"file_year": year + 1},
    ]
    nb_extra_rows = rng.mostly(0, [1, 1, 2], 0.25)
    return [
        row,
        *(
            {**row, "ingested_at": rng.instant(), **rng.choice(variants)}
            for _ in range(nb_extra_rows)
        ),
    ]


def _generate_documents(
    rng: RandomDataGenerator, vintages: list[int], generate_cells
) -> list[dict]:
    documents = []
    for doc_id in rng.sample(range(1000), 45):
        codes = rng.sample(CODES, 5)
        observations = []
        for code in [*codes, codes[0]]:
            valid_geo = f"2025-{'ARM' if code in DISTRICTS else 'COM'}-{code}"
            for value, dimensions in generate_cells(code):
                geo = rng.mostly(
                    valid_geo,
                    [
                        None,
                        "2025-DEP-01",
                        "FR",
                        f"COM-ARM-{code}",
                        "2025-COM-1001",
                        "COM-",
                    ],
                    0.03,
                )
                cell = make_observation(
                    geo, rng.mostly(value, EDGE_CASE_NUMBERS, 0.05), **dimensions
                )
                observations.append(
                    rng.mostly(cell, [None, {}, {**cell, "measures": None}], 0.02)
                )
        communes = [
            make_commune(
                rng.mostly(c, EDGE_CASE_CODES),
                rng.mostly(_commune_name(c), EDGE_CASE_TEXTS),
                c[:2],
            )
            for c in codes
        ]
        communes.append(
            rng.choice(
                [
                    None,
                    make_commune(codes[1], None, None, None),
                    make_commune(codes[2], department=""),
                ]
            )
        )
        overrides = {
            "year": rng.choice(vintages),
            "departement": codes[0][:2],
            "ingested_at": rng.instant(),
            "communes": rng.mostly(communes, [None, []], 0.3),
            "observations": rng.mostly(observations, [None, []]),
        }
        documents.append(make_document(doc_id) | overrides)
    return documents


def _generate_cubes(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def generate_population_cells(code: str):
        base_population = 10 * 1.2 ** CODES.index(code)
        for sex, share in (("F", 0.5), ("M", 0.5), ("_T", 1)):
            for age in (*AGE_BANDS, "Y_LT20", "_T"):
                yield round(
                    base_population
                    * share
                    * rng.uniform(1, 3)
                    * (7 if age == "_T" else 1)
                ) / 2, {"sex": sex, "age": age}

    def generate_income_cells(_: str):
        for measure, unit in (
            ("MED_SL", "EUR_YR"),
            ("MED_SL", "EUR_MTH"),
            ("D1_SL", "EUR_YR"),
        ):
            value = rng.mostly(rng.randrange(15_000, 50_000) + 0.005, [0.0, 0.01, 2e10])
            yield value, {"filosofi_measure": measure, "unit_measure": unit}

    def generate_facility_cells(_: str):
        facility_types = [
            "D265",
            "D307",
            "C107",
            "C109",
            "B104",
            "B207",
            "A101",
            "E107",
            "F303",
            "G102",
            "_T",
            "H101",
            "d265",
        ]
        for facility_type in rng.sample(facility_types, rng.randrange(1, 9)):
            yield rng.randrange(4), {
                "facility_dom": rng.mostly(facility_type[0], ["_T", None, "B"]),
                "facility_type": facility_type,
            }

    return {
        "population_docs": _generate_documents(
            rng, [2016, 2022], generate_population_cells
        ),
        "income_docs": _generate_documents(rng, [2021, 2023], generate_income_cells),
        "facility_docs": _generate_documents(
            rng, [2023, 2024], generate_facility_cells
        ),
    }


def _generate_station(rng: RandomDataGenerator) -> dict:
    code = rng.choice(CODES[:25])
    uic = str(87_000 + rng.randrange(30))
    lon, lat = (
        rng.mostly(degrees, EDGE_CASE_NUMBERS)
        for degrees in _commune_coordinates(rng.mostly(code, ["75115"], 0.3))
    )
    record = make_station(
        rng.mostly(uic, [None, "", ";1", f" {uic} ;2", "87000000000"], 0.25),
        lon,
        lat,
        nom=rng.mostly(f"Gare {uic}", EDGE_CASE_TEXTS, 0.3),
        codeinsee=rng.mostly(code, EDGE_CASE_CODES),
        segment_drg=rng.choice([None, "", "A", "B", "C", " B ;A", "ABC"]),
    )
    return rng.mostly(record, [{**record, "position_geographique": None}], 0.05)


def _generate_buyer(rng: RandomDataGenerator, buyer_id: int) -> dict:
    weight_columns = (
        f"weight_{name}" for name in ("budget", "transport", "services", "jeune")
    )
    return {
        "buyer_id": buyer_id,
        "budget_total": rng.mostly(
            rng.randrange(1, 40) * 20_000.0, EDGE_CASE_NUMBERS, 0.3
        ),
        "surface": rng.mostly(rng.randrange(8, 210, 4) * 1.0, EDGE_CASE_NUMBERS, 0.3),
        "distance_gare_max": rng.choice([*EDGE_CASE_NUMBERS, 71.5, 80.0, 150.0, 1e9]),
        "desserte_min": rng.choice([None, "", "", "hub", *RAIL.labels]),
        "equipement_min": rng.choice([None, "", "", "?", *EQUIPMENT.labels]),
        **{name: rng.choice([None, -5, 0, 0, 1, 35, 100]) for name in weight_columns},
    }


def _generate_request(rng: RandomDataGenerator, request_id: int) -> dict:
    object_key = {
        "dataset": rng.choice(
            ["dvf", "/dvf/", "insee", "//filosofi", "bpe", "other/set"]
        ),
        "year": rng.randrange(2022, 2026),
        "departement": rng.choice([None, "", "01", "2A"]),
    }
    return {
        "request_id": request_id,
        **rng.mostly(
            object_key, [{"dataset": "dvf", "year": 2024, "departement": "75"}], 0.33
        ),
        "force_reload": rng.choice([None, False, True]),
        "requested_at": rng.instant(),
        "http_status": rng.choice([None, 200, 200, 404, 500]),
        "size_bytes": rng.mostly(rng.randrange(10**6), [None]),
        "sha256": rng.mostly(f"{request_id:064x}", [None]),
    }


def _generate_report(rng: RandomDataGenerator, report_id: int) -> dict:
    def generate_check() -> dict:
        return {
            "name": rng.choice([None, "volume", "keys"]),
            "severity": rng.choice([None, "critical", "Critical", "warning"]),
            "passed": rng.choice([None, False, True, True]),
            "observed": rng.choice(EDGE_CASE_NUMBERS),
            "detail": rng.choice(EDGE_CASE_TEXTS),
        }

    return {
        "report_id": report_id,
        "dataset": rng.choice(
            ["sales", "sales", "Sales", "market", "rail", "ages", ""]
        ),
        "checked_at": rng.instant(),
        "total_rows": 10,
        "checks": rng.mostly(
            [rng.mostly(generate_check(), [None]) for _ in range(4)], [None, []], 0.2
        ),
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    mutations = [row for i in range(1500) for row in _transaction(rng, i)] + [
        make_sale("copied")
    ] * 1000
    rng.shuffle(mutations)
    traffic = [None, 0, 1500, 90_000, 2**31]
    regions = ["11", "84", None]
    return {
        "mutations": mutations,
        **_generate_cubes(rng),
        "communes": [
            make_commune(
                code.lstrip("0"),
                rng.mostly(_commune_name(code), EDGE_CASE_TEXTS, 0.2),
                code[:2],
                rng.choice(regions),
            )
            for code in [*CODES[:-2], *rng.sample(CODES[:-2], 10)]
        ],
        "region_labels": [{"code_region": "84", "region_name": "Auvergne-Rhône-Alpes"}],
        "stations": [_generate_station(rng) for _ in range(50)],
        "station_traffic": [
            {
                "code_uic_complet": rng.mostly(str(87_000 + rng.randrange(30)), [None]),
                **{
                    f"total_voyageurs_{year}": rng.choice(traffic)
                    for year in (2022, 2023, 2024)
                },
            }
            for _ in range(40)
        ],
        "buyer_profiles": [
            rng.mostly(_generate_buyer(rng, buyer_id), [{"buyer_id": buyer_id}], 0.3)
            for buyer_id in range(150)
        ],
        "landing_requests": [
            _generate_request(rng, request_id)
            for request_id in rng.sample(range(1000), 300)
        ],
        "quality_reports": [
            _generate_report(rng, report_id)
            for report_id in rng.sample(range(1000), 150)
        ],
    }
