"""Commune code normalisation and district-to-city mapping for the three largest cities."""

from typing import NamedTuple

from marketlens.functions.sql import case, literal, only_if

CODE_LENGTH = 5


class CityWithDistricts(NamedTuple):
    district_prefix: str
    code: str
    name: str

    def has_district(self, code: str) -> str:
        return f"startswith({code}, {literal(self.district_prefix)})"


# Cities divided into municipal districts, with the common prefix of their district codes.
CITIES_WITH_DISTRICTS = (
    CityWithDistricts("751", "75056", "Paris"),
    CityWithDistricts("6938", "69123", "Lyon"),
    CityWithDistricts("132", "13055", "Marseille"),
)


def commune_code(raw_code: str) -> str:
    """Normalise a code to five characters, left-padding with zeros or truncating as needed."""
    return f"lpad({raw_code}, {CODE_LENGTH}, '0')"


def is_district(code: str) -> str:
    return f"({' OR '.join(city.has_district(code) for city in CITIES_WITH_DISTRICTS)})"


def city_code(code: str) -> str:
    """Map a district code to its parent city's code, leaving other commune codes unchanged."""
    return case(
        {city.has_district(code): literal(city.code) for city in CITIES_WITH_DISTRICTS},
        otherwise=code,
    )


def parent_name(code: str) -> str:
    """Return the name of a district's parent city, or null if the code is not a district."""
    return case(
        {city.has_district(code): literal(city.name) for city in CITIES_WITH_DISTRICTS}
    )


def is_communal_geo(geo_id: str) -> str:
    """Whether a statistical area such as '2025-COM-01053' is a commune or a district."""
    return f"(contains({geo_id}, 'COM-') OR contains({geo_id}, 'ARM-'))"


def geo_commune_code(geo_id: str) -> str:
    """Extract the commune code after the last 'COM-' or 'ARM-' in a statistical area ID."""
    return commune_code(
        f"substring_index(substring_index({geo_id}, 'COM-', -1), 'ARM-', -1)"
    )


def geo_level(geo_id: str) -> str:
    """Extract the level, such as 'COM' or 'DEP', between the first two hyphens of a statistical area ID."""
    parts = f"split({geo_id}, '-', 3)"
    return only_if(f"size({parts}) = 3", f"get({parts}, 1)")
