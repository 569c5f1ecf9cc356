"""Table access and the builders that derive each table from its upstream inputs."""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlens import catalog
from marketlens.functions.codes import CITIES_WITH_DISTRICTS
from marketlens.gold import demographics, market, mobility, services
from marketlens.serving import national, profiles
from marketlens.silver import cubes, sales, stations
from marketlens.sources.raw import RawSource
from marketlens.sources.schemas import CENSUS_CUBE, FACILITY_CUBE, INCOME_CUBE
from marketlens.storage.lake import Lake
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import Table


class Tables:
    """Access to the cleaned and serving tables, read from the lake if present and otherwise built from their inputs.

    Each table's DataFrame is memoized, so create a new instance after a job rewrites a table.
    """

    def __init__(self, raw: RawSource, lake: Lake) -> None:
        self.raw = raw
        self.lake = lake
        self._opened: dict[Table, DataFrame] = {}
        self._cleanings: list[DataFrame] = []

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Create an instance for a directory that contains raw tables, a lake, or both."""
        return cls(RawSource(spark, path), Lake(spark, path))

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = (
                self.lake.read(table) if self.lake.holds(table) else self.build(table)
            )
        return self._opened[table]

    def build(self, table: Table) -> DataFrame:
        """Build a table from its inputs, even if it already exists in the lake."""
        return _TABLE_BUILDERS[table](self)

    def sales(self, columns: Sequence[str]) -> DataFrame:
        """Return the given sales columns from the stored table or a previously cleaned DataFrame that has them.

        If neither exists, only these columns are parsed and shuffled, so request the widest set first.
        """
        if self.lake.holds(catalog.SALES):
            return self[catalog.SALES].selectExpr(*columns)
        for cleaned_sales in self._cleanings:
            if set(columns) <= set(cleaned_sales.columns):
                return cleaned_sales.selectExpr(*columns)
        cleaned_sales = sales.clean_sales(self.raw.transactions(), columns)
        self._cleanings.append(cleaned_sales)
        return cleaned_sales

    def cleaned_once(self) -> Self:
        """Materialize the cleaned sales, unless already stored, so that consecutive jobs do not recompute them."""
        if not self.lake.holds(catalog.SALES):
            self._cleanings.insert(0, materialize(self.build(catalog.SALES)))
        return self

    def yearly_prices(self) -> DataFrame:
        """Return the median price and sales count per city and year, which is much cheaper than building all city metrics."""
        if self.lake.holds(catalog.CITY_METRICS):
            return self[catalog.CITY_METRICS].select(
                *market.CITY_YEAR, "prix_m2_median", "nb_transactions"
            )
        return market.median_prices(
            self.sales([*market.CITY_YEAR, "prix_m2"]), market.CITY_YEAR
        )

    def latest_figures(self) -> DataFrame:
        return market.latest_figures(
            self[catalog.POPULATION], self[catalog.INCOME], self.raw.region_labels()
        )

    def surroundings(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rail access, amenities and age profile tables that enrich the city metrics."""
        return (
            self[catalog.TRANSPORT],
            self[catalog.SERVICES],
            self[catalog.AGE_PROFILE],
        )

    def city_profiles(self) -> DataFrame:
        return profiles.city_profiles(self[catalog.CITY_METRICS], *self.surroundings())

    def cities(self) -> DataFrame:
        """Return the latest year's metrics for each city."""
        return profiles.get_latest_metrics(self[catalog.CITY_METRICS])

    def districts(self) -> DataFrame:
        """Return the latest year's metrics for each district."""
        return profiles.get_latest_metrics(
            self[catalog.DISTRICT_METRICS], "code_arrondissement"
        )

    def city_details(self) -> DataFrame:
        return profiles.city_details(
            self[catalog.CITY_METRICS], self[catalog.PRICE_TREND], *self.surroundings()
        )

    def detail(self, code: str) -> DataFrame:
        """Return the detail document for the country, a district or a city. The result is empty for an unknown code."""
        if code == national.COUNTRY_CODE:
            metrics = materialize(self[catalog.CITY_METRICS])
            cities = profiles.city_profiles(metrics, *self.surroundings())
            return national.detail(cities, metrics, self[catalog.PRICE_TREND])
        if any(code.startswith(city.district_prefix) for city in CITIES_WITH_DISTRICTS):
            return profiles.build_district_details(
                self[catalog.DISTRICT_METRICS].filter(
                    col("code_arrondissement") == code
                )
            )
        return self.city_details().filter(col("code_commune") == code)


_TABLE_BUILDERS: dict[Table, Callable[[Tables], DataFrame]] = {
    catalog.SALES: lambda t: sales.clean_sales(t.raw.transactions()),
    catalog.POPULATION: lambda t: cubes.population(
        t.raw.documents(CENSUS_CUBE.slim), t.raw.communes()
    ),
    catalog.AGE_SEX: lambda t: cubes.age_sex(t.raw.documents(CENSUS_CUBE.slim)),
    catalog.INCOME: lambda t: cubes.income(t.raw.documents(INCOME_CUBE.slim)),
    catalog.FACILITIES: lambda t: cubes.facilities(t.raw.documents(FACILITY_CUBE.slim)),
    catalog.STATIONS: lambda t: stations.clean_stations(
        t.raw.stations(), t.raw.station_traffic()
    ),
    catalog.CITY_METRICS: lambda t: market.city_metrics(
        t.sales(market.SALE_COLUMNS), t.latest_figures()
    ),
    catalog.DISTRICT_METRICS: lambda t: market.district_metrics(
        t.sales(market.SALE_COLUMNS), t.latest_figures()
    ),
    catalog.PRICE_TREND: lambda t: market.price_trend(
        t.sales(["code_commune", "year", "month", "prix_m2"])
    ),
    catalog.PRICE_BY_TYPE: lambda t: market.price_by_type(
        t.sales(["code_commune", "type_local", "prix_m2", "surface_reelle_bati"])
    ),
    catalog.AGE_PROFILE: lambda t: demographics.age_profile(t[catalog.AGE_SEX]),
    catalog.CITY_STATIONS: lambda t: mobility.city_stations(t[catalog.STATIONS]),
    catalog.TRANSPORT: lambda t: mobility.commune_transport(
        t[catalog.STATIONS], t.sales(mobility.SALE_COLUMNS)
    ),
    catalog.SERVICES: lambda t: services.commune_services(t[catalog.FACILITIES]),
}
