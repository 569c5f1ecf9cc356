"""Load serving tables, enforcing the serving database's column types and constraints.

A database would fail the entire load on a single invalid value. This module quarantines invalid rows
with their rejection reasons and loads the valid ones.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, inline, lit, size
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    ShortType,
    StructField,
    StructType,
    VarcharType,
)

from marketlens import catalog
from marketlens.functions.sql import call, case, exprs, literal, aliased_columns, struct
from marketlens.session import run_concurrently
from marketlens.storage.database import Store
from marketlens.storage.scratch import materialize
from marketlens.storage.stores import FolderStore, Table

INTEGER_BOUNDS = {ShortType(): 2**15, IntegerType(): 2**31}


class DuplicateKeyError(ValueError):
    """Raised when the rows to load contain duplicate keys."""


@dataclass(frozen=True)
class Constraints:
    """A table's stricter column definitions and allowed value ranges in the serving database.

    `stamped` adds a load timestamp to each row. `control` names the column summed to reconcile a load.
    """

    table: Table
    narrow_columns: str
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    stamped: bool = True
    control: str = "nb_transactions"

    def published_as(self, name: str | None) -> Self:
        """Return a copy that uses a target-specific table name, if one is given."""
        return replace(
            self,
            table=replace(self.table, published_as=name or self.table.published_as),
        )

    @property
    def fields(self) -> list[StructField]:
        overrides = {
            column.name: column for column in StructType.fromDDL(self.narrow_columns)
        }
        return [overrides.get(column.name, column) for column in self.table.schema]

    @property
    def loaded(self) -> Table:
        """The target table definition, with its published name and narrowed numeric types."""
        types = {
            column.name: (
                "string"
                if isinstance(column.dataType, VarcharType)
                else column.dataType.simpleString()
            )
            for column in self.fields
        }
        ddl = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
        return Table(self.table.published_as, ddl, self.table.key, served=self.stamped)

    @property
    def quarantine(self) -> Table:
        ddl = f"{self.table.ddl}, violations array<struct<column_name string, reason string>>"
        return Table(f"{self.table.name}_rejects", ddl, self.table.key)


_MARKET_DDL = (
    "year smallint not null, code_departement varchar(3) not null, population int, revenu_median decimal(12,2), "
    "affordability_years decimal(6,1), m2_par_an decimal(6,1), prix_m2_median decimal(10,2), "
    "prix_m2_mean decimal(10,2), surface_median decimal(8,2), nb_transactions int not null, "
    "insee_ref_year smallint, revenu_ref_year smallint"
)
_COMMUNE_DDL = "code_commune varchar(5) not null"
_PRICE_DDL = "prix_m2_median decimal(10,2), nb_transactions int not null"
_AMENITY_COUNTS_DDL = ", ".join(
    f"{name} int" for name in re.findall(r"nb_\w+", catalog.SERVICES.ddl)
)

# The column types and constraints of the serving database.
DECLARED_CONSTRAINTS = (
    Constraints(
        catalog.CITY_METRICS,
        f"{_COMMUNE_DDL}, nom_commune string not null, {_MARKET_DDL}",
    ),
    Constraints(
        catalog.DISTRICT_METRICS,
        "code_arrondissement varchar(5) not null, nom_arrondissement string not null, "
        f"code_commune_parent varchar(5) not null, {_MARKET_DDL}",
    ),
    Constraints(
        catalog.PRICE_TREND,
        f"{_COMMUNE_DDL}, year smallint not null, month smallint not null, {_PRICE_DDL}",
        ranges={"month": (1, 12)},
        stamped=False,
    ),
    Constraints(
        catalog.PRICE_BY_TYPE,
        f"{_COMMUNE_DDL}, type_local varchar(20) not null, surface_median decimal(8,2), {_PRICE_DDL}",
        stamped=False,
    ),
    Constraints(
        catalog.AGE_PROFILE,
        f"{_COMMUNE_DDL}, year smallint not null, population_total int, pct_moins25 decimal(5,2), "
        "pct_25_64 decimal(5,2), pct_65plus decimal(5,2), part_femmes decimal(5,2)",
        control="population_total",
    ),
    Constraints(
        catalog.CITY_STATIONS,
        "code_uic varchar(10) not null, nom_gare string not null, code_commune varchar(5), segment_drg varchar(2), "
        "frequentation int, frequentation_year smallint",
        control="frequentation",
    ),
    Constraints(
        catalog.TRANSPORT,
        f"{_COMMUNE_DDL}, nb_gares int not null, frequentation_year smallint, best_segment_drg varchar(2), "
        "distance_gare_km decimal(7,2), gare_proche_uic varchar(10)",
        control="nb_gares",
    ),
    Constraints(
        catalog.SERVICES,
        f"{_COMMUNE_DDL}, year smallint, {_AMENITY_COUNTS_DDL}",
        control="nb_total",
    ),
)
CONSTRAINTS = {
    constraints.table.name: constraints for constraints in DECLARED_CONSTRAINTS
}


@dataclass(frozen=True)
class LoadReport:
    table: str
    loaded: int
    rejected: int


def _violation_conditions(
    column: StructField, allowed_range: tuple[int, int] | None
) -> dict[str, str]:
    """Map each SQL condition that violates the column's constraints to its rejection reason."""
    name = column.name
    data_type = column.dataType
    reasons = {}
    if not column.nullable:
        reasons[f"{name} IS NULL"] = "'null'"
    if isinstance(data_type, VarcharType):
        reasons[f"length({name}) > {data_type.length}"] = "'too_long'"
    if isinstance(data_type, DecimalType):
        reasons[f"abs({name}) >= {10 ** (data_type.precision - data_type.scale)}"] = (
            "'overflow'"
        )
    if data_type in INTEGER_BOUNDS:
        reasons[f"abs(double({name})) >= {INTEGER_BOUNDS[data_type]}"] = "'overflow'"
    if allowed_range:
        reasons[f"{name} NOT BETWEEN {allowed_range[0]} AND {allowed_range[1]}"] = (
            "'out_of_range'"
        )
    return reasons


def with_violations(df: DataFrame, constraints: Constraints) -> DataFrame:
    """Add a `violations` array listing each column that violates a constraint and the reason."""
    checks = (
        struct(column_name=literal(column.name), reason=case(reasons))
        for column in constraints.fields
        if (
            reasons := _violation_conditions(
                column, constraints.ranges.get(column.name)
            )
        )
    )
    return df.withColumns(
        exprs(
            violations=f"filter({call('array', checks)}, found -> found.reason IS NOT NULL)"
        )
    )


def load(
    df: DataFrame, constraints: Constraints, target: Store, quarantine: FolderStore
) -> LoadReport:
    """Overwrite the target table with the valid rows and quarantine the invalid ones.

    The data is materialized and checked for duplicate keys before the table is modified.
    """
    validated_df = materialize(with_violations(df, constraints))
    is_valid = size("violations") == 0
    duplicate = (
        validated_df.filter(is_valid)
        .groupBy(*constraints.table.key)
        .count()
        .filter(col("count") > 1)
        .head()
    )
    if duplicate is not None:
        raise DuplicateKeyError(
            f"{constraints.table.name} has several rows for one key: {duplicate.asDict()}"
        )
    writes = [
        lambda: target.write(constraints.loaded, validated_df.filter(is_valid)),
        lambda: quarantine.write(
            constraints.quarantine, validated_df.filter(~is_valid)
        ),
    ]
    return LoadReport(
        constraints.table.name, *run_concurrently(df.sparkSession, writes)
    )


def explode_violations(constraints: Constraints, quarantine: FolderStore) -> DataFrame:
    """Return one row per quarantined record and invalid column."""
    return quarantine.read(constraints.quarantine).select(
        lit(constraints.table.name).alias("table_name"),
        concat_ws("/", *constraints.table.key).alias("row_key"),
        inline("violations"),
    )


def control_totals(
    constraints: Constraints, target: Store, quarantine: FolderStore
) -> DataFrame:
    """Read back a loaded table and return one row with its loaded count, rejected count and control total."""
    aggregations = aliased_columns(
        nb_loaded="count(*)", control_total=f"coalesce(sum({constraints.control}), 0)"
    )
    rejected_count = (
        quarantine.read(constraints.quarantine).selectExpr("count(*)").scalar()
    )
    table_names = aliased_columns(
        target_table=literal(constraints.loaded.name),
        source_table=literal(constraints.table.name),
    )
    totals_df = target.read(constraints.loaded).agg(*aggregations)
    return totals_df.select(
        *table_names, "nb_loaded", rejected_count.alias("nb_rejected"), "control_total"
    )
