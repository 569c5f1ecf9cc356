"""Score how well each city matches a single buyer, from 0 to 100."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from marketlens.analytics.score_matrix import BUDGET_FLOOR, BUDGET_SPAN
from marketlens.functions.aggregates import weighted_mode
from marketlens.functions.ladders import AFFORDABILITY, EQUIPMENT, RAIL
from marketlens.functions.rounding import clamp, round_half_up, rounded_ratio
from marketlens.functions.sql import (
    exprs,
    literal,
    lookup,
    aliased_columns,
    is_in,
    only_if,
    struct,
)
from marketlens.operators.ordered import with_global_row_number

SUB_SCORES = ("sub_budget", "sub_transport", "sub_services", "sub_jeune")

# Sub-score for each class label.
AFFORDABILITY_SCORES = {
    "Très abordable": 1.0,
    "Abordable": 0.8,
    "Tendu": 0.45,
    "Très tendu": 0.15,
}
RAIL_SCORES = {
    "Hub majeur": 1.0,
    "Bien desservie": 0.8,
    "Desservie": 0.55,
    "Non desservie": 0.1,
}
EQUIPMENT_SCORES = {
    "Très équipée": 1.0,
    "Bien équipée": 0.75,
    "Équipée": 0.5,
    "Sous-équipée": 0.2,
}
# Station distance beyond WALKABLE_KM incurs a per-kilometre penalty, capped at MAX_PENALTY.
WALKABLE_KM = 2
PENALTY_PER_KM = 0.05
MAX_PENALTY = 0.4
# The youth sub-score is 0 when UNDER_65_FLOOR percent of inhabitants are under 65, rising to 1 over UNDER_65_SPAN points.
UNDER_65_FLOOR, UNDER_65_SPAN = 50, 35


class Weights(NamedTuple):
    """The weight of each sub-score. A weight of zero or less excludes that sub-score."""

    budget: int = 60
    transport: int = 50
    services: int = 40
    jeune: int = 30


DEFAULT_WEIGHTS = Weights()


@dataclass(frozen=True)
class Buyer:
    """A buyer's budget, weights and hard criteria, all optional.

    If budget or surface is missing, the budget sub-score falls back to the city's affordability class.
    Non-finite numbers are treated as missing.
    """

    budget_total: float | None = None
    surface: float | None = None
    weights: Weights = DEFAULT_WEIGHTS
    desserte_min: str | None = None
    equipement_min: str | None = None
    distance_gare_max: float | None = None

    def __post_init__(self) -> None:
        for name in ("budget_total", "surface", "distance_gare_max"):
            if not math.isfinite(getattr(self, name) or 0):
                object.__setattr__(self, name, None)


DEFAULT_BUYER = Buyer()


def _budget_fit(buyer: Buyer) -> str:
    if buyer.budget_total is None or buyer.surface is None or buyer.surface <= 0:
        return lookup("affordability_class", AFFORDABILITY_SCORES)
    budget_ratio = f"{literal(buyer.budget_total / buyer.surface)} / prix_m2_median"
    return clamp(f"({budget_ratio} - {BUDGET_FLOOR}) / {BUDGET_SPAN}", 0, 1)


def _meets_criteria(buyer: Buyer) -> str:
    """Build a SQL predicate for the hard criteria. Unknown minimum labels are ignored; nulls fail a criterion."""
    criteria = ["true"]
    for column, scale, minimum in (
        ("desserte_class", RAIL, buyer.desserte_min),
        ("niveau_equipement", EQUIPMENT, buyer.equipement_min),
    ):
        if minimum in scale.labels:
            criteria.append(is_in(column, scale.labels[scale.labels.index(minimum) :]))
    if buyer.distance_gare_max is not None:
        criteria.append(
            f"distance_gare_km <= {literal(float(buyer.distance_gare_max))}"
        )
    return f"({' AND '.join(criteria)}) IS TRUE"


def with_sub_scores(profiles: DataFrame, buyer: Buyer = DEFAULT_BUYER) -> DataFrame:
    """Add the four sub-scores from 0 to 1, each null when its data is missing."""
    penalty = clamp(
        f"(distance_gare_km - {WALKABLE_KM}) * {PENALTY_PER_KM}", 0, MAX_PENALTY
    )
    rail_score = clamp(f"{lookup('desserte_class', RAIL_SCORES)} - {penalty}", 0, 1)
    youth_score = clamp(
        f"(pct_moins25 + pct_25_64 - {UNDER_65_FLOOR}) / {UNDER_65_SPAN}", 0, 1
    )
    return profiles.withColumns(
        exprs(
            sub_budget=_budget_fit(buyer),
            sub_transport=only_if("desserte_class IS NOT NULL", rail_score),
            sub_services=lookup("niveau_equipement", EQUIPMENT_SCORES),
            sub_jeune=only_if("pct_moins25 IS NOT NULL", youth_score),
        )
    )


def with_scores(profiles: DataFrame, buyer: Buyer = DEFAULT_BUYER) -> DataFrame:
    """Add the sub-scores and `score`, their weighted mean. Null sub-scores are excluded, not penalised."""
    weights = {
        name: literal(float(max(weight, 0)))
        for name, weight in zip(SUB_SCORES, buyer.weights, strict=True)
    }
    weighted_sum = " + ".join(
        f"coalesce({name} * {weight}, 0)" for name, weight in weights.items()
    )
    total_weight = " + ".join(
        f"nvl2({name}, {weight}, 0)" for name, weight in weights.items()
    )
    score = round_half_up(
        f"coalesce(try_divide({weighted_sum}, {total_weight}), 0) * 100"
    )
    return with_sub_scores(profiles, buyer).withColumns(exprs(score=f"int({score})"))


def rank_cities(profiles: DataFrame, buyer: Buyer = DEFAULT_BUYER) -> DataFrame:
    """Return each city's scores, national rank, affordable surface and whether it `passes` the criteria."""
    budget = (
        "NULL" if buyer.budget_total is None else literal(float(buyer.budget_total))
    )
    scores = with_scores(profiles, buyer).select(
        "code_commune",
        *SUB_SCORES,
        "score",
        *aliased_columns(
            passes=_meets_criteria(buyer),
            surface_atteignable=round_half_up(f"{budget} / prix_m2_median"),
        ),
    )
    ranked = with_global_row_number(
        scores, [desc("score"), "code_commune"], "match_rank"
    )
    return ranked.withColumns(exprs(match_rank="int(match_rank)"))


def department_rollup(scored_cities: DataFrame) -> DataFrame:
    """Aggregate cities by department: mean metrics and score, most frequent classes and top-scoring city."""
    sort_key = struct(deficit="-score", code_commune="code_commune")
    class_scales = {
        "affordability_class": AFFORDABILITY,
        "desserte_class": RAIL,
        "niveau_equipement": EQUIPMENT,
    }
    return (
        scored_cities.filter("code_departement IS NOT NULL")
        .withColumns(exprs(standing=sort_key))
        .groupBy("code_departement")
        .agg(
            *aliased_columns(
                nb_cities="count(*)",
                **{
                    name: f"avg({name})"
                    for name in ("prix_m2_median", "pct_moins25", "pct_25_64")
                },
                **{
                    name: weighted_mode(name, scale, "1", "standing")
                    for name, scale in class_scales.items()
                },
                score=f"int({rounded_ratio('sum(score)', 'count(*)')})",
                best_code_commune="min(standing).code_commune",
            )
        )
    )
