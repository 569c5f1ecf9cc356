"""Match buyers with cities and recorded sales.

These jobs avoid cross joining buyers with cities or sales. Buyers with identical settings share
one computation, counts come from cumulative sums, and scores are pre-aggregated within each tile.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from marketlens.analytics import score_matrix
from marketlens.analytics.scoring import DEFAULT_WEIGHTS, SUB_SCORES, with_sub_scores
from marketlens.functions.ladders import EQUIPMENT, RAIL
from marketlens.functions.parsing import finite_or_null, is_finite
from marketlens.functions.rounding import clamp, to_hundredths, round_half_up
from marketlens.functions.sql import (
    call,
    exprs,
    literal,
    aliased_columns,
    only_if,
    struct,
)
from marketlens.gold.mobility import MAX_STATION_KM
from marketlens.operators.dominance import dominance_totals
from marketlens.operators.joins import salted_join
from marketlens.operators.ranking import top_per_key
from marketlens.operators.tiles import reduce_tiles
from marketlens.session import run_concurrently
from marketlens.silver.sales import IS_HOUSE
from marketlens.storage.scratch import materialize

UNLIMITED = float("inf")
# Sentinel rank below every label, used for cities with no label and buyers with no minimum.
NO_LEVEL = "-1"


def _finite_or_default(number: str, default: float) -> str:
    return f"coalesce({finite_or_null(number)}, {literal(default)})"


def _distance_bucket(distance: str) -> str:
    """Floor a distance to a ten-metre bucket index. Null and non-finite distances sort after all others."""
    clamped = clamp(_finite_or_default(distance, UNLIMITED), -1, MAX_STATION_KM + 1)
    bucket = (
        f"{to_hundredths(clamped)} - int({to_hundredths(clamped)} / 100 > {clamped})"
    )
    return f"{bucket} + if({is_finite(distance)}, 0, 1)"


def count_matching_cities(buyers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the number of cities that meet each buyer's criteria and their lowest median price.

    There are 25 combinations of minimum levels, and station distances use ten-metre buckets up to
    the search radius. All results therefore fit in a lookup table of cumulative totals whose size
    is bounded regardless of the number of buyers or cities.
    """
    criteria_cols = ["rail", "equipment", "step"]
    buyer_criteria = buyers.select(
        "buyer_id",
        *aliased_columns(
            rail=RAIL.rank("desserte_min", NO_LEVEL),
            equipment=EQUIPMENT.rank("equipement_min", NO_LEVEL),
            step=_distance_bucket("distance_gare_max"),
        ),
    )
    city_levels = profiles.select(
        "code_commune",
        "prix_m2_median",
        *aliased_columns(
            rail=f"explode(sequence({NO_LEVEL}, {RAIL.rank('desserte_class', NO_LEVEL)}))",
            equipment=f"explode(sequence({NO_LEVEL}, {EQUIPMENT.rank('niveau_equipement', NO_LEVEL)}))",
            step=_distance_bucket("distance_gare_km"),
        ),
    )
    cumulative_window = (
        "OVER (PARTITION BY rail, equipment ORDER BY step ROWS UNBOUNDED PRECEDING)"
    )
    match_totals = (
        city_levels.unionByName(buyer_criteria, allowMissingColumns=True)
        .groupBy(*criteria_cols)
        .agg(
            *aliased_columns(
                nb_cities="count(code_commune)",
                price="min(prix_m2_median)",
                nb_buyers="count(buyer_id)",
            )
        )
        .withColumns(
            exprs(
                nb_matching=f"sum(nb_cities) {cumulative_window}",
                min_prix_m2=f"min(price) {cumulative_window}",
            )
        )
        .filter("nb_buyers > 0")
    )
    # Safe to broadcast: at most 25 * 15,202 rows.
    return buyer_criteria.join(broadcast(match_totals), criteria_cols, "left").select(
        "buyer_id", "nb_matching", "min_prix_m2"
    )


def _criteria_vector(rail: str, equipment: str, distance: str) -> str:
    """Build a buyer or city criteria vector. A city matches if its vector is element-wise >= the buyer's."""
    negated_distance = f"-{_finite_or_default(distance, UNLIMITED)}"
    return call(
        "array",
        [
            RAIL.rank(rail, NO_LEVEL),
            EQUIPMENT.rank(equipment, NO_LEVEL),
            negated_distance,
        ],
    )


def _with_search_key(buyers: DataFrame) -> DataFrame:
    """Return each buyer's budget and a `search` struct of the settings that affect scoring and filtering."""
    budget_weight, *other_weights = (
        f"double(greatest(coalesce(weight_{name}, {default}), 0))"
        for name, default in DEFAULT_WEIGHTS._asdict().items()
    )
    target_price = only_if(
        "surface > 0", f"{finite_or_null('budget_total')} / {finite_or_null('surface')}"
    )
    search = struct(
        target_price=f"coalesce({target_price}, 0)",
        # Apply the budget weight to the price if there is a target price, otherwise to the affordability class.
        price_weight=f"nvl2({target_price}, {budget_weight}, 0)",
        weights=call(
            "array", [f"nvl2({target_price}, 0, {budget_weight})", *other_weights]
        ),
        needs=_criteria_vector("desserte_min", "equipement_min", "distance_gare_max"),
    )
    return buyers.select(
        "buyer_id",
        *aliased_columns(budget_total=finite_or_null("budget_total"), search=search),
    )


def _city_features(profiles: DataFrame) -> DataFrame:
    city_vector = _criteria_vector(
        "desserte_class", "niveau_equipement", "distance_gare_km"
    )
    feature_cols = aliased_columns(
        price="prix_m2_median", sub_scores=call("array", SUB_SCORES), offers=city_vector
    )
    return with_sub_scores(profiles).select(
        "code_commune", "code_departement", *feature_cols
    )


def _evaluate_searches(
    buyers: DataFrame,
    city_features: DataFrame,
    reducer: Callable,
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Reduce each distinct search's scores per tile, `combine` the partial results and join them back to buyers."""
    buyer_searches = _with_search_key(buyers).withColumns(
        exprs(search_id="unhex(sha2(to_json(search), 256))")
    )
    distinct_searches = buyer_searches.select("search_id", "search.*").dropDuplicates(
        ["search_id"]
    )
    searches, cities = run_concurrently(
        buyers.sparkSession,
        [partial(materialize, distinct_searches), partial(materialize, city_features)],
    )
    partial_results = reduce_tiles(
        searches, cities, reducer, f"search_id binary, {schema}"
    )
    return salted_join(
        buyer_searches.drop("search"), combine(partial_results), ["search_id"]
    )


def recommendations(
    buyers: DataFrame, profiles: DataFrame, size: int = 12
) -> DataFrame:
    """Return each buyer's top `size` matching cities and the floor area they can afford in each."""

    def select_top_cities(candidates: DataFrame) -> DataFrame:
        return top_per_key(
            candidates,
            ["search_id"],
            ["score DESC", "code_commune"],
            size,
            "match_rank",
        )

    city_features = _city_features(profiles)
    prune_batch = partial(score_matrix.contenders, size=size)
    cities = city_features.hint("rebalance").mapInArrow(
        lambda batches: map(prune_batch, batches), city_features.schema
    )
    reducer = partial(score_matrix.best_cities, size=size)
    matches = _evaluate_searches(
        buyers,
        cities,
        reducer,
        "code_commune string, price double, score bigint",
        select_top_cities,
    )
    return matches.select(
        "buyer_id",
        "match_rank",
        "code_commune",
        *aliased_columns(
            score="int(score)",
            surface_atteignable=round_half_up("budget_total / price"),
        ),
    )


def department_scores(buyers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the mean score over all cities and the number of matching cities, per buyer and department."""

    def compute_mean_scores(totals: DataFrame) -> DataFrame:
        score = f"int({round_half_up('sum(total_score) / sum(nb_cities)')})"
        return totals.groupBy("search_id", "code_departement").agg(
            *aliased_columns(score=score, nb_matching="sum(nb_matching)")
        )

    schema = "code_departement string, nb_cities bigint, total_score bigint, nb_matching bigint"
    city_features = _city_features(profiles.filter("code_departement IS NOT NULL"))
    scores = _evaluate_searches(
        buyers,
        city_features,
        score_matrix.department_totals,
        schema,
        compute_mean_scores,
    )
    return scores.select("buyer_id", "code_departement", "score", "nb_matching")


def affordable_sales(buyers: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate the latest year's sales that meet each buyer's budget and minimum floor area."""
    latest_sales = sales.filter(
        col("year") == sales.agg(F.max("year")).scalar()
    ).select(
        *aliased_columns(
            x="valeur_fonciere",
            y="surface_reelle_bati",
            nb_sales="1",
            nb_houses=f"int({IS_HOUSE})",
        )
    )
    limits = buyers.select(
        "buyer_id",
        *aliased_columns(
            x=_finite_or_default("budget_total", UNLIMITED),
            y=_finite_or_default("surface", -UNLIMITED),
        ),
    )
    totals = dominance_totals(latest_sales, limits, ["nb_sales", "nb_houses"])
    return salted_join(limits, totals, ["x", "y"], "left").select(
        "buyer_id",
        *aliased_columns(
            nb_sales="coalesce(nb_sales, 0)",
            nb_houses="coalesce(nb_houses, 0)",
            max_surface="max_y",
        ),
    )
