"""Insights comparing each city with national figures, as metrics and as French text.

Tones reflect the buyer's perspective: low and falling prices are positive.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from marketlens.functions.french import (
    format_count,
    choose_text,
    number,
    format_phrase,
    price_per_m2,
)
from marketlens.functions.ladders import AFFORDABILITY, EQUIPMENT, RAIL, OrdinalScale
from marketlens.functions.parsing import blank_to_null
from marketlens.functions.rounding import as_decimal, gap_pct
from marketlens.functions.sql import call, case, exprs, literal, lookup, only_if, struct
from marketlens.operators.joins import join_copartitioned
from marketlens.serving.national import build_national_summary
from marketlens.storage.scratch import materialize

POSITIVE = "positive"
NEUTRAL = "neutral"
WARNING = "warning"
# Thresholds for a notable difference: price gap (%), price trend (%) and years of income.
NOTABLE_GAP_PCT = 5
NOTABLE_TREND_PCT = 3
NOTABLE_YEARS = 0.5
# Population share thresholds (%) for classifying a city as suited to young workers, young or old.
SUITS_YOUNG_WORKERS = "pct_moins25 >= 25 AND pct_25_64 >= 45"
IS_YOUNG = "pct_moins25 >= 30"
IS_OLD = "pct_65plus >= 25"

PRICE_GAP_DIRECTION = choose_text("price_gap_pct > 0", "au-dessus", "en dessous")


def with_national_gaps(profiles: DataFrame) -> DataFrame:
    """Add the national price and affordability figures, and each city's difference from them."""
    cities = materialize(profiles.drop("longitude", "latitude"))
    national_stats = (
        build_national_summary(cities)
        .selectExpr(struct("prix_m2_median", "affordability_years"))
        .scalar()
    )
    return cities.withColumn("country", national_stats).withColumns(
        exprs(
            price_gap_pct=gap_pct("prix_m2_median", "country.prix_m2_median"),
            years_gap=f"double({as_decimal('affordability_years')} - {as_decimal('country.affordability_years')})",
        )
    )


def _tone_of_change(change: str, threshold: int) -> str:
    tones = {
        f"{change} > {threshold}": WARNING,
        f"{change} < -{threshold}": POSITIVE,
        f"{change} IS NOT NULL": NEUTRAL,
    }
    return case({condition: literal(tone) for condition, tone in tones.items()})


def _tone_of_class(label: str, scale: OrdinalScale, *tones: str) -> str:
    return lookup(label, dict(zip(scale.labels, tones, strict=True)))


def _format_list(template: str, *items: str) -> str:
    """Format the non-null items into the template as a comma-separated list. Evaluates to null if all are null."""
    return format_phrase(template, blank_to_null(call("concat_ws", ["', '", *items])))


def _affordability_text() -> list[str]:
    difference = format_count("abs(years_gap)", "an", "ans", 1), choose_text(
        "years_gap > 0", "plus", "moins"
    )
    return [
        format_phrase("Le marché est classé « {} ».", "affordability_class"),
        format_phrase(
            "Un logement type y coûte {} de revenu médian.",
            format_count("affordability_years", "an", "ans", 1),
        ),
        only_if(
            f"abs(years_gap) >= {NOTABLE_YEARS}",
            format_phrase("C'est {} de {} que la moyenne nationale.", *difference),
        ),
    ]


def _market_text() -> list[str]:
    comparison = f"if(price_gap_pct = 0, 'au niveau', {format_phrase('{} % {}', 'abs(price_gap_pct)', PRICE_GAP_DIRECTION)})"
    sales = format_count("nb_transactions", "vente", "ventes")
    return [
        format_phrase(
            "En {}, le prix médian est de {}, sur {}.",
            "year",
            price_per_m2("prix_m2_median"),
            sales,
        ),
        format_phrase(
            "Il se situe {} de la moyenne nationale ({}).",
            comparison,
            price_per_m2("country.prix_m2_median"),
        ),
    ]


def _transport_text() -> list[str]:
    name = f"coalesce({format_phrase(', {},', 'gare_proche_nom')}, '')"
    distance = number("distance_gare_km", 1)
    station_cases = {
        "nb_gares > 0": format_phrase(
            "Elle compte {}.", format_count("nb_gares", "gare", "gares")
        ),
        "distance_gare_km IS NOT NULL": format_phrase(
            "La gare la plus proche{} est à {} km.", name, distance
        ),
    }
    return [
        format_phrase("La commune est classée « {} ».", "desserte_class"),
        case(
            station_cases,
            otherwise=format_phrase("Aucune gare ne se trouve à proximité."),
        ),
    ]


def _amenities_text() -> list[str]:
    total = format_count("nb_total_equipements", "équipement", "équipements")
    return [
        format_phrase(
            "Avec {}, la commune est classée « {} ».", total, "niveau_equipement"
        ),
        _format_list(
            "On y recense {}.",
            format_count("nb_commerces", "commerce", "commerces"),
            format_count("nb_sante", "équipement de santé", "équipements de santé"),
            format_count(
                "nb_enseignement",
                "établissement d'enseignement",
                "établissements d'enseignement",
            ),
        ),
    ]


def _demographics_text() -> list[str]:
    shares = number("pct_moins25", 1), number("pct_25_64", 1)
    age_profile = case(
        {IS_YOUNG: "'jeune'", IS_OLD: "'plutôt âgé'"}, otherwise="'équilibré'"
    )
    return [
        format_phrase(
            "La commune compte {}.", format_count("population", "habitant", "habitants")
        ),
        format_phrase(
            "Les moins de 25 ans y représentent {} % et les 25-64 ans {} %.", *shares
        ),
        format_phrase(
            "Ce profil {} est {} adapté aux jeunes actifs.",
            age_profile,
            choose_text(SUITS_YOUNG_WORKERS, "bien", "peu"),
        ),
    ]


def _trend_text() -> list[str]:
    change_text = format_phrase(
        "a {} de {} %",
        choose_text("change_12_pct > 0", "augmenté", "baissé"),
        "abs(change_12_pct)",
    )
    trend_text = f"if(change_12_pct = 0, 'est resté stable', {change_text})"
    return [
        format_phrase(
            "Sur les {} derniers mois avec des ventes, le prix médian {}.",
            "nb_points",
            trend_text,
        )
    ]


class Topic(NamedTuple):
    """An insight category. It applies only to cities for which its tone is not null."""

    category: str
    title: str
    tone: str
    figure: str
    sentences: list[str]


def _topics() -> list[Topic]:
    affordability = _tone_of_class(
        "affordability_class", AFFORDABILITY, POSITIVE, POSITIVE, WARNING, WARNING
    )
    market = _tone_of_change("price_gap_pct", NOTABLE_GAP_PCT)
    transport = _tone_of_class(
        "desserte_class", RAIL, WARNING, NEUTRAL, POSITIVE, POSITIVE
    )
    amenities = _tone_of_class(
        "niveau_equipement", EQUIPMENT, WARNING, NEUTRAL, POSITIVE, POSITIVE
    )
    demographics = only_if(
        "pct_moins25 IS NOT NULL", choose_text(SUITS_YOUNG_WORKERS, POSITIVE, NEUTRAL)
    )
    trend = _tone_of_change("change_12_pct", NOTABLE_TREND_PCT)
    return [
        Topic(
            "affordability",
            "Abordabilité",
            affordability,
            "years_gap",
            _affordability_text(),
        ),
        Topic("market", "Marché & prix", market, "price_gap_pct", _market_text()),
        Topic(
            "transport", "Transport", transport, "distance_gare_km", _transport_text()
        ),
        Topic(
            "amenities",
            "Équipements",
            amenities,
            "nb_total_equipements",
            _amenities_text(),
        ),
        Topic(
            "demographics",
            "Démographie",
            demographics,
            "pct_moins25",
            _demographics_text(),
        ),
        Topic("trend", "Tendance", trend, "change_12_pct", _trend_text()),
    ]


def _explode_topics(
    profiles: DataFrame,
    momentum: DataFrame,
    build_fields: Callable[[Topic], dict[str, str]],
) -> DataFrame:
    changes = momentum.select("code_commune", "change_12_pct", "nb_points")
    cities = with_national_gaps(join_copartitioned(profiles, changes, ["code_commune"]))
    topic_structs = {
        topic.category: struct(category=literal(topic.category), **build_fields(topic))
        for topic in _topics()
    }
    exploded = cities.withColumns(exprs(**topic_structs)).selectExpr(
        "code_commune", f"inline({call('array', topic_structs)})"
    )
    return exploded.filter("tone IS NOT NULL")


def build_insights(profiles: DataFrame, momentum: DataFrame) -> DataFrame:
    """Return up to six insights per city, each with a tone and a key metric."""
    return _explode_topics(
        profiles,
        momentum,
        lambda topic: {"tone": topic.tone, "figure": f"double({topic.figure})"},
    )


def build_paragraphs(profiles: DataFrame, momentum: DataFrame) -> DataFrame:
    """Render each city's insights as titled paragraphs, omitting sentences whose metric is null."""

    def build_fields(topic: Topic) -> dict[str, str]:
        return {
            "title": literal(topic.title),
            "tone": topic.tone,
            "body": call("concat_ws", ["' '", *topic.sentences]),
        }

    return _explode_topics(profiles, momentum, build_fields)


def build_summaries(profiles: DataFrame) -> DataFrame:
    """Summarize each city's affordability, price relative to the national level and living conditions."""
    gap = "abs(price_gap_pct)"
    price = price_per_m2("prix_m2_median")
    # This wording matches the published summary.
    openings = format_phrase(
        "présente un marché {}", "lower(affordability_class)"
    ), format_phrase("en un coup d'œil")
    comparison = format_phrase(
        "avec un prix médian {} % {} de la moyenne nationale ({})",
        gap,
        PRICE_GAP_DIRECTION,
        price,
    )
    price_text = case(
        {f"{gap} >= {NOTABLE_GAP_PCT}": comparison},
        otherwise=format_phrase("à {}", price),
    )
    living_conditions = _format_list(
        " Côté cadre de vie : {}.",
        format_phrase("desserte « {} »", "lower(desserte_class)"),
        format_phrase("zone « {} »", "lower(niveau_equipement)"),
        only_if(
            SUITS_YOUNG_WORKERS,
            format_phrase("profil démographique adapté aux jeunes actifs"),
        ),
    )
    summary = format_phrase(
        "{} {}, {}.{}",
        "nom_commune",
        call("coalesce", openings),
        price_text,
        f"coalesce({living_conditions}, '')",
    )
    return with_national_gaps(profiles).selectExpr(
        "code_commune", f"{summary} AS summary"
    )
