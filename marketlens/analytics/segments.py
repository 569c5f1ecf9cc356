"""Cluster cities into market segments by price, income, age structure and population."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from marketlens.functions.sql import call, exprs, literal
from marketlens.storage import files
from marketlens.storage.scratch import materialize

FEATURES = ("log_price", "revenu_median", "pct_moins25", "pct_65plus", "log_population")
# A poor initialisation can leave a cluster empty, in which case the fit is retried with a new seed.
MAX_STARTS = 10
# Convergence threshold on centre movement, in standard deviations. K-means always converges, so iterations are uncapped.
TOLERANCE = 0.01
UNLIMITED_ITERATIONS = 2**31 - 1


def city_features(profiles: DataFrame) -> DataFrame:
    """Build the clustering features, dropping uninhabited cities and those with missing values."""
    log_features = exprs(
        log_price="ln(prix_m2_median)", log_population="ln(population)"
    )
    return (
        profiles.filter("population > 0")
        .withColumns(log_features)
        .select("code_commune", *FEATURES)
        .dropna()
    )


def _standardise(
    features: DataFrame, means: list[float], stddevs: list[float]
) -> DataFrame:
    scaled = {
        name: f"({name} - {literal(mean)}) / {literal(stddev)}" if stddev else "0D"
        for name, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
    }
    return features.withColumns(exprs(**scaled))


def _squared_distance(centre: list[float]) -> str:
    return " + ".join(
        f"pow({name} - {literal(x)}, 2)"
        for name, x in zip(FEATURES, centre, strict=True)
    )


@dataclass(frozen=True)
class SegmentModel:
    """A fitted k-means model: feature scaling parameters and cluster centres in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, features: DataFrame, nb_segments: int = 6, seed: int = 1) -> Self:
        """Fit the segments with k-means. `features` is read several times and should be checkpointed."""
        nb_cities, means, stddevs = features.selectExpr(
            "count(*)",
            call("array", (f"avg({name})" for name in FEATURES)),
            call(
                "array",
                (
                    f"if(max({name}) > min({name}), stddev_pop({name}), 0)"
                    for name in FEATURES
                ),
            ),
        ).first()
        if nb_cities == 0:
            zeros = [0.0] * len(FEATURES)
            return cls(zeros, zeros, [zeros])
        points = _standardise(features, means, stddevs).withColumn(
            "features", array_to_vector(array(*FEATURES))
        )
        nb_expected_clusters = min(
            nb_segments, features.select(*FEATURES).distinct().count()
        )
        for attempt in range(MAX_STARTS):
            model = KMeans(
                k=nb_segments,
                seed=seed + attempt,
                maxIter=UNLIMITED_ITERATIONS,
                tol=TOLERANCE,
            ).fit(points)
            if (
                sum(size > 0 for size in model.summary.clusterSizes)
                >= nb_expected_clusters
            ):
                # Sort centres by ascending price so that labels stay comparable between fits.
                return cls(
                    means,
                    stddevs,
                    sorted(centre.tolist() for centre in model.clusterCenters()),
                )
        raise RuntimeError(
            f"each of {MAX_STARTS} starts left one of {nb_expected_clusters} segments empty; try another seed"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, f"{folder}/segments.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**files.read_json(spark, f"{folder}/segments.json"))

    def assign(self, features: DataFrame) -> DataFrame:
        """Assign each city to the segment with the nearest centre."""
        return (
            _standardise(features, self.means, self.deviations)
            .withColumns(
                exprs(distances=call("array", map(_squared_distance, self.centres)))
            )
            .selectExpr(
                "code_commune",
                "int(array_position(distances, array_min(distances)) - 1) AS segment",
            )
        )


def segment_cities(profiles: DataFrame, folder: str) -> DataFrame:
    """Fit the model, save it to a new folder for reuse on other cities, and assign each city a segment."""
    spark = profiles.sparkSession
    features = materialize(city_features(profiles))
    SegmentModel.fit(features).save(spark, folder)
    return SegmentModel.load(spark, folder).assign(features)
