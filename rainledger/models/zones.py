"""Cluster sites into zones of similar temperature, humidity and rain."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.functions.statistics import exact_mean
from rainledger.models.saved import SavedModel
from rainledger.operators.readings import HOURS_PER_DAY
from rainledger.schema import SITE_KEY

FEATURES = ("mean_temperature_c", "mean_humidity_pct", "rain_mm_per_day")


def build_climate_features(readings: DataFrame) -> DataFrame:
    """Compute the three climate features per site, dropping sites where any of them is null."""
    means = (
        exact_mean("temperatura_c"),
        exact_mean("umidade_pct"),
        HOURS_PER_DAY * exact_mean("chuva_mm"),
    )
    return (
        readings.groupBy(*SITE_KEY)
        .agg(*(mean.alias(name) for mean, name in zip(means, FEATURES)))
        .dropna()
    )


@dataclass(frozen=True)
class ZoneModel(SavedModel):
    """Feature scaling parameters and the k-means centroids in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, sites_df: DataFrame, num_zones: int = 5, restarts: int = 2
    ) -> "ZoneModel":
        """Run k-means to convergence with several seeds and keep the model with the lowest training cost."""
        stddevs = (
            F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
            for name in FEATURES
        )
        means = (F.zeroifnull(F.avg(name)) for name in FEATURES)
        single_zone_model = cls(
            *sites_df.agg(F.array(*means), F.array(*stddevs)).first(),
            [[0.0] * len(FEATURES)]
        )
        if not any(single_zone_model.deviations):
            return single_zone_model
        features_df = sites_df.select(
            array_to_vector(F.array(*single_zone_model._standardised())).alias(
                "features"
            )
        )
        models = (
            KMeans(k=num_zones, seed=seed, maxIter=200, tol=1e-6).fit(features_df)
            for seed in range(restarts)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return replace(
            single_zone_model,
            centres=sorted(
                centroid.tolist() for centroid in best_model.clusterCenters()
            ),
        )

    def assign(self, sites_df: DataFrame) -> DataFrame:
        """Add the nearest ``zone`` to each site, including unseen ones. Zones are numbered from coolest to warmest."""
        values = self._standardised()
        distances = F.array(
            *(
                geo.length(
                    *(value - coordinate for value, coordinate in zip(values, centroid))
                )
                for centroid in self.centres
            )
        )
        return sites_df.withColumn(
            "zone",
            (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
        )

    def _standardised(self) -> list[Column]:
        return [
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]
