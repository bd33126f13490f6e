"""Linear and logistic regression models, trained with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.models.saved import SavedModel


@dataclass(frozen=True)
class LinearModel(SavedModel):
    """A linear model with weights keyed by feature name. An untrained model predicts 0, or 0.5 if ``logistic``."""

    logistic: bool
    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0
    training_examples: int = 0
    training_mean: float | None = None

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        features: Sequence[str],
        target: Column,
        logistic: bool,
    ) -> "LinearModel":
        """Fit on the cluster, with L2 regularisation inversely proportional to the number of examples."""
        feature_vector = array_to_vector(
            F.array(*(F.col(name).cast("double") for name in features))
        )
        train_df = examples_df.select(
            feature_vector.alias("features"), target.cast("double").alias("label")
        )
        count, mean, has_variance = train_df.agg(
            F.count("*"), F.avg("label"), F.min("label") < F.max("label")
        ).first()
        if count == 0:
            return cls(logistic)
        if not has_variance:
            # Laplace (add-one) smoothing keeps the log-odds finite.
            intercept = (
                math.log((mean * count + 1) / ((1 - mean) * count + 1))
                if logistic
                else mean
            )
            return cls(logistic, {}, intercept, count, mean)
        estimator = (
            LogisticRegression(tol=1e-5)
            if logistic
            else LinearRegression(solver="normal")
        )
        model = estimator.setRegParam(1 / count).fit(train_df)
        return cls(
            logistic,
            dict(zip(features, model.coefficients.toArray().tolist())),
            model.intercept,
            count,
            mean,
        )

    def predict(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        score = sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-score)) if self.logistic else score
