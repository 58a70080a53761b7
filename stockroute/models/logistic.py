"""Logistic regression on numeric features and target-encoded entity ids, such as agents and products."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    get,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
)

from stockroute.functions.amounts import coalesce_zero
from stockroute.models.store import Model
from stockroute.operators.groups import join_aggregates
from stockroute.operators.sequences import Sequences
from stockroute.storage import materialize

NUM_FOLDS = 5
NO_FOLD = -1

# Prior weight, in examples, for smoothing target encodings toward the base rate, so that rare ids have little effect.
PRIOR_EXAMPLES = 20


@dataclass(frozen=True)
class RiskLearner:
    """Estimates the probability that the boolean ``outcome`` column is true.

    ``numbers`` are numeric features, with nulls imputed as 0. ``entities`` are id columns, each target-encoded as the
    log-odds of the outcome for that id. Examples with the same ``fold_by`` value are assigned to the same fold.
    """

    outcome: str
    numbers: tuple[str, ...]
    entities: tuple[str, ...]
    fold_by: str

    def fit(self, examples: DataFrame) -> Model:
        """Fit on out-of-fold target encodings, since target leakage would otherwise inflate their weights."""
        fold = pmod(xxhash64(self.fold_by), lit(NUM_FOLDS)).cast("int")
        examples = materialize(
            examples.select(
                self.outcome, *self.numbers, *self.entities, fold.alias("fold")
            )
        )
        count, positives = examples.agg(F.count("*"), count_if(self.outcome)).first()
        base_rate = (positives + 1) / (count + 2)
        target_stats = materialize(self._track_records(examples))

        weights, intercept = [0.0] * (len(self.numbers) + len(self.entities)), math.log(
            base_rate / (1 - base_rate)
        )
        if 0 < positives < count:
            encoded_df, features = self._features(
                examples, target_stats, base_rate, left_out=col("fold")
            )
            train_df = encoded_df.select(
                col(self.outcome).cast("double").alias("label"),
                array_to_vector(array(*features)).alias("features"),
            )
            lr_model = LogisticRegression(regParam=1e-3, maxIter=50).fit(
                materialize(train_df)
            )
            weights, intercept = (
                lr_model.coefficients.toArray().tolist(),
                lr_model.intercept,
            )

        weights_by_name = {
            name: round(weight, 6)
            for name, weight in zip((*self.numbers, *self.entities), weights)
        }
        parameters = {
            "base_rate": base_rate,
            "intercept": round(intercept, 6),
            "weights": weights_by_name,
        }
        return Model(parameters, {"track_records": target_stats})

    def score(self, model: Model, examples: DataFrame) -> DataFrame:
        """Add the predicted probability as ``risk``. Unseen ids fall back to the base rate."""
        target_stats = model.tables["track_records"]
        base_rate = model.parameters["base_rate"]
        encoded_df, features = self._features(
            examples, target_stats, base_rate, left_out=lit(NO_FOLD)
        )
        weights = [
            model.parameters["weights"][name]
            for name in (*self.numbers, *self.entities)
        ]
        log_odds = sum(
            (feature * weight for feature, weight in zip(features, weights)),
            model.parameters["intercept"],
        )
        return encoded_df.select(
            *examples.columns, (1 / (1 + exp(-log_odds))).alias("risk")
        )

    def _track_records(self, examples: DataFrame) -> DataFrame:
        """Count the examples (``seen``) and positive outcomes (``came``) in each fold, per entity and id."""
        fold_filters = [col("fold") == fold for fold in range(NUM_FOLDS)]
        return (
            examples.unpivot(
                ["fold", self.outcome], list(self.entities), "entity", "id"
            )
            .groupBy("entity", "id")
            .agg(
                array(*map(count_if, fold_filters)).alias("seen"),
                array(
                    *[count_if(in_fold & col(self.outcome)) for in_fold in fold_filters]
                ).alias("came"),
            )
        )

    def _features(
        self,
        examples: DataFrame,
        target_stats: DataFrame,
        base_rate: float,
        left_out: Column,
    ) -> tuple[DataFrame, list[Column]]:
        def sum_out_of_fold(counts: str) -> Column:
            return coalesce_zero(
                sum(get(counts, fold) for fold in range(NUM_FOLDS))
            ) - coalesce_zero(get(counts, left_out))

        positives = sum_out_of_fold("came") + PRIOR_EXAMPLES * base_rate
        total = sum_out_of_fold("seen") + PRIOR_EXAMPLES
        for entity in self.entities:
            entity_stats = target_stats.where(col("entity") == entity).select(
                col("id").alias(entity), "seen", "came"
            )
            joined = join_aggregates(examples, entity_stats, [entity], "left")
            examples = joined.select(
                *examples.columns,
                log(positives / (total - positives)).alias(f"{entity}_log_odds"),
            )
        feature_names = [
            *self.numbers,
            *[f"{entity}_log_odds" for entity in self.entities],
        ]
        return examples, [
            coalesce_zero(col(name).cast("double")) for name in feature_names
        ]

    def quality(self, scores: DataFrame) -> dict:
        """Return the row count and exact ROC AUC, counting ties as half. The AUC is None unless both classes occur."""
        outcome = col(self.outcome)
        positives = col("positives")
        negatives = col("negatives")
        by_risk = scores.groupBy("risk").agg(
            count_if(outcome).alias("positives"), count_if(~outcome).alias("negatives")
        )
        ranked = (
            Sequences.of(by_risk, [], ["risk"])
            .running_sums(negatives_so_far=negatives)
            .rows
        )
        u_statistic = F.sum(positives * (col("negatives_so_far") - negatives / 2))
        metrics = ranked.agg(
            coalesce_zero(F.sum(positives + negatives)).alias("rows"),
            try_divide(
                try_divide(u_statistic, F.sum(positives)), F.sum(negatives)
            ).alias("area_under_roc"),
        )
        return metrics.first().asDict()
