"""Predict whether a funding round is followed by another within two years."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    when,
)

from marketmill.runtime import materialize
from marketmill.sources.output import OutputFolder

FEATURES = ["log_millions", "n_earlier_rounds"]


def label_rounds(rounds: DataFrame) -> DataFrame:
    """Compute features and the ``followed`` label for rounds with a year and a positive amount."""
    year_window = Window.partitionBy("json_url").orderBy("funded_year")
    n_earlier_rounds = count("*").over(
        year_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    n_follow_on_rounds = count("*").over(year_window.rangeBetween(1, 2))
    return (
        rounds.filter(isnotnull("funded_year"))
        .select(
            "json_url",
            "round_no",
            "funded_year",
            log(col("amount").cast("double") / 1e6).alias("log_millions"),
            n_earlier_rounds.alias("n_earlier_rounds"),
            (n_follow_on_rounds > 0).alias("followed"),
        )
        .filter(isnotnull("log_millions"))
    )


def score_follow_on(
    rounds: DataFrame,
    last_training_year: int,
    output: OutputFolder,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression on rounds through ``last_training_year`` and score every round.

    Training minimises the mean log loss plus ``l2_penalty`` times the squared weights. The model is
    saved as ``follow_on_model``, and its metrics on the first holdout year as ``follow_on_quality``.
    Unless the training set contains both classes, no model is fitted and probabilities are null.
    """
    labelled = materialize(label_rounds(rounds))
    labelled = labelled.withColumn(
        "is_training", col("funded_year") <= last_training_year
    )
    probability = _fit_and_save_model(
        labelled.filter("is_training"), l2_penalty, output
    )
    scored = labelled.withColumn("probability", probability)
    holdout = scored.filter(col("funded_year") == last_training_year + 1)
    output.replace_table("follow_on_quality", quality(holdout))
    return scored.select(
        "json_url", "round_no", "is_training", "followed", "probability"
    )


def _fit_and_save_model(
    training: DataFrame, l2_penalty: float, output: OutputFolder
) -> Column:
    """Fit and save the model, and return its predicted probability as a column expression."""
    if not training.select(bool_or("followed") & ~bool_and("followed")).first()[0]:
        return lit(None).cast("double")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        training
    )
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-12
    )
    model = estimator.fit(assembled.withColumn("label", col("followed").cast("double")))
    model.write().overwrite().save(output.path_of("follow_on_model"))
    terms = (
        float(weight) * col(name) for name, weight in zip(FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def quality(scored: DataFrame) -> DataFrame:
    """Compute log loss, Brier score, accuracy and the share of rounds with a follow-on."""
    label = col("followed").cast("double")
    probability = col("probability")
    likelihood = when(col("followed"), probability).otherwise(1 - probability)
    return scored.agg(
        count("*").alias("n_rounds"),
        avg(label).alias("followed_share"),
        avg(-log(likelihood)).alias("log_loss"),
        avg((probability - label) ** 2).alias("brier_score"),
        avg(((probability >= 0.5) == col("followed")).cast("double")).alias("accuracy"),
    )
