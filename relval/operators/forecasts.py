"""MLlib models that forecast a pair's performance from its historical features."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import materialize, materialize_with_metrics, scratch_table
from relval.functions.dates import in_years, month_start, year_of
from relval.functions.pairs import FLAGS, PAIR
from relval.functions.values import finite_or_null, has_multiple_values
from relval.operators.features import PAIR_MONTH_KEY
from relval.operators.scoring import (
    rank_by_score,
    is_in_top_quantile,
    trailing_months_window,
)

# Number of quantiles per year. Pairs in the best quantile are labelled top pairs.
TOP_PAIR_QUANTILES = 5
# The ridge penalty has the weight of this many samples, so it only matters for small training sets.
PRIOR_CASES = 10
# Coefficients are rounded so that forecasts do not depend on task completion order.
COEFFICIENT_DECIMALS = 8


def _fit_linear_predictor(
    samples: DataFrame, feature_exprs: Sequence[str], label: Column, model: Estimator
) -> Column | None:
    """Fit ``model`` on ``feature_exprs`` and return its linear predictor as a column, or None if the label is constant."""
    feature_columns = [
        F.coalesce(finite_or_null(F.expr(f"double({expr})")), F.lit(0.0))
        for expr in feature_exprs
    ]
    training_data = materialize_with_metrics(
        samples.select(F.array(*feature_columns).alias("inputs"), label.alias("label")),
        usable=has_multiple_values("label"),
    )
    if not training_data.metrics["usable"]:
        return None
    training_vectors = training_data.frame.select(
        array_to_vector("inputs").alias("features"), "label"
    )
    fitted_model = model.setRegParam(PRIOR_CASES / training_data.rows).fit(
        training_vectors
    )
    terms = (
        round(float(weight), COEFFICIENT_DECIMALS) * feature
        for weight, feature in zip(fitted_model.coefficients, feature_columns)
    )
    return sum(terms, F.lit(round(fitted_model.intercept, COEFFICIENT_DECIMALS)))


def forecast_next_month_lsr(
    monthly_features: DataFrame, pairs: DataFrame, year: int
) -> DataFrame:
    """Forecast each monthly LSR in ``year`` from the trailing twelve months, using a model trained on prior years.

    The ``baseline`` is the trailing twelve-month mean. It is mostly noise, so the ridge regression
    learns how much weight to give it, based on the number of observed months and the pair's attributes.
    """
    trailing_window = trailing_months_window(-12, -1)
    # Collect the flags into one row per pair so that the join reuses the window's partitioning.
    pair_flags = pairs.groupBy(*PAIR).agg(
        F.collect_list(F.struct(*pairs.drop(*PAIR).columns)).alias("years")
    )
    samples = scratch_table(
        monthly_features.select(
            *PAIR_MONTH_KEY,
            F.col("lsr").alias("actual_lsr"),
            F.avg("lsr").over(trailing_window).alias("baseline"),
            F.count("lsr").over(trailing_window).alias("months"),
            F.avg(F.sqrt("ed")).over(trailing_window).alias("distance"),
        )
        .filter("actual_lsr IS NOT NULL AND months > 0")
        .join(pair_flags.hint("merge"), list(PAIR))
        .select("*", F.inline("years"))
        .filter(F.col("universeyear") == year_of("startofmonth"))
        .drop("years")
    )
    feature_exprs = [
        "baseline * months / (months + 6)",
        "months / (months + 6)",
        "distance",
        "issamesector",
        "issameindustry",
    ]
    training_data = samples.filter(F.col("startofmonth") < month_start(year))
    forecast = _fit_linear_predictor(
        training_data,
        feature_exprs,
        F.col("actual_lsr"),
        GeneralizedLinearRegression(family="gaussian"),
    )
    forecast = F.col("baseline") if forecast is None else forecast
    return samples.filter(in_years("startofmonth", [year])).select(
        *PAIR_MONTH_KEY, "baseline", forecast.alias("predicted_lsr"), "actual_lsr"
    )


def predict_top_pair_probabilities(
    scores: DataFrame, pairs: DataFrame, year: int
) -> DataFrame:
    """Return the probability that each pair scored in ``year`` is a top pair the next year, with the actual outcome.

    The logistic regression is trained only on prior years, whose outcomes were known at prediction time.
    """
    pair_window = Window.partitionBy(*PAIR).orderBy("year")
    next_top_year = F.lead(
        F.when(is_in_top_quantile(TOP_PAIR_QUANTILES), F.col("year"))
    ).over(pair_window)
    samples = materialize(
        rank_by_score(
            materialize(
                scores.select("year", *PAIR, "lsr_rank", "ed_rank", "combo_score")
            )
        )
        .withColumn("is_top", next_top_year.eqNullSafe(F.col("year") + 1))
        .join(
            pairs.select(F.col("universeyear").alias("year"), *PAIR, *FLAGS),
            ["year", *PAIR],
        )
    )
    # Exclude the delisting flag: the security master is undated, so it could leak future information.
    feature_exprs = [
        "lsr_rank / group_size",
        "ed_rank / group_size",
        "position / group_size",
        "sqrt(position / group_size)",
        "issamesector",
        "issameindustry",
    ]
    training_data = samples.filter(F.col("year") < year)
    model = GeneralizedLinearRegression(family="binomial", tol=1e-4)
    log_odds = _fit_linear_predictor(
        training_data, feature_exprs, F.col("is_top").cast("double"), model
    )
    probability = (
        F.lit(1 / TOP_PAIR_QUANTILES)
        if log_odds is None
        else 1 / (1 + F.exp(-log_odds))
    )
    return samples.filter(F.col("year") == year).select(
        *PAIR, probability.alias("probability"), "is_top"
    )
