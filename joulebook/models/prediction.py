"""Predict schooling from energy data, including for country-years missing from the education feed.

Models use a temporal train/test split to mirror real use: train up to a cutoff year and test on later years.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from joulebook.analytics.figures import (
    COUNTRY_YEAR_KEYS,
    per_person,
    compute_yearly_schooling,
)
from joulebook.functions.expressions import (
    exprs,
    finite_or_null,
    number,
    round_for_comparison,
    sum_or_null,
)
from joulebook.functions.measures import HAS_COUNTRY_YEAR, log_scale
from joulebook.model import FUELS, source_columns
from joulebook.sources.scratch import checkpoint_rows
from joulebook.sources.tables import Dataset

LAST_TRAINING_YEAR = 2005
REGULARIZATION_PARAM = 0.02

_CONSUMPTION_COLUMNS = source_columns("consumption", sources=FUELS)
_AMOUNT_EXPRS = (
    *_CONSUMPTION_COLUMNS,
    "fossil_fuel_consumption",
    sum_or_null(_CONSUMPTION_COLUMNS),
    sum_or_null(source_columns("electricity", sources=FUELS)),
)
# Aggregate expressions evaluated over the feed rows of each country-year.
ENERGY_FEATURES = (
    "double(year)",
    *(log_scale(per_person(amount)) for amount in _AMOUNT_EXPRS),
)
INCOME_FEATURE = log_scale(per_person("gdp", unit=1))


def estimate_missing_schooling(
    energy_feed: DataFrame,
    education_feed: DataFrame,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Return a ridge regression `estimate` of mean schooling for every country-year in the energy feed."""
    features = (*ENERGY_FEATURES, INCOME_FEATURE)
    examples, constant_prediction = _prepare_examples(
        energy_feed, education_feed, features, "schooling", last_training_year
    )
    if constant_prediction is None:
        regression = LinearRegression(
            regParam=REGULARIZATION_PARAM, solver="normal", predictionCol="estimate"
        )
        scored = regression.fit(examples.filter("data_split = 'train'")).transform(
            examples
        )
    else:
        scored = examples.withColumn("estimate", lit(constant_prediction))
    return scored.selectExpr(
        *COUNTRY_YEAR_KEYS,
        "data_split",
        "label AS surveyed",
        "greatest(estimate, 0) AS estimate",
    )


def high_education_classifier(
    energy_feed: DataFrame,
    education_feed: DataFrame,
    high_years: float = 8,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Return the logistic regression `probability` that a country-year has at least `high_years` of mean schooling."""
    label = f"double({round_for_comparison('schooling')} >= {number(high_years)})"
    examples, constant_prediction = _prepare_examples(
        energy_feed, education_feed, ENERGY_FEATURES, label, last_training_year
    )
    if constant_prediction is None:
        model = LogisticRegression(regParam=REGULARIZATION_PARAM, tol=1e-4).fit(
            examples.filter("data_split = 'train'")
        )
        scored = model.transform(examples).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        scored = examples.withColumn("probability", lit(constant_prediction))
    return scored.selectExpr(
        *COUNTRY_YEAR_KEYS, "data_split", "boolean(label) AS is_high", "probability"
    )


def _prepare_examples(
    energy_feed: DataFrame,
    education_feed: DataFrame,
    features: tuple[str, ...],
    label: str,
    last_training_year: int,
) -> tuple[DataFrame, float | None]:
    """Return one example per country-year with `features`, `label` and `data_split`, and a constant prediction.

    The constant is None unless the training set is empty or all its labels are equal. Missing features are
    imputed with their training mean and flagged with a missing-value indicator.
    """
    feature_cols = [f"feature_{index}" for index in range(len(features))]
    split_expr = f"CASE WHEN schooling IS NULL THEN 'unsurveyed' WHEN year <= {last_training_year:d} THEN 'train' ELSE 'test' END"
    features_df = checkpoint_rows(
        energy_feed.filter(HAS_COUNTRY_YEAR)
        .groupBy(*COUNTRY_YEAR_KEYS)
        .agg(
            *exprs(
                *(
                    f"{feature} AS {name}"
                    for feature, name in zip(features, feature_cols)
                )
            )
        )
        .join(compute_yearly_schooling(education_feed), COUNTRY_YEAR_KEYS, "left")
        .selectExpr(
            *COUNTRY_YEAR_KEYS,
            *(f"{finite_or_null(name)} AS {name}" for name in feature_cols),
            f"{label} AS label",
            f"{split_expr} AS data_split",
        )
    )
    min_label, max_label, *means = (
        features_df.filter("data_split = 'train'")
        .selectExpr(
            "min(label)",
            "max(label)",
            *(f"coalesce(avg({name}), 0)" for name in feature_cols),
        )
        .first()
    )
    imputed_exprs = (
        f"coalesce({name}, {number(mean)}), double({name} IS NULL)"
        for name, mean in zip(feature_cols, means)
    )
    examples = features_df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(imputed_exprs)})"))
    )
    return examples, (min_label or 0.0) if min_label == max_label else None


def run_estimate_missing_schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mean schooling from each country's energy use and income."""
    return estimate_missing_schooling(*Dataset(spark, data_dir).feeds())


def run_high_education_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which country-years are highly educated using only energy features."""
    return high_education_classifier(*Dataset(spark, data_dir).feeds())
