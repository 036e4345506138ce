"""Predict electric range and incentive eligibility from make, model, year and drive type.

Each result has a ``split`` column. Labelled groups are ``test`` if their model year is divisible by
four and ``train`` otherwise; unlabelled groups are ``impute``. Models are fitted on ``train`` only.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    sqrt,
    when,
)

from starloom.functions.rows import any_null
from starloom.functions.text import normalize_text
from starloom.registry import ELIGIBLE, NOT_ELIGIBLE, PLAUSIBLE_RANGE, PLAUSIBLE_YEARS
from starloom.sources.scratch import spool

IDENTITY_COLUMNS = ("make", "model", "model_year", "vehicle_type")

_NUM_HASHED_FEATURES = 2**16
_FALLBACK_RANGE = 100.0


def impute_range(extract: DataFrame) -> DataFrame:
    """Predict the electric range for each ``IDENTITY_COLUMNS`` group.

    Returns ``vehicles``, ``rated_vehicles``, their mean ``known_range``, ``split`` and
    ``predicted_range`` per group.

    Fits a ridge regression on log range, with an offset per vehicle model and a shared year slope.
    """
    valid_range = when(
        col("electric_range").between(*PLAUSIBLE_RANGE), col("electric_range")
    )
    groups = _aggregate_by_identity(
        extract,
        count(valid_range).alias("rated_vehicles"),
        avg(valid_range).alias("known_range"),
    )
    features_df = _with_features(groups)
    train_df = features_df.where(col("split") == "train").withColumns(
        {"label": log("known_range"), "weight": sqrt("rated_vehicles")}
    )
    if train_df.isEmpty():
        return groups.withColumn("predicted_range", lit(_FALLBACK_RANGE))
    regression = LinearRegression(
        weightCol="weight",
        regParam=1e-4,
        standardization=False,
        solver="l-bfgs",
        maxIter=40,
    )
    min_range, max_range = map(lit, PLAUSIBLE_RANGE)
    clamped_range = least(greatest(exp("prediction"), min_range), max_range)
    predictions = regression.fit(train_df).transform(features_df)
    return predictions.select(*groups.columns, clamped_range.alias("predicted_range"))


def impute_eligibility(extract: DataFrame) -> DataFrame:
    """Predict incentive eligibility for each ``IDENTITY_COLUMNS`` group.

    Returns ``vehicles``, ``known_eligible`` (the majority label), ``split`` and
    ``eligible_probability`` per group.
    """
    n_pos, n_neg = (
        count_if(col("cafv_eligibility") == code) for code in (ELIGIBLE, NOT_ELIGIBLE)
    )
    groups = _aggregate_by_identity(
        extract, when(n_pos + n_neg > 0, n_pos >= n_neg).alias("known_eligible")
    )
    features_df = _with_features(groups)
    train_df = features_df.where(col("split") == "train").withColumns(
        {"label": col("known_eligible").cast("double"), "weight": sqrt("vehicles")}
    )
    n_train, n_eligible = train_df.agg(count("*"), count_if("known_eligible")).first()
    if n_eligible in (0, n_train):
        return groups.withColumn(
            "eligible_probability", lit((n_eligible + 1) / (n_train + 2))
        )
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=40
    )
    probability = vector_to_array(col("probability"))[1]
    predictions = regression.fit(train_df).transform(features_df)
    return predictions.select(
        *groups.columns, probability.alias("eligible_probability")
    )


def _aggregate_by_identity(extract: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Group by ``IDENTITY_COLUMNS`` and compute ``vehicles``, ``agg_exprs`` and ``split``.

    The last expression in ``agg_exprs`` is the label.
    """
    valid_df = extract.where(~any_null(IDENTITY_COLUMNS))
    groups = valid_df.groupBy(*IDENTITY_COLUMNS).agg(
        count("*").alias("vehicles"), *agg_exprs
    )
    split = (
        when(isnull(groups.columns[-1]), "impute")
        .when(col("model_year") % 4 == 0, "test")
        .otherwise("train")
    )
    return spool(groups.withColumn("split", split))


def _with_features(groups: DataFrame) -> DataFrame:
    """Add a hashed ``features`` vector built from drive type, make, model and year.

    The categorical features overlap, so a typo in the make or model leaves the others usable.
    Feature hashing keeps the model size fixed regardless of cardinality. An implausible year is
    treated as the midpoint of ``PLAUSIBLE_YEARS``.
    """
    make, model, drive = (
        normalize_text(col(name)) for name in ("make", "model", "vehicle_type")
    )
    year = col("model_year")
    features = {
        "_drive": drive,
        "_make": concat_ws("|", drive, make),
        "_model": concat_ws("|", drive, model),
        "_make_and_model": concat_ws("|", drive, make, model),
        "_year": when(year.between(*PLAUSIBLE_YEARS), year - sum(PLAUSIBLE_YEARS) / 2),
    }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(groups.withColumns(features)).drop(*features)
