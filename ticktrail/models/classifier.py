"""Training, scoring and evaluation for binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HASHED_FEATURES = 1 << 12

# L2 penalty, divided by the number of examples so that regularisation weakens as the data grows.
_PRIOR_STRENGTH = 5.0

# Round probabilities to remove floating-point noise caused by task completion order.
_STABLE_DIGITS = 6


def _assemble_features(
    df: DataFrame, numeric_columns: Sequence[str], categorical_columns: Sequence[str]
) -> DataFrame:
    input_columns = list(numeric_columns)
    if categorical_columns:
        hasher = FeatureHasher(
            numFeatures=_HASHED_FEATURES,
            inputCols=list(categorical_columns),
            categoricalCols=list(categorical_columns),
            outputCol="hashed",
        )
        df = hasher.transform(df)
        input_columns.append("hashed")
    return VectorAssembler(inputCols=input_columns, outputCol="features").transform(df)


def fit_and_score(
    training_df: DataFrame,
    scoring_df: DataFrame,
    label_column: str,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
) -> DataFrame:
    """Fit a logistic regression and add the positive-class probability ``score`` to ``scoring_df``.

    Categorical features are hashed, so there is no vocabulary to collect and unseen values are
    safe. If the training data lacks either class, every row gets the smoothed base rate.
    """
    num_examples, num_positives = training_df.agg(
        F.count("*"), F.count_if(label_column)
    ).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            "score", F.lit((num_positives + 1) / (num_examples + 2))
        )
    estimator = LogisticRegression(
        regParam=_PRIOR_STRENGTH / num_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    labelled = training_df.withColumn("label", F.col(label_column).cast("double"))
    model = estimator.fit(
        _assemble_features(labelled, numeric_columns, categorical_columns).select(
            "features", "label"
        )
    )
    score = F.round(vector_to_array(F.col("probability"))[1], _STABLE_DIGITS).alias(
        "score"
    )
    predictions = model.transform(
        _assemble_features(scoring_df, numeric_columns, categorical_columns)
    )
    return predictions.select(*scoring_df.columns, score)


def evaluate(
    predictions: DataFrame, label_column: str, probability_column: str
) -> DataFrame:
    """Return one row of metrics: ``examples``, ``base_rate``, ``auc`` and ``brier_score``.

    ROC AUC is computed on probabilities rounded to three decimals, which limits the global window
    to 1,001 rows. It is null unless both classes are present.
    """
    error = F.col(probability_column) - F.col(label_column).cast("double")
    bins = predictions.groupBy(F.round(probability_column, 3).alias("bin")).agg(
        F.count_if(label_column).alias("yes"),
        F.count_if(~F.col(label_column)).alias("no"),
        F.sum(error * error).alias("squared_error"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("bin")) - F.col("no") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(yes + no), 0) AS examples",
        "sum(yes) / sum(yes + no) AS base_rate",
        "try_divide(sum(yes * outranked), double(sum(yes)) * sum(no)) AS auc",
        "sum(squared_error) / sum(yes + no) AS brier_score",
    )
