"""Scoring feature rows with stored per-symbol logistic models.

A model row is ``(symbol, features array<string>, means array<double>,
scales array<double>, coefficients array<double>, intercept double)``. The
logit is z = intercept + sum_i coef_i * (x_i - mean_i) / scale_i, where a NULL
input adds 0. Each model's terms are put in the order of the row's inputs once,
before the join, so a row is scored by one pass over two arrays, models with
different input lists can share it, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockweave.schemas import MODEL_FEATURES

MODEL_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("means", T.ArrayType(T.DoubleType())),
    T.StructField("scales", T.ArrayType(T.DoubleType())),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
])

PROB_ARRAY = T.ArrayType(T.StructType([T.StructField("label", T.LongType()), T.StructField("prob", T.DoubleType())]))


def standin_probability(rsi: Column) -> Column:
    """A fixed probability of a rise that follows from the RSI alone."""
    return 1.0 / (1.0 + F.exp(-(rsi - 50.0) / 10.0))


def standin_scores(features: DataFrame) -> DataFrame:
    """A fixed RSI-based probability, prob_up = 1 / (1 + exp(-(rsi - 50) / 10)), on rows with an RSI.

    It stands in for a fitted model so that the diagnostics can be checked exactly.
    """
    prob = standin_probability(F.col("rsi"))
    return (features.filter(F.col("rsi").isNotNull())
            .select("symbol", "date", F.col("price_direction").alias("actual"), prob.alias("prob_up"))
            .withColumn("predicted", F.when(F.col("prob_up") >= 0.5, F.lit(1)).otherwise(F.lit(-1)).cast("long")))


def fixed_models(symbols: DataFrame, features: list[str], means: list[float], scales: list[float],
                 coefficients: list[float], intercept: float = 0.0) -> DataFrame:
    """The same model for every symbol in ``symbols``."""
    def arr(vals, t):
        return F.array(*[F.lit(v).cast(t) for v in vals])
    return symbols.select("symbol").distinct().select(
        "symbol", arr(features, "string").alias("features"), arr(means, "double").alias("means"),
        arr(scales, "double").alias("scales"), arr(coefficients, "double").alias("coefficients"),
        F.lit(float(intercept)).alias("intercept"))


def model_terms(names: list[str]) -> Column:
    """A model's (coefficient, mean, scale) for each of ``names``, null for inputs that it lacks."""
    def term(name: str) -> Column:
        at = F.array_position("features", name).cast("int") - 1
        return F.struct(*(F.get(values, at).alias(field) for values, field in (
            ("coefficients", "coefficient"), ("means", "mean"), ("scales", "scale"))))

    return F.array(*map(term, names))


def logit(names: list[str]) -> Column:
    """The model logit of a row that has been joined with its model's ``terms`` and ``intercept``."""
    values = F.array(*(F.col(n).cast("double") for n in names))
    added = F.zip_with(values, F.col("terms"), lambda x, t: F.coalesce(t["coefficient"] * (x - t["mean"]) / t["scale"], F.lit(0.0)))
    return F.aggregate(added, F.col("intercept"), lambda total, x: total + x)


def apply_models(rows: DataFrame, models: DataFrame, threshold: float = 0.5, keys=("symbol",),
                 extra=()) -> DataFrame:
    """Add prob_up, predicted_price_direction, predicted_price_direction_probs and predicted_prob.

    Models are one row per model key (the symbol by default); adaptive
    execution broadcasts them when their measured size is small and keeps a
    shuffle join otherwise. Rows without a model are dropped; with several models per key, a
    row is scored by each. Columns ``extra`` of the model are kept, to tell them apart.
    """
    keys = list(keys)
    present = [c for c in MODEL_FEATURES if c in rows.columns]
    joined = rows.join(models.select(*keys, *extra, model_terms(present).alias("terms"), "intercept"), keys, "inner")
    z = logit(present)
    scored = joined.withColumn("prob_up", 1.0 / (1.0 + F.exp(-z)))
    up = F.col("prob_up") >= threshold
    scored = scored.withColumns({
        "predicted_price_direction": F.when(up, F.lit(1)).otherwise(F.lit(-1)).cast("long"),
        "predicted_price_direction_probs": F.array(
            F.struct(F.lit(1).cast("long").alias("label"), F.col("prob_up").alias("prob")),
            F.struct(F.lit(-1).cast("long").alias("label"), (1 - F.col("prob_up")).alias("prob"))),
        "predicted_prob": F.when(up, F.col("prob_up")).otherwise(1 - F.col("prob_up")),
    })
    return scored.drop("terms", "intercept")


def empty_models(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], MODEL_SCHEMA)
