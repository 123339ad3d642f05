"""Small operators: flags, unions, sinks, strict casts, and the fit cross-checked with MLlib."""

import datetime as dt

import numpy as np
import pytest
from table_paths import data_dir
from pyspark.sql import functions as F

from stockweave import schemas
from stockweave.functions.columns import strict_number
from stockweave.operators import evaluation as E
from stockweave.operators import model as MD
from stockweave.operators.bars import union_symbols
from stockweave.operators.walk_forward import refit_models
from stockweave.plans.market import load_features
from stockweave.plans.models import next_day_rows
from stockweave.schemas import MODEL_FEATURES
from stockweave.sinks.tables import append, append_absent, replace_partitions
from stockweave.sources import tables


def test_training_flag(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 30),), (dt.date(2025, 2, 28),), (dt.date(2025, 3, 1),)],
                               "date date")
    assert [r[0] for r in MD.with_training_flag(df).orderBy("date").select("is_training_data").collect()] == [
        True, False, None]


def test_union_symbols_and_concat(spark):
    a = spark.createDataFrame([(dt.date(2025, 1, 2), 1.0)], "date date, close double")
    b = spark.createDataFrame([(dt.date(2025, 1, 2), 2.0, 5)], "date date, close double, volume long")
    u = union_symbols({"A": a, "B": b})
    assert sorted((r["symbol"], r["close"], r["volume"]) for r in u.collect()) == [("A", 1.0, None), ("B", 2.0, 5)]
    m = E.concat_metrics([spark.createDataFrame([("A", 0.5)], "symbol string, accuracy double"),
                          spark.createDataFrame([("B", 0.7)], "symbol string, roc_auc double")])
    assert m.columns == ["symbol", "accuracy", "roc_auc"] and m.count() == 2


def test_plain_append_repeats_and_absent_append_does_not(spark, scratch):
    rows = spark.createDataFrame([("A.US", dt.date(2025, 1, 2), 1, "0.1")], schemas.NEWS_SENTIMENT)
    append(rows, scratch + "/plain")
    append(rows, scratch + "/plain")
    assert spark.read.parquet(scratch + "/plain").count() == 2
    append_absent(rows, scratch + "/keyed", ["ticker", "date"], schemas.NEWS_SENTIMENT, prune_on="date")
    again = append_absent(rows, scratch + "/keyed", ["ticker", "date"], schemas.NEWS_SENTIMENT, prune_on="date")
    assert again.count() == 0 and spark.read.parquet(scratch + "/keyed").count() == 1


def test_strict_number_fails_on_junk(spark):
    ok = spark.createDataFrame([("1.5",)], "t string").select(strict_number("t")).collect()[0][0]
    assert ok == 1.5
    with pytest.raises(Exception):
        spark.createDataFrame([("junk",)], "t string").select(strict_number("t")).collect()


def test_grouped_fit_agrees_with_mllib(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector
    d = data_dir("sf0.01")
    feats = load_features(spark, d)
    train = MD.training_rows(feats)
    inputs = MD.model_inputs(train, MD.standardisation_stats(train), MD.class_weights(train)).persist()
    symbol = inputs.groupBy("symbol").count().orderBy(F.desc("count")).first()["symbol"]
    one = inputs.filter(F.col("symbol") == symbol).select(array_to_vector("x").alias("features"),
                                                          F.col("y").alias("label"), "w")
    lr = LogisticRegression(regParam=MD.L2, elasticNetParam=0.0, standardization=False, weightCol="w",
                            maxIter=500, tol=1e-12)
    m = lr.fit(one)
    ours = MD.fit_logistic_by_symbol(inputs.filter(F.col("symbol") == symbol)).collect()[0]
    assert np.allclose(ours["coefficients"], m.coefficients.toArray(), rtol=1e-3, atol=1e-4)
    assert ours["intercept"] == pytest.approx(m.intercept, rel=1e-3, abs=1e-4)


def test_expand_days_matches_range_condition(spark):
    from stockweave.operators.joins import expand_days
    d = dt.date
    folds = spark.createDataFrame(
        [(1, d(2025, 1, 31), d(2025, 2, 7)), (2, d(2025, 2, 5), d(2025, 2, 6)),   # overlapping folds
         (3, d(2025, 2, 10), d(2025, 2, 10)), (4, d(2025, 2, 12), d(2025, 2, 9)),  # empty and reversed
         (5, None, d(2025, 2, 9)), (6, d(2025, 2, 28), d(2025, 3, 2)),             # NULL start; across a month end
         (6, d(2025, 2, 28), d(2025, 3, 2))],                                      # repeated fold row
        "fold_id int, train_end date, test_end date")
    rows = spark.createDataFrame([(d(2025, 1, 1) + dt.timedelta(days=i), i) for i in range(70)] + [(None, 99)],
                                 "date date, v int")
    by_day = rows.join(expand_days(folds, "train_end", "test_end", "date"), "date").select("fold_id", "v")
    cond = (rows["date"] > folds["train_end"]) & (rows["date"] <= folds["test_end"])
    brute = rows.join(folds, cond).select("fold_id", "v")
    assert sorted(map(tuple, by_day.collect())) == sorted(map(tuple, brute.collect()))
    assert by_day.count() == 7 + 1 + 0 + 0 + 0 + 2 * 2


def test_partition_values_keep_their_text(spark, scratch):
    from stockweave.sinks.tables import read_partitioned, replace_partitions
    rows = [("000001", dt.date(2025, 1, 2), 1.0), ("1E5", dt.date(2025, 1, 2), 2.0),
            ("600519", dt.date(2024, 3, 1), 3.0), ("A.US", dt.date(2024, 3, 1), 4.0)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double").withColumn("year", F.year("date"))
    replace_partitions(df, scratch + "/t", ["symbol", "year"])
    back = read_partitioned(spark, scratch + "/t", {"symbol": "string", "year": "int"})
    assert dict(back.dtypes)["symbol"] == "string" and dict(back.dtypes)["close"] == "double"
    assert sorted((r["symbol"], r["date"], r["close"]) for r in back.collect()) == sorted(rows)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_models_of_all_cutoffs_are_fitted_where_the_features_are(spark):
    features = load_features(spark, data_dir("sf0.01"))
    assert shuffles(refit_models(features, tables.eval_folds(spark, data_dir("sf0.01")))) == shuffles(features) > 0


def test_next_day_models_are_fitted_where_the_features_are(spark):
    rows = next_day_rows(spark, data_dir("sf0.01"), MODEL_FEATURES)
    assert shuffles(MD.train_models(rows, None, label="next_direction")) == shuffles(load_features(spark, data_dir("sf0.01"))) > 0


def test_partitions_are_replaced_from_the_table_itself(spark, scratch):
    spark.range(20).select("id", (F.col("id") % 4).alias("part")).write.partitionBy("part").parquet(scratch + "/table")
    rows = spark.read.parquet(scratch + "/table").where("part < 2").repartition("part")
    replace_partitions(rows.withColumn("id", F.col("id") + 100), scratch + "/table", ["part"], together=True)
    found = {(r.id, r.part) for r in spark.read.parquet(scratch + "/table").collect()}
    assert found == {(k + 100 * (k % 4 < 2), k % 4) for k in range(20)}
