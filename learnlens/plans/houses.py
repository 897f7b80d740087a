"""House sales: column profiles, correlations and a tuned price model.

Profiles and correlation tables are single aggregates over all sales. The
price model splits sales 80/20 by a hash of (id, date), fits its category
indexes on training rows only (unseen hold-out values become one extra
category), tunes an elastic-net grid on a hashed validation split and
reports R² and RMSE on training and hold-out rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.numbers import ratio
from learnlens.ml.evaluation import regression_metrics
from learnlens.ml.features import (CategoryVectors, feature_names, label_parts,
                                   split_dataset)
from learnlens.ml.tuning import grid, in_parallel, tune_grid
from learnlens.operators.aggregates import (correlation_matrix, describe_columns,
                                            target_correlations)
from learnlens.sources.tables import load_table

SUMMARY_COLUMNS = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
                   "waterfront", "view", "condition", "grade", "sqft_above", "sqft_basement",
                   "yr_built", "yr_renovated", "zipcode", "lat", "long", "sqft_living15",
                   "sqft_lot15"]
TARGET_COLUMNS = ["price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
                  "sqft_above", "sqft_basement", "yr_built", "sqft_living15", "sqft_lot15"]
MATRIX_COLUMNS = ["price", "bedrooms", "bathrooms", "sqft_living", "floors", "sqft_above",
                  "sqft_basement"]
CATEGORICAL = ["condition", "grade", "zipcode"]
BEFORE = ["bedrooms", "bathrooms", "sqft_living", "sqft_above_percentage", "floors"]
AFTER = ["waterfront"]
KEY = ["id", "date"]
HOLDOUT = 0.2
TRAIN_RATIO = 0.8
SEED = 42
FOLDS = 5
PRICE_GRID = grid(regParam=[0.01, 0.1, 0.5], elasticNetParam=[0.0, 0.5, 1.0])


def model_frame(sales: DataFrame) -> DataFrame:
    """Label (price), above-ground share of living area and the chosen predictors."""
    return sales.select(
        "id", "date", F.col("price").cast("double").alias("label"), "bedrooms", "bathrooms",
        "sqft_living", ratio("sqft_above", "sqft_living").alias("sqft_above_percentage"),
        "floors", "condition", "grade", "zipcode", "waterfront")


def price_features():
    return CategoryVectors(CATEGORICAL, BEFORE, AFTER, handle_invalid="keep")


def _r2(scored: DataFrame) -> float:
    return regression_metrics(scored).first()["r2"]


def _estimator(max_iter: int = 100):
    def make(params):
        return LinearRegression(regParam=params["regParam"],
                                elasticNetParam=params["elasticNetParam"], maxIter=max_iter)
    return make


def price_model(sales: DataFrame, seed: int = SEED):
    """Fit the tuned price model; returns (tuning result, features, training, hold-out)."""
    frame = model_frame(sales).where(F.col("sqft_above_percentage").isNotNull())
    train, test = split_dataset(frame, HOLDOUT, seed, KEY)
    features = price_features().fit(train)
    train_v = features.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    result = tune_grid(train_v, _estimator(), PRICE_GRID, _r2, TRAIN_RATIO, seed, KEY)
    return result, features, train_v, test


def price_model_report(sales: DataFrame, seed: int = SEED) -> DataFrame:
    result, features, train_v, test = price_model(sales, seed)
    spark = sales.sparkSession
    rows = []
    for name, part in (("training", train_v), ("holdout", features.transform(test))):
        m = regression_metrics(result.model.transform(part)).first()
        rows.append((name, m["r2"], m["rmse"], float(result.params["regParam"]),
                     float(result.params["elasticNetParam"])))
    train_v.unpersist()
    return spark.createDataFrame(
        rows, "dataset string, r2 double, rmse double, reg_param double, elastic_net_param double")


def price_grid_scores(sales: DataFrame, seed: int = SEED) -> DataFrame:
    result, _, train_v, _ = price_model(sales, seed)
    train_v.unpersist()
    chosen = result.params
    rows = [(float(p["regParam"]), float(p["elasticNetParam"]), float(s), p == chosen)
            for p, s in result.scores]
    return sales.sparkSession.createDataFrame(
        rows, "reg_param double, elastic_net_param double, validation_r2 double, chosen boolean")


def price_coefficients(sales: DataFrame, seed: int = SEED) -> DataFrame:
    """Intercept and coefficients of the chosen price model, by feature slot."""
    result, _, train_v, _ = price_model(sales, seed)
    names = feature_names(train_v)
    train_v.unpersist()
    model = result.model
    terms = [("intercept", float(model.intercept))] + [
        (names[i] if i < len(names) else f"feature_{i}", float(v))
        for i, v in enumerate(model.coefficients.toArray())]
    return sales.sparkSession.createDataFrame(terms, "term string, value double")


def elastic_net_fit(sales: DataFrame, reg: float = 0.3, l1_ratio: float = 0.8, max_iter: int = 10,
                    seed: int = SEED) -> DataFrame:
    """One elastic-net fit on the training split; R² and RMSE per dataset."""
    frame = model_frame(sales).where(F.col("sqft_above_percentage").isNotNull())
    train, test = split_dataset(frame, HOLDOUT, seed, KEY)
    features = price_features().fit(train)
    model = LinearRegression(regParam=reg, elasticNetParam=l1_ratio, maxIter=max_iter).fit(
        features.transform(train))
    rows = []
    for name, part in (("training", train), ("holdout", test)):
        m = regression_metrics(model.transform(features.transform(part))).first()
        rows.append((name, m["rows"], m["r2"], m["rmse"], float(model.intercept), float(reg),
                     float(l1_ratio), int(max_iter)))
    return sales.sparkSession.createDataFrame(
        rows, "dataset string, rows bigint, r2 double, rmse double, intercept double, "
              "reg_param double, elastic_net_param double, max_iter int")


def price_estimates(sales: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Every sale with an ``estimate`` of its price by a model that never saw its house.

    Houses are dealt into folds by a hash of their id, and each fold is priced by a model of
    the others. A missing share above ground counts as 1, a category that a model did not
    meet as one more category. The estimate is null only where there is no other house.
    """
    frame = model_frame(sales).fillna(1.0, ["sqft_above_percentage"])
    if not frame.select("id").distinct().limit(2).count() > 1:
        return sales.select("id", "date", "price", F.lit(None).cast("double").alias("estimate"))
    # Few houses may all fall into one fold; another seed parts them.
    for seed in count(SEED):
        dealt = frame.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), "id"), folds))
        present = sorted(r["fold"] for r in dealt.select("fold").distinct().collect())
        if len(present) > 1:
            break
    dealt = dealt.persist(StorageLevel.MEMORY_AND_DISK)

    def fit(fold):
        others = dealt.where(F.col("fold") != fold)
        features = price_features().fit(others)
        return features, LinearRegression(regParam=0.1).fit(features.transform(others))

    try:
        models = in_parallel(fit, present, len(present))
    finally:
        dealt.unpersist()
    priced = [model.transform(features.transform(dealt.where(F.col("fold") == fold)))
              .select("id", "date", F.col("label").alias("price"), F.col("prediction").alias("estimate"))
              for fold, (features, model) in zip(present, models)]
    return reduce(DataFrame.unionByName, priced)


# Bound queries ---------------------------------------------------------------

def _sales(spark, tables_dir):
    return load_table(spark, tables_dir, "house_sales")


def house_field_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_columns(_sales(spark, tables_dir), SUMMARY_COLUMNS)


def house_target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_correlations(_sales(spark, tables_dir), "price", TARGET_COLUMNS)


def house_field_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_matrix(_sales(spark, tables_dir), MATRIX_COLUMNS)


def house_model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_frame(_sales(spark, tables_dir))


def house_train_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_parts(_sales(spark, tables_dir).select(*KEY), HOLDOUT, SEED, KEY)


def house_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_model_report(_sales(spark, tables_dir))


def house_price_grid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_grid_scores(_sales(spark, tables_dir))


def house_price_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_coefficients(_sales(spark, tables_dir))


def house_price_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_estimates(_sales(spark, tables_dir))


def house_price_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    return elastic_net_fit(_sales(spark, tables_dir))


# The same results in SQL over tables registered under their names.

FIELD_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, "
    f"avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM house_sales"
    for c in SUMMARY_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    if a == b:
        return (f"CASE WHEN stddev_samp(CAST({a} AS DOUBLE)) > 0 THEN 1.0 "
                f"ELSE CAST(NULL AS DOUBLE) END")
    return (f"CASE WHEN stddev_samp(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) > 0 "
            f"AND stddev_samp(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL) > 0 "
            f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END")


TARGET_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_corr_sql('price', c)} AS correlation FROM house_sales"
    for c in TARGET_COLUMNS)

FIELD_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS correlation FROM house_sales"
    for a in MATRIX_COLUMNS for b in MATRIX_COLUMNS)

MODEL_FRAME_SQL = """
SELECT id, date, CAST(price AS DOUBLE) AS label, bedrooms, bathrooms, sqft_living,
       CASE WHEN sqft_living = 0 THEN NULL
            ELSE CAST(sqft_above AS DOUBLE) / CAST(sqft_living AS DOUBLE) END
         AS sqft_above_percentage,
       floors, condition, grade, zipcode, waterfront
FROM house_sales
"""
