"""Subscriber months: next-month view forecasts and an inactivity classifier.

Only active (not cancelled) months are modelled. Missing counts become 0;
the label is next month's views, and a month is inactive when there are
none (null counts as none). Payment method, country and rebill period are
one-hot encoded with indexes fitted on training rows. Both models tune an
elastic-net grid on a hashed validation split of training rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlens.functions.rules import binary_label
from learnlens.ml.evaluation import accuracy, classification_metrics, regression_metrics
from learnlens.ml.features import CategoryVectors, as_array, frequency_index, split_dataset
from learnlens.ml.tuning import grid, tune_grid
from learnlens.sources.tables import load_table

FILLED = ["first_sub", "all_time_views", "last_month_views"]
CATEGORICAL = ["payment_method_type", "country", "rebill_period_in_months"]
NUMERIC = ["first_sub", "age", "all_time_views", "last_month_views"]
FRAME_COLUMNS = ["customer_id", "payment_method_type", "country", "rebill_period_in_months",
                 "first_sub", "age", "all_time_views", "last_month_views", "label", "inactive"]
HOLDOUT = 0.1
TRAIN_RATIO = 0.9
SEED = 42
SUBSCRIBER_GRID = grid(regParam=[0.01, 0.1, 0.3, 0.5, 0.7, 1.0],
                       elasticNetParam=[0.0, 0.5, 1.0])


def model_frame(months: DataFrame) -> DataFrame:
    """Active months, counts zero-filled, with the view label and the inactivity flag."""
    nxt = F.col("next_month_views")
    return (months.where(F.col("is_cancelled") == F.lit(False))
            .select("customer_id", "payment_method_type", "country", "rebill_period_in_months",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) if c in FILLED
                      else F.col(c) for c in ["first_sub", "age", "all_time_views",
                                              "last_month_views"]],
                    F.coalesce(nxt, F.lit(0)).cast("int").alias("label"),
                    binary_label(nxt.isNull() | (nxt == 0)).alias("inactive")))


def modelled_rows(months: DataFrame) -> DataFrame:
    """Frame rows whose payment method and country are known."""
    return model_frame(months).where(F.col("payment_method_type").isNotNull()
                                     & F.col("country").isNotNull())


def features(handle_invalid: str = "error"):
    return CategoryVectors(CATEGORICAL, NUMERIC, [], handle_invalid=handle_invalid)


def _split(rows: DataFrame, seed: int):
    """Hold-out by a hash of the whole frame row, the same for every model."""
    return split_dataset(rows, HOLDOUT, seed, FRAME_COLUMNS)


def _tuned(months: DataFrame, make, score, label: str, seed: int, larger_is_better=True):
    """Tune on every active month; an unknown payment method or country is a category too."""
    rows = model_frame(months).withColumn("target", F.col(label).cast("double"))
    train, test = _split(rows, seed)
    stages = features("keep").fit(train)
    train_v = stages.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    result = tune_grid(train_v, make, SUBSCRIBER_GRID, score, TRAIN_RATIO, seed,
                       FRAME_COLUMNS, larger_is_better)
    return result, stages, train_v, stages.transform(test)


def view_forecast(months: DataFrame, seed: int = SEED) -> DataFrame:
    """Training and hold-out rows, R² and RMSE of the tuned next-month view model."""
    def make(p):
        return LinearRegression(labelCol="target", regParam=p["regParam"],
                                elasticNetParam=p["elasticNetParam"])

    def score(scored):
        return regression_metrics(scored, "target").first()["r2"]

    result, _, train_v, test_v = _tuned(months, make, score, "label", seed)
    out = []
    for name, part in (("training", train_v), ("holdout", test_v)):
        m = regression_metrics(result.model.transform(part), "target").first()
        out.append((name, m["rows"], m["r2"], m["rmse"], float(result.params["regParam"]),
                    float(result.params["elasticNetParam"])))
    train_v.unpersist()
    return months.sparkSession.createDataFrame(
        out, "dataset string, rows bigint, r2 double, rmse double, reg_param double, "
             "elastic_net_param double")


def inactivity_model(months: DataFrame, seed: int = SEED) -> DataFrame:
    """Hold-out confusion counts and rates of the tuned logistic inactivity model."""
    def make(p):
        return LogisticRegression(labelCol="target", regParam=p["regParam"],
                                  elasticNetParam=p["elasticNetParam"], threshold=0.5)

    def score(scored):
        return accuracy(scored, "target").first()["accuracy"]

    result, _, train_v, test_v = _tuned(months, make, score, "inactive", seed)
    metrics = classification_metrics(result.model.transform(test_v), "target")
    train_v.unpersist()
    return metrics.select("*", F.lit(float(result.params["regParam"])).alias("reg_param"),
                          F.lit(float(result.params["elasticNetParam"])).alias("elastic_net_param"))


def inactivity_scores(months: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Each customer active in the latest month with the chance of watching nothing next.

    The model learns from earlier months alone; without any there are no rows. Payment
    methods and countries that are missing or new in the latest month count as one
    category of their own. A customer with several rows gets the highest chance.
    """
    active = months.where(F.col("is_cancelled") == F.lit(False))
    latest = active.agg(F.max("observation_date")).first()[0]
    earlier = model_frame(months.where(F.col("observation_date") < F.lit(latest)))
    if latest is None or earlier.isEmpty():
        return months.sparkSession.createDataFrame(
            [], months.select("customer_id", F.col("observation_date").cast("date"),
                              F.lit(0.0).alias("probability")).schema)
    stages = features("keep").fit(earlier)
    model = LogisticRegression(labelCol="inactive", regParam=reg_param).fit(stages.transform(earlier))
    current = model_frame(months.where(F.col("observation_date") == F.lit(latest)))
    return (model.transform(stages.transform(current))
            .groupBy("customer_id").agg(F.max(vector_to_array("probability")[1]).alias("probability"))
            .select("customer_id", F.lit(latest).cast("date").alias("observation_date"), "probability"))


def survival_curve(months: DataFrame) -> DataFrame:
    """Share of each payment plan's customers still subscribed after so many months.

    The Kaplan-Meier estimate: customers without a cancelled month count as at risk up to
    their latest one. A customer's plan is that of the first month (the shortest if several).
    """
    month = F.trunc("observation_date", "month")
    customers = months.groupBy("customer_id").agg(
        F.min(F.struct(month.alias("month"), "rebill_period_in_months")).alias("first"),
        F.min(F.when(F.col("is_cancelled"), month)).alias("cancelled"), F.max(month).alias("last"))
    spells = customers.select(
        F.col("first.rebill_period_in_months").alias("plan_months"),
        F.months_between(F.coalesce("cancelled", "last"), "first.month").cast("int").alias("months"),
        F.col("cancelled").isNotNull().cast("bigint").alias("lost"))
    # From here on there is one row per plan and number of months.
    ends = spells.groupBy("plan_months", "months").agg(F.count(F.lit(1)).alias("ended"), F.sum("lost").alias("lost"))
    plan = Window.partitionBy("plan_months")
    at_risk = F.sum("ended").over(plan.orderBy(F.desc("months")))
    kept = F.product(1 - F.col("lost") / F.col("at_risk")).over(plan.orderBy("months"))
    return ends.withColumn("at_risk", at_risk).select(
        "plan_months", "months", "at_risk", "lost", kept.alias("survival"))


# Bound queries ---------------------------------------------------------------

def _months(spark, tables_dir):
    return load_table(spark, tables_dir, "subscriber_months")


def subscriber_model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_frame(_months(spark, tables_dir))


def subscriber_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequency_index(model_frame(_months(spark, tables_dir)), CATEGORICAL)


def subscriber_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = modelled_rows(_months(spark, tables_dir))
    return (features().fit(rows).transform(rows)
            .select("customer_id", as_array(), "label", "inactive"))


def subscriber_view_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_forecast(_months(spark, tables_dir))


def subscriber_inactivity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactivity_model(_months(spark, tables_dir))


def subscriber_inactivity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inactivity_scores(_months(spark, tables_dir))


def subscriber_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival_curve(load_table(spark, tables_dir, "subscriber_months", [
        "customer_id", "observation_date", "rebill_period_in_months", "is_cancelled"]))


# The same results in SQL over tables registered under their names.

MODEL_FRAME_SQL = """
SELECT customer_id, payment_method_type, country, rebill_period_in_months,
       CAST(coalesce(first_sub, 0) AS INTEGER) AS first_sub, age,
       CAST(coalesce(all_time_views, 0) AS INTEGER) AS all_time_views,
       CAST(coalesce(last_month_views, 0) AS INTEGER) AS last_month_views,
       CAST(coalesce(next_month_views, 0) AS INTEGER) AS label,
       CAST(CASE WHEN next_month_views IS NULL OR next_month_views = 0 THEN 1 ELSE 0 END
            AS INTEGER) AS inactive
FROM subscriber_months WHERE is_cancelled = false
"""

CATEGORY_INDEX_SQL = f"""
WITH frame AS ({MODEL_FRAME_SQL}),
pairs AS (SELECT 'payment_method_type' AS column_name, payment_method_type AS value FROM frame
          UNION ALL SELECT 'country', country FROM frame
          UNION ALL SELECT 'rebill_period_in_months', CAST(rebill_period_in_months AS VARCHAR)
          FROM frame),
counts AS (SELECT column_name, value, count(*) AS rows FROM pairs WHERE value IS NOT NULL
           GROUP BY column_name, value)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) - 1 AS INTEGER)
         AS index,
       CAST(rows AS BIGINT) AS rows
FROM counts
"""


def _one_hot_sql(column: str, alias: str) -> str:
    """Indicator list of a category: one slot per index except the last."""
    return (f"list_transform(range(CAST({alias}.n - 1 AS BIGINT)), "
            f"lambda s: CASE WHEN s = {alias}.i THEN 1.0 ELSE 0.0 END)")


FEATURE_VECTORS_SQL = f"""
WITH frame AS ({MODEL_FRAME_SQL}),
rows AS (SELECT * FROM frame WHERE payment_method_type IS NOT NULL AND country IS NOT NULL),
pm AS (SELECT payment_method_type AS v, row_number() OVER (ORDER BY count(*) DESC, payment_method_type) - 1 AS i,
              count(*) OVER () AS n FROM rows GROUP BY payment_method_type),
co AS (SELECT country AS v, row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS i,
              count(*) OVER () AS n FROM rows GROUP BY country),
rb AS (SELECT CAST(rebill_period_in_months AS VARCHAR) AS v,
              row_number() OVER (ORDER BY count(*) DESC, CAST(rebill_period_in_months AS VARCHAR)) - 1 AS i,
              count(*) OVER () AS n FROM rows GROUP BY rebill_period_in_months)
SELECT r.customer_id,
       list_concat([CAST(r.first_sub AS DOUBLE), CAST(r.age AS DOUBLE),
                    CAST(r.all_time_views AS DOUBLE), CAST(r.last_month_views AS DOUBLE)],
                   {_one_hot_sql("payment_method_type", "pm")},
                   {_one_hot_sql("country", "co")},
                   {_one_hot_sql("rebill_period_in_months", "rb")}) AS features,
       r.label, r.inactive
FROM rows r JOIN pm ON r.payment_method_type = pm.v JOIN co ON r.country = co.v
JOIN rb ON CAST(r.rebill_period_in_months AS VARCHAR) = rb.v
"""

SURVIVAL_SQL = """
WITH rows AS (SELECT customer_id, date_trunc('month', observation_date) AS month,
                     rebill_period_in_months AS plan, coalesce(is_cancelled, false) AS gone FROM subscriber_months),
customers AS (SELECT customer_id, min(month) AS start, min(month) FILTER (gone) AS lost, max(month) AS last
              FROM rows GROUP BY customer_id),
spells AS (SELECT min(plan) AS plan_months, any_value(date_diff('month', start, coalesce(lost, last))) AS months,
                  any_value(lost IS NOT NULL) AS gone
           FROM rows JOIN customers c USING (customer_id) WHERE month = start GROUP BY customer_id),
ends AS (SELECT plan_months, CAST(months AS INTEGER) AS months, count(*) AS ended, count(*) FILTER (gone) AS lost
         FROM spells GROUP BY ALL),
risk AS (SELECT a.plan_months, a.months, a.lost, CAST(sum(b.ended) AS BIGINT) AS at_risk
         FROM ends a JOIN ends b ON a.plan_months = b.plan_months AND b.months >= a.months GROUP BY ALL)
SELECT a.plan_months, a.months, a.at_risk, a.lost, product(1 - b.lost / b.at_risk) AS survival
FROM risk a JOIN risk b ON a.plan_months = b.plan_months AND b.months <= a.months GROUP BY ALL
"""
