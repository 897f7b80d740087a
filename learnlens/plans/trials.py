"""Free trials: country groups, conversion labels and tree models of conversion.

Countries fold into a handful of groups (GB, US, IN, UNKNOWN, EUROPE,
OTHER); a trial converted when it made at least one payment. The group is
indexed by frequency and used as one numeric feature beside rebill period,
chapters accessed and seconds watched. Trees and forests are fitted on an
80% split hashed by trial id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.rules import binary_label, country_group
from learnlens.ml.evaluation import accuracy
from learnlens.ml.features import (as_array, assemble_features, decode_categories,
                                   index_categories, split_dataset)
from learnlens.sources.tables import load_table

FEATURES = ["country_group_index", "rebill_period", "chapter_access_count", "seconds_watched"]
HOLDOUT = 0.2
SEED = 42
MAX_DEPTH = 3
FOREST_TREES = 20


def model_frame(trials: DataFrame) -> DataFrame:
    """Trials with their country group and converted label (null payments: not converted)."""
    return trials.select("trial_id", country_group("country").alias("country_group"),
                         "rebill_period", "chapter_access_count", "seconds_watched",
                         binary_label(F.col("payments_made") > 0).alias("label"))


def group_counts(frame: DataFrame) -> DataFrame:
    return frame.groupBy("country_group").agg(F.count(F.lit(1)).alias("trials"),
                                              F.sum("label").cast("bigint").alias("converted"))


def country_indexer(frame: DataFrame):
    return index_categories(["country_group"]).fit(frame)


def feature_vectors(frame: DataFrame) -> DataFrame:
    indexed = country_indexer(frame).transform(frame)
    return assemble_features(FEATURES).transform(indexed)


def country_index_table(frame: DataFrame) -> DataFrame:
    """index → country group, decoded by the fitted indexer's labels."""
    indexer = country_indexer(frame)
    decoded = decode_categories(indexer.transform(frame), "country_group_index", "country_group",
                                indexer.labelsArray[0])
    return decoded.select(F.col("country_group_index").cast("int").alias("index"), "country_group")


def _split(vectors: DataFrame, seed: int):
    return split_dataset(vectors, HOLDOUT, seed, ["trial_id"])


def conversion_trees(frame: DataFrame, seed: int = SEED):
    """Fit the depth-3 tree and 20-tree forest; returns models and hold-out rows.

    Training rows are persisted for the two fits and released after.
    """
    train, test = _split(feature_vectors(frame), seed)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tree = DecisionTreeClassifier(maxDepth=MAX_DEPTH, impurity="gini", seed=seed).fit(train)
        forest = RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=MAX_DEPTH,
                                        impurity="gini", seed=seed).fit(train)
    finally:
        train.unpersist()
    return tree, forest, test


def conversion_accuracy(frame: DataFrame, seed: int = SEED) -> DataFrame:
    tree, forest, test = conversion_trees(frame, seed)
    parts = [accuracy(m.transform(test)).select(F.lit(name).alias("model"), "holdout_rows",
                                                "accuracy")
             for name, m in (("tree", tree), ("forest", forest))]
    return parts[0].unionByName(parts[1])


def named_rules(model) -> str:
    """A tree model's decision rules with feature slots shown by name."""
    rules = model.toDebugString
    for i, name in enumerate(FEATURES):
        rules = rules.replace(f"(feature {i} ", f"({name} ")
    return rules


def print_conversion_report(frame: DataFrame, seed: int = SEED) -> None:
    """Print each model's decision rules and the index → country-group table."""
    tree, forest, _ = conversion_trees(frame, seed)
    print("Decision tree:\n" + named_rules(tree))
    print("Random forest:\n" + named_rules(forest))
    country_index_table(frame).orderBy("index").show(truncate=False)


def tree_regression(frame: DataFrame, seed: int = SEED) -> DataFrame:
    """Hold-out trials scored by a depth-3 regression tree on the 0/1 label."""
    train, test = _split(feature_vectors(frame), seed)
    model = DecisionTreeRegressor(maxDepth=MAX_DEPTH, impurity="variance", seed=seed).fit(train)
    return model.transform(test).select("trial_id", "label", "prediction")


# Bound queries ---------------------------------------------------------------

def _frame(spark, tables_dir):
    return model_frame(load_table(spark, tables_dir, "free_trials"))


def trial_model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir)


def trial_country_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_counts(_frame(spark, tables_dir))


def trial_country_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_index_table(_frame(spark, tables_dir))


def trial_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_vectors(_frame(spark, tables_dir)).select("trial_id", as_array(), "label")


def trial_conversion_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversion_accuracy(_frame(spark, tables_dir))


def trial_tree_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree_regression(_frame(spark, tables_dir))


# The same results in SQL over tables registered under their names.

_GROUP_SQL = """CASE WHEN country IN ('GB', 'US', 'IN', 'UNKNOWN') THEN country
  WHEN country IN ('BE', 'BG', 'CZ', 'DK', 'DE', 'EE', 'IE', 'EL', 'ES', 'FR', 'HR', 'IT', 'CY',
                   'LV', 'LT', 'LU', 'HU', 'MT', 'NL', 'AT', 'PL', 'PT', 'RO', 'SI', 'SK', 'FI',
                   'SE', 'CH', 'IS', 'NO', 'LI', 'EU') THEN 'EUROPE'
  ELSE 'OTHER' END"""

MODEL_FRAME_SQL = f"""
SELECT trial_id, {_GROUP_SQL} AS country_group, rebill_period, chapter_access_count,
       seconds_watched, CAST(CASE WHEN payments_made > 0 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM free_trials
"""

GROUP_COUNTS_SQL = f"""
SELECT country_group, CAST(count(*) AS BIGINT) AS trials, CAST(sum(label) AS BIGINT) AS converted
FROM ({MODEL_FRAME_SQL}) GROUP BY country_group
"""

COUNTRY_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country_group) - 1 AS INTEGER) AS index,
       country_group
FROM ({MODEL_FRAME_SQL}) GROUP BY country_group
"""

FEATURE_VECTORS_SQL = f"""
WITH frame AS ({MODEL_FRAME_SQL}),
idx AS ({COUNTRY_INDEX_SQL})
SELECT f.trial_id, [CAST(i.index AS DOUBLE), CAST(f.rebill_period AS DOUBLE),
                    CAST(f.chapter_access_count AS DOUBLE), CAST(f.seconds_watched AS DOUBLE)]
         AS features, f.label
FROM frame f JOIN idx i ON f.country_group = i.country_group
"""
