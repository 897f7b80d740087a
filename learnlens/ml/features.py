"""Categorical indexing, one-hot vectors, feature assembly and repeatable splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_SPAN = 1 << 53


def index_categories(cols: Sequence[str], handle_invalid: str = "error",
                     suffix: str = "_index") -> StringIndexer:
    """Category → index, most frequent first, ties by value (code point order).

    Numeric columns are indexed by their text form. ``handle_invalid="keep"``
    maps values unseen at fit time to one extra index.
    """
    return StringIndexer(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def decode_categories(indexed: DataFrame, index_col: str, label_col: str,
                      labels: Sequence[str] | None = None) -> DataFrame:
    """Distinct indexes of a column with the labels they stand for."""
    to_text = IndexToString(inputCol=index_col, outputCol=label_col)
    if labels is not None:
        to_text.setLabels(list(labels))
    return to_text.transform(indexed.select(index_col).distinct())


def one_hot(cols: Sequence[str], suffix: str = "_vec", handle_invalid: str = "error") -> OneHotEncoder:
    """Index → indicator vector with one slot per index except the last."""
    return OneHotEncoder(inputCols=list(cols), outputCols=[c + suffix for c in cols],
                         dropLast=True, handleInvalid=handle_invalid)


def assemble_features(cols: Sequence[str], output: str = "features") -> VectorAssembler:
    """Concatenate numbers and vectors, in the order given, into one vector."""
    return VectorAssembler(inputCols=list(cols), outputCol=output)


class CategoryVectors:
    """Indexes and one-hot encodes categorical columns, then assembles ``before`` +
    one-hot vectors + ``after``.

    A column with a single category has no slot, as its last index never has one.
    """

    def __init__(self, categorical: Sequence[str], before: Sequence[str],
                 after: Sequence[str] = (), handle_invalid: str = "error", output: str = "features"):
        self.categorical, self.before, self.after = list(categorical), list(before), list(after)
        self.handle_invalid, self.output = handle_invalid, output

    def fit(self, df: DataFrame) -> PipelineModel:
        indexer = index_categories(self.categorical, self.handle_invalid).fit(df)
        unseen = self.handle_invalid == "keep"
        varied = [c + "_index" for c, labels in zip(self.categorical, indexer.labelsArray)
                  if len(labels) + unseen > 1]
        encoder = [one_hot(varied, handle_invalid=self.handle_invalid)] if varied else []
        vectors = [c + "_vec" for c in varied]
        return Pipeline(stages=[indexer, *encoder, assemble_features(
            [*self.before, *vectors, *self.after], self.output)]).fit(df)


def feature_names(df: DataFrame, col: str = "features") -> list[str]:
    """Names of the slots of an assembled feature vector, from its column metadata
    (a one-hot slot reads ``<column>_index_vec_<category>``)."""
    attrs = df.schema[col].metadata.get("ml_attr", {}).get("attrs", {})
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    return [name for _, name in slots]


def as_array(col: str = "features") -> Column:
    """A feature vector as ``array<double>`` for tables and comparisons."""
    return vector_to_array(F.col(col)).alias(col)


def frequency_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The index table of several categorical columns: (column_name, value, index, rows).

    Same order as ``index_categories``: rows descending, then value. Each
    column has as many rows as it has distinct values, so the ranking window
    per column stays small.
    """
    pairs = F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols]))
    counts = (df.select(pairs).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counts.select("column_name", "value",
                         (F.row_number().over(w) - 1).cast("int").alias("index"), "rows")


INT_MAX = (1 << 31) - 1


def fits_int(df: DataFrame, cols: Sequence[str]) -> bool:
    """True when every value of the columns lies within the 32-bit integer range."""
    row = df.agg(*[F.max(F.abs(F.col(c))).alias(c) for c in cols]).first()
    return all(row[c] is None or row[c] <= INT_MAX for c in cols)


def dense_index(values: DataFrame, col: str, index_col: str) -> DataFrame:
    """Number the distinct values of ``col`` 0, 1, 2, ... in ascending order.

    Values are range-partitioned and sorted; each partition numbers its rows
    and adds the row count of the partitions before it, taken from a table
    with one row per partition. No step gathers the values into one task.
    The numbered table is checkpointed to the shared checkpoint folder, so a
    recomputation after a lost executor cannot renumber it.
    """
    from pyspark.sql import Window

    ordered = values.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
    tagged = ordered.select(col, F.spark_partition_id().alias("_p"),
                            F.monotonically_increasing_id().alias("_m")).checkpoint(eager=True)
    sizes = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    position = F.col("_m") - F.shiftleft(F.col("_p").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_p")
            .select(col, (F.col("_off") + position).cast("int").alias(index_col)))


def hash_fraction(cols: Sequence[str], seed: int) -> Column:
    """A uniform number in [0, 1) fixed by the row's key columns and the seed."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return F.pmod(h, F.lit(HASH_SPAN)).cast("double") / float(HASH_SPAN)


def split_dataset(df: DataFrame, holdout: float, seed: int,
                  key: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Disjoint (training, hold-out) parts, hold-out share ``holdout``.

    With ``key``, assignment hashes the key columns with the seed, so the
    same data give the same split however they are partitioned; rows equal
    in the key go to the same side. Without, it is ``randomSplit``.
    """
    if key is None:
        train, test = df.randomSplit([1 - holdout, holdout], seed)
        return train, test
    u = hash_fraction(key, seed)
    return df.where(u >= holdout), df.where(u < holdout)


def label_parts(df: DataFrame, holdout: float, seed: int, key: Sequence[str],
                part_col: str = "part") -> DataFrame:
    """Every row with ``part`` = 'training' or 'holdout' under the keyed split."""
    return df.withColumn(part_col, F.when(hash_fraction(key, seed) < holdout, "holdout")
                         .otherwise("training"))
