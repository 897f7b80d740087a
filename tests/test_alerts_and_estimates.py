"""Log alerts, similar courses and price estimates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from learnlens.plans import houses, keywords
from learnlens.sources.tables import load_table
from tests.oracle import assert_matches

SPAN = dt.timedelta(hours=6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_similar_courses(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches(keywords.course_similar_content(spark, tables), tables, keywords.SIMILAR_COURSES_SQL)


def test_estimates_come_from_other_houses(spark, sf001):
    sales = load_table(spark, sf001, "house_sales")
    got = houses.price_estimates(sales)
    error, spread, rows = got.agg(F.sqrt(F.avg((F.col("estimate") - F.col("price")) ** 2)),
                                  F.stddev_pop("price"), F.count("estimate")).first()
    assert rows == sales.count() and error < spread
    house = sales.first()["id"]
    dearer = sales.withColumn("price", F.when(F.col("id") == house, 9e6).otherwise(F.col("price")))
    before, after = (sorted(r.estimate for r in df.where(F.col("id") == house).collect())
                     for df in (got, houses.price_estimates(dearer)))
    assert before == pytest.approx(after)


def test_estimates_of_few_houses(spark, sf001):
    sales = load_table(spark, sf001, "house_sales").dropDuplicates(["id"]).orderBy("id")
    assert [r.estimate for r in houses.price_estimates(sales.limit(1)).collect()] == [None]
    assert all(r.estimate is not None for r in houses.price_estimates(sales.limit(2)).collect())
