"""Make the business rules callable by name from SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from learnlens.functions.rules import (DEFAULT_TIERS, EUROPEAN_COUNTRIES, GENERAL_GRADES,
                                      STRICT_GRADES, STRICT_SUBJECT, TOP_COUNTRIES)
from learnlens.functions.time import MONTH_NAMES


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def register_functions(spark: SparkSession) -> list[str]:
    """Register SQL functions for the rules; returns their names.

    They are SQL-bodied, so Spark inlines them as native expressions. Spark
    rejects them directly in ORDER BY; project them in a subquery first.
    """
    months = _sql_list(MONTH_NAMES)

    def starts(grades):
        return " OR ".join(f"startswith(grade, '{g}')" for g in grades)

    tiers = " ".join(f"WHEN share > {t} THEN {p}" for t, p in DEFAULT_TIERS)
    definitions = {
        "month_number": (
            "name STRING", "INT",
            f"CASE WHEN name IS NULL THEN NULL "
            f"WHEN array_position(array({months}), name) > 0 "
            f"THEN CAST(array_position(array({months}), name) AS INT) ELSE 12 END"),
        "has_passed": (
            "grade STRING, subject STRING", "BOOLEAN",
            f"CASE WHEN grade IS NULL OR subject IS NULL THEN NULL "
            f"WHEN subject = '{STRICT_SUBJECT}' THEN {starts(STRICT_GRADES)} "
            f"ELSE {starts(GENERAL_GRADES)} END"),
        "is_top_grade": ("grade STRING", "BOOLEAN", "grade = 'A+'"),
        "country_group": (
            "code STRING", "STRING",
            f"CASE WHEN code IN ({_sql_list(TOP_COUNTRIES)}) THEN code "
            f"WHEN code IN ({_sql_list(EUROPEAN_COUNTRIES)}) THEN 'EUROPE' ELSE 'OTHER' END"),
        "tier_points": (
            "share DOUBLE", "INT",
            f"CASE {tiers} ELSE 0 END"),
    }
    for name, (params, returns, body) in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(definitions)
