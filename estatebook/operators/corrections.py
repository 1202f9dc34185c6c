"""The records behind the validation counts, for the people who correct them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatebook.operators import quality
from estatebook.schemas import CONTRACTS, FOREIGN_KEYS, TableContract


def failing_rows(name: str, df: DataFrame, contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """``record_id``, ``check`` and ``detail`` for every row and each rule that it fails, from one scan of the table."""
    failed = [
        F.when(rule.fails, F.struct(F.lit(rule.check).alias("check"), rule.shown.alias("detail")))
        for rule in quality.row_rules(name, df, contracts) if rule.fails is not None
    ]
    record = F.col(df.columns[0]).cast("string").alias("record_id")
    return df.select(record, F.inline(F.filter(F.array(*failed), lambda f: f.isNotNull())))


def orphan_rows(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """The same columns for every row whose key is absent from the parent table."""
    key = F.col(column).cast("string")
    rows = child.select(F.col(child.columns[0]).cast("string").alias("record_id"), key.alias("key")).where("key IS NOT NULL")
    return rows.join(parent.select(key.alias("key")), "key", "left_anti").select(
        "record_id", F.lit(f"foreign key {column} -> {column}").alias("check"), F.concat(F.lit(f"{column}="), "key").alias("detail")
    )


def data_correction_list(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """One row per table, record and failed rule: ``area``, ``record_id``, ``check``, ``failing_rows``, ``detail``.

    A record is a value of its table's first column.  ``failing_rows`` counts all of
    its rows that fail, so the numbers of a rule add up to its validation failures;
    of repeated rows only the copies beyond the first fail.  Two checks count
    otherwise: null values by cell, and references by distinct key.  ``detail``
    shows the values of one failing row.  References to a table that isn't given are left out.
    """
    found = []
    for name, df in tables.items():
        rows = [failing_rows(name, df, contracts)]
        rows += [orphan_rows(df, tables[parent], column) for child, column, parent in FOREIGN_KEYS if child == name and parent in tables]
        counted = quality.union_all(rows).groupBy("record_id", "check").agg(
            F.count("*").alias("failing_rows"), F.min("detail").alias("detail")
        )
        repeated = quality.repeated_rows(df).groupBy(F.col(df.columns[0]).cast("string").alias("record_id")).agg(
            F.sum(F.col("count") - 1).alias("failing_rows")
        ).select("record_id", F.lit("duplicate full rows").alias("check"), "failing_rows", F.lit("the same row again").alias("detail"))
        found.append(counted.unionByName(repeated).select(F.lit(name).alias("area"), "*"))
    return quality.union_all(found)
