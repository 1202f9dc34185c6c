"""The input catalog: the twelve portfolio tables read with their declared schemas.

Tables are stored as Parquet, one folder or file per table named after the
table.  Reading is lazy; a query only scans the tables and columns it uses, and
Catalyst pushes its filters and column selection into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from estatebook.schemas import CONTRACTS, TABLE_NAMES

Catalog = Mapping[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table with its declared schema.

    A declared column that the stored table lacks is an error; read with the
    declared schema alone it would be null in every row.
    """
    contract, path = CONTRACTS[name], table_path(folder, name)
    stored = set(spark.read.parquet(path).columns)
    missing = [c for c in contract.column_names if c not in stored]
    if missing:
        raise ValueError(f"input table {name!r} lacks the columns {', '.join(missing)}")
    return spark.read.schema(contract.schema).parquet(path)


def read_catalog(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = TABLE_NAMES,
    missing_ok: bool = False,
) -> dict[str, DataFrame]:
    """The named tables of ``folder``.

    A missing table raises an error naming it, unless ``missing_ok`` is set, in
    which case it is left out of the result.  A table that is there but can't be
    read is always an error.
    """
    out: dict[str, DataFrame] = {}
    for name in names:
        try:
            out[name] = read_table(spark, folder, name)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            if missing_ok:
                continue
            raise FileNotFoundError(f"input table {name!r} not found under {folder}") from exc
    return out
