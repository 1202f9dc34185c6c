"""Small contract-shaped tables for tests.

Rows are given as dicts of the columns a test cares about; every other column
gets a plain default.  All values are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, IntegerType, LongType

from estatebook.schemas import CONTRACTS

DEFAULTS = {
    "synthetic_record": "True",
    "month": "2025-01-01",
    "status": "Open",
}


def _default(name: str, dtype):
    if name in DEFAULTS:
        return DEFAULTS[name]
    if isinstance(dtype, DecimalType):
        return Decimal("0")
    if isinstance(dtype, (IntegerType, LongType)):
        return 0
    return f"{name}-x"


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    contract = CONTRACTS[name]
    data = []
    for r in rows:
        unknown = set(r) - set(contract.column_names)
        assert not unknown, unknown
        row = []
        for col, dtype in contract.columns:
            v = r[col] if col in r else _default(col, dtype)
            if isinstance(dtype, DecimalType) and v is not None and not isinstance(v, Decimal):
                v = Decimal(str(v))
            row.append(v)
        data.append(tuple(row))
    return spark.createDataFrame(data, contract.schema)


def prop(pid: str, manager: str | None = "PM-1", client: str = "CLT-1", address: str | None = None) -> dict:
    return {"property_id": pid, "property_manager_id": manager, "client_account_id": client,
            "address": address or f"{pid} street"}


def manager(mid: str, name: str) -> dict:
    return {"property_manager_id": mid, "property_manager_name": name}
