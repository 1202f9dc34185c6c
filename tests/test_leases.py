"""Rent roll and unit occupancy on hand-built leases: month boundaries,
overlapping leases, unparseable dates and months without leases."""

from __future__ import annotations

from decimal import Decimal

from builders import table
from estatebook.operators.leases import lease_rent_roll, unit_occupancy


def _lease(tid, pid, start, end, units, rent="1000.00"):
    return {"tenant_id": tid, "property_id": pid, "lease_start_date": start, "lease_end_date": end,
            "unit_count": units, "monthly_rent": rent, "occupied_sqft": 100}


def _fin(pid, month, occupancy):
    return {"property_id": pid, "month": month, "occupancy_rate": occupancy}


def test_rent_roll_and_unit_occupancy(spark):
    tenants = table(spark, "tenants", [
        _lease("T1", "P1", "2025-01-31", "2025-02-01", 2),   # in force in January and February
        _lease("T2", "P1", "2024-06-01", "2025-01-15", 3),   # ends in January
        _lease("T3", "P1", "2025-02-30", "2026-01-01", 9),   # impossible date: left out
        _lease("T4", "P2", "2025-01-01", "2025-12-31", 5),
        _lease("T5", "P2", "2025-02-01", "2025-12-31", 1),   # overlaps T4 in February
    ])
    fin = table(spark, "monthly_financials", [
        _fin("P1", "2025-01-01", "0.5000"), _fin("P1", "2025-02-01", "0.2500"), _fin("P1", "2025-03-01", "0.1000"),
        _fin("P1", "2025-03-01", "0.1001"),
        _fin("P2", "2025-01-01", "1.0000"), _fin("P2", "2025-02-01", "1.0000"),
    ])
    props = table(spark, "property_base", [
        {"property_id": "P1", "total_units": 10}, {"property_id": "P2", "total_units": 5},
    ])
    roll = {(r.property_id, str(r.month)): r for r in lease_rent_roll(tenants, fin).collect()}
    assert roll[("P1", "2025-01-01")].leases_in_force == 2 and roll[("P1", "2025-02-01")].leases_in_force == 1
    assert ("P1", "2025-03-01") not in roll

    got = {(r.property_id, str(r.month)): r for r in unit_occupancy(tenants, fin, props).collect()}
    assert len(got) == 5
    jan = got[("P1", "2025-01-01")]
    assert (jan.leased_units, jan.vacant_units, jan.unit_occupancy_rate, jan.occupancy_gap) == (5, 5, Decimal("0.5000"), 0)
    mar = got[("P1", "2025-03-01")]
    assert (mar.leases_in_force, mar.leased_units) == (0, 0)
    assert mar.reported_occupancy_rate == Decimal("0.1001")      # mean 0.10005 rounds half up
    feb2 = got[("P2", "2025-02-01")]
    assert (feb2.leased_units, feb2.vacant_units, feb2.unit_occupancy_rate) == (6, -1, Decimal("1.2000"))
