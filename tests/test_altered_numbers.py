"""Invoices under altered numbers, against a comparison of all numbers with each other."""

from __future__ import annotations

import random
import re
from itertools import combinations

from builders import table
from estatebook.operators.altered_numbers import disguised_duplicate_invoices


def alike(a, b):
    a, b = (re.sub(r"[\s\-./]", "", x.upper()) for x in (a, b))
    if min(len(a), len(b)) < 4:
        return False
    drops = lambda x: {x[:i] + x[i + 1 :] for i in range(len(x))}
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a == b or a in drops(b) or b in drops(a) or b in swaps or replaced


def test_pairs_equal_all_comparisons(spark):
    rng = random.Random(8)
    numbers = ["".join(rng.choices("AB1-", k=rng.choice([4, 5, 6, 7]))) for _ in range(300)] + ["inv 10/2", "INV-102", "INV-120", "1NV102", "A1", "A-1"]
    rows = [{"invoice_id": f"I{i}", "vendor_id": f"V{i % 2}", "invoice_number": n, "invoice_amount": 10 + i % 3 // 2, "paid_date": "2025-01-01" if i % 4 else None}
            for i, n in enumerate(numbers)]
    found = disguised_duplicate_invoices(table(spark, "vendor_invoices", rows + rows[:40])).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["vendor_id"], r["invoice_amount"]), {}).setdefault(r["invoice_number"], []).append(r["paid_date"])
    wanted = sorted((*group, a, b, len(of[a] + of[b]), sum(p is not None for p in of[a] + of[b]))
                    for group, of in groups.items() for a, b in combinations(sorted(of), 2) if alike(a, b))
    assert sorted((r[0], int(r[1]), *r[2:]) for r in found) == wanted and len(wanted) > 200


def test_invoices_are_not_multiplied_to_count_them(spark):
    rows = [{"invoice_id": f"I{i}", "vendor_id": "V", "invoice_number": n, "invoice_amount": 10} for i, n in enumerate(["INV-102", "INV-120"])]
    pairs = disguised_duplicate_invoices(table(spark, "vendor_invoices", rows))
    assert pairs.count() == 1 and "Expand" not in pairs._jdf.queryExecution().optimizedPlan().toString()
