"""Data-quality checks over the portfolio inputs.

Every check returns rows of ``(area, check, status, failures, detail)`` where
``area`` is usually the table name and ``status`` is PASS, WARN or FAIL.  The
row-level rules of one table are evaluated in one aggregate over one scan, and
the per-table results are turned into check rows with ``stack`` on the executor
side; nothing is collected to the driver except folder listings and schemas.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatebook.functions import half_up_ratio, iso_date, month_of_text, truthy, valid_year
from estatebook.schemas import CONTRACTS, FOREIGN_KEYS, TableContract

CHECK_COLUMNS = ("area", "check", "status", "failures", "detail")


def _count_if(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def _status(failures: Column, bad: str = "FAIL") -> Column:
    return F.when(failures == 0, F.lit("PASS")).otherwise(F.lit(bad))


def check_row(df: DataFrame, area: str, check: str, failures: Column, bad: str, detail: Column) -> DataFrame:
    """One check row from a one-row aggregate ``df``."""
    return df.select(
        F.lit(area).alias("area"),
        F.lit(check).alias("check"),
        _status(failures, bad).alias("status"),
        failures.cast("long").alias("failures"),
        detail.alias("detail"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class Rule:
    """One row-level check: an aggregate counting failing rows of one table.

    ``fails`` tells whether a single row fails, and ``shown`` is the text that shows
    why; a rule that asks for no correction has neither.
    """

    def __init__(self, area: str, check: str, failures: Column, bad: str = "FAIL", detail: str = "failing rows",
                 only_when_failing: bool = False, fails: Column | None = None, shown: Column | None = None):
        self.area, self.check, self.failures, self.bad = area, check, failures, bad
        self.detail, self.only_when_failing = detail, only_when_failing
        self.fails, self.shown = fails, shown


def row_rule(area: str, check: str, fails: Column, columns: Sequence[str], detail: str) -> Rule:
    """A rule that counts the rows for which ``fails`` is true, and shows their values of ``columns``."""
    values = [F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null"))) for c in columns]
    return Rule(area, check, _count_if(fails), "FAIL", detail, fails=fails, shown=F.concat_ws(", ", *values))


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All ``rules`` of one table in a single aggregate, stacked into check rows."""
    agg = df.agg(*[r.failures.cast("long").alias(f"r{i}") for i, r in enumerate(rules)])
    spec = ", ".join(
        f"'{r.area}', '{r.check.replace(chr(39), chr(39) * 2)}', '{r.bad}', '{r.detail}', "
        f"{'true' if r.only_when_failing else 'false'}, r{i}"
        for i, r in enumerate(rules)
    )
    long = agg.selectExpr(f"stack({len(rules)}, {spec}) as (area, check, bad, detail_text, only_failing, failures)")
    return long.where(~F.col("only_failing") | (F.col("failures") > 0)).select(
        "area",
        "check",
        F.when(F.col("failures") == 0, F.lit("PASS")).otherwise(F.col("bad")).alias("status"),
        "failures",
        F.concat(F.col("failures").cast("string"), F.lit(" "), F.col("detail_text")).alias("detail"),
    )


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _stack(
    df: DataFrame, pairs: Sequence[tuple[str, str]], names: tuple[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``(label, column)`` pairs of a one-row frame into rows."""
    body = ", ".join(f"'{label}', {_q(col)}" for label, col in pairs)
    return df.selectExpr(*[_q(k) for k in keep], f"stack({len(pairs)}, {body}) as ({names[0]}, {names[1]})")


# Profiles ------------------------------------------------------------------


def null_counts(df: DataFrame) -> DataFrame:
    """One row: ``_rows`` plus the null count of every column (empty text is not null)."""
    return df.agg(
        F.expr("count(1)").alias("_rows"),
        *[F.expr(f"CAST(count_if({_q(c)} IS NULL) AS BIGINT)").alias(c) for c in df.columns],
    )


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row.  Hashing skips null fields, so the row's
    null pattern is hashed too: ``(1, null)`` and ``(null, 1)`` differ."""
    cols = [_q(c) for c in df.columns]
    nulls = "concat(" + ", ".join(f"if({c} IS NULL, '1', '0')" for c in cols) + ")"
    return F.expr(f"xxhash64({', '.join(cols)}, {nulls})")


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each full row that occurs more than once (nulls equal), with its ``count``.

    Rows are first counted by their 64-bit hash, which ships a few bytes per row
    through the shuffle instead of the whole row.  Only rows whose hash occurs
    more than once are then compared on every column, so the count stays exact
    (hash collisions are resolved there) while a table without repeats never
    shuffles its full rows.  The comparison groups by the hash as well, which
    keeps a semi-join's hash partitioning when the candidates are too many to
    broadcast.
    """
    keyed = df.withColumn("_h", row_hash(df))
    repeated = keyed.groupBy("_h").count().where(F.col("count") > 1).select("_h")
    candidates = keyed.join(repeated, "_h", "left_semi")
    return candidates.groupBy("_h", *[F.col(_q(c)) for c in df.columns]).count().where(F.col("count") > 1)


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """One row ``_dups``: rows beyond the first copy of each full row (nulls equal)."""
    return repeated_rows(df).agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("_dups"))


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, columns, repeated full rows, missing cells and columns with gaps per table."""
    frames = []
    for name, df in tables.items():
        nulls = null_counts(df)
        cells = reduce(lambda a, b: a + b, [F.col(_q(c)) for c in df.columns])
        gaps = reduce(lambda a, b: a + b, [F.when(F.col(_q(c)) > 0, 1).otherwise(0) for c in df.columns])
        frames.append(
            nulls.select(
                F.lit(name).alias("table_name"),
                F.col("_rows").cast("long").alias("row_count"),
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                duplicate_row_count(df).select("_dups").scalar().alias("duplicate_rows"),
                cells.cast("long").alias("missing_cells"),
                gaps.cast("int").alias("columns_with_missing"),
            )
        )
    return union_all(frames)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every (table, column) holding nulls, with the count and the share of rows."""
    frames = []
    for name, df in tables.items():
        nulls = null_counts(df)
        long = _stack(nulls, [(c, c) for c in df.columns], ("column_name", "missing_rows"), keep=["_rows"])
        frames.append(
            long.where(F.col("missing_rows") > 0).select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("missing_rows").cast("long").alias("missing_rows"),
                half_up_ratio(F.col("missing_rows"), F.col("_rows"), 4).cast("decimal(9,4)").alias("missing_pct"),
            )
        )
    return union_all(frames)


# Structure -----------------------------------------------------------------


def list_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables stored in ``folder`` (entries ending in ``.parquet``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        base = status.getPath().getName()
        if base.endswith(".parquet"):
            names.append(base[: -len(".parquet")])
    return sorted(names)


def check_table_contracts(
    spark: SparkSession,
    present: Sequence[str],
    columns: Mapping[str, Sequence[str]],
    row_counts: Mapping[str, DataFrame] | None = None,
    expected_rows: Mapping[str, int] | None = None,
    contracts: Mapping[str, TableContract] = CONTRACTS,
) -> DataFrame:
    """Inventory, row-count and column-order checks against the contracts.

    ``present`` lists the tables of the catalog, ``columns`` the stored column
    names of each present contract table.  Row counts are only computed for
    tables with an expected count.
    """
    expected_rows = expected_rows or {}
    missing = [t for t in contracts if t not in present]
    unexpected = [t for t in present if t not in contracts]
    rows: list[tuple] = [
        ("inventory", "expected tables present", "FAIL" if missing else "PASS", len(missing),
         "missing: " + ", ".join(missing) if missing else "all contract tables present"),
        ("inventory", "no unexpected tables", "WARN" if unexpected else "PASS", len(unexpected),
         "other tables: " + ", ".join(unexpected) if unexpected else "no other tables"),
    ]
    frames = []
    for name, contract in contracts.items():
        if name not in present:
            continue
        got = list(columns[name])
        want = contract.column_names
        diff = len([c for c in want if c not in got]) + len([c for c in got if c not in want])
        ok = got == want
        rows.append((name, "column order and names", "PASS" if ok else "FAIL", diff,
                     "columns match the contract" if ok else f"found {len(got)} columns, expected {len(want)}"))
        if name in expected_rows and row_counts is not None:
            n = row_counts[name].agg(F.count(F.lit(1)).alias("n"))
            exp = int(expected_rows[name])
            frames.append(
                n.select(
                    F.lit(name).alias("area"),
                    F.lit("row count").alias("check"),
                    F.when(F.col("n") == exp, "PASS").otherwise("WARN").alias("status"),
                    F.when(F.col("n") == exp, 0).otherwise(1).cast("long").alias("failures"),
                    F.concat(F.lit("rows: "), F.col("n").cast("string"), F.lit(f", expected {exp}")).alias("detail"),
                )
            )
        else:
            rows.append((name, "row count", "PASS", 0, "no expected row count declared"))
    base = spark.createDataFrame(rows, "area string, check string, status string, failures long, detail string")
    return union_all([base, *frames])


def check_duplicate_rows(tables: Mapping[str, DataFrame], warn_tables: Sequence[str] = ("raw_comparables",)) -> DataFrame:
    """Rows beyond the first copy of each full row; the raw public file only warns."""
    frames = []
    for name, df in tables.items():
        d = duplicate_row_count(df)
        frames.append(check_row(d, name, "duplicate full rows", F.col("_dups"),
                                "WARN" if name in warn_tables else "FAIL",
                                F.concat(F.col("_dups").cast("string"), F.lit(" repeated rows"))))
    return union_all(frames)


def _null_cells(cols: Sequence[str]) -> Column:
    """Null cells over ``cols`` as one SQL expression (one call however many columns)."""
    if not cols:
        return F.lit(0)
    return F.expr(" + ".join(f"count_if({_q(c)} IS NULL)" for c in cols))


def null_rules(name: str, df: DataFrame, contracts: Mapping[str, TableContract] = CONTRACTS) -> list[Rule]:
    declared = [c for c in contracts[name].nullable if c in df.columns]
    others = [c for c in df.columns if c not in declared]
    missing = F.concat_ws(", ", *(F.when(F.col(_q(c)).isNull(), F.lit(c)) for c in others))
    rules = [Rule(name, "unexpected null values", _null_cells(others), "FAIL", "null cells in required columns",
                  fails=missing != "", shown=F.concat(F.lit("null: "), missing))]
    if declared:
        rules.append(Rule(name, "documented nullable fields", _null_cells(declared), "WARN",
                          "null cells in " + ", ".join(declared), only_when_failing=True))
    return rules


def check_nulls(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """Nulls in undeclared columns fail; nulls in declared nullable columns warn."""
    return union_all([evaluate_rules(df, null_rules(name, df, contracts)) for name, df in tables.items()])


def check_primary_keys(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """Duplicate keys (nulls as one value) plus null keys, per keyed table."""
    frames = []
    for name, df in tables.items():
        key = contracts[name].key
        if key is None:
            continue
        counts = df.groupBy(key).count()
        agg = counts.agg(
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("dups"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("count"))), F.lit(0)).alias("nulls"),
        )
        failures = F.col("dups") + F.col("nulls")
        frames.append(check_row(agg, name, f"primary key {key}", failures, "FAIL",
                                F.concat(F.col("dups").cast("string"), F.lit(" repeated, "),
                                         F.col("nulls").cast("string"), F.lit(" missing"))))
    return union_all(frames)


def foreign_key_orphans(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Distinct non-null child values absent from the parent, compared as text."""
    c = child.select(F.col(column).cast("string").alias("k")).where(F.col("k").isNotNull()).distinct()
    p = parent.select(F.col(column).cast("string").alias("k"))
    return c.join(p, "k", "left_anti")


def foreign_key_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(area, column, parent, n)``: distinct orphan values per declared reference.

    References into the same parent key are checked together: the child keys
    are tagged with their table, unioned and de-duplicated (map-side), and
    compared with the parent in one anti-join, so each parent is read once
    however many tables refer to it.  References without orphans get ``n = 0``.
    """
    present = [(c, col, p) for c, col, p in FOREIGN_KEYS if c in tables and p in tables]
    groups: dict[tuple[str, str], list[str]] = {}
    for child, column, parent in present:
        groups.setdefault((parent, column), []).append(child)
    frames = []
    for (parent, column), children in groups.items():
        keys = union_all([
            tables[c].select(F.lit(c).alias("area"), F.col(column).cast("string").alias("k")) for c in children
        ]).where(F.col("k").isNotNull()).distinct()
        orphans = keys.join(tables[parent].select(F.col(column).cast("string").alias("k")), "k", "left_anti")
        frames.append(orphans.groupBy("area").agg(F.count(F.lit(1)).alias("n"))
                      .select("area", F.lit(column).alias("column"), F.lit(parent).alias("parent"), "n"))
    schema = "area string, column string, parent string"
    if not present:
        spark = next(iter(tables.values())).sparkSession if tables else SparkSession.getActiveSession()
        return spark.createDataFrame([], schema + ", n long")
    refs = tables[present[0][0]].sparkSession.createDataFrame(present, schema)
    return refs.join(union_all(frames), ["area", "column", "parent"], "left").select(
        "area", "column", "parent", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def check_foreign_keys(tables: Mapping[str, DataFrame], with_sample: bool = True) -> DataFrame:
    """Distinct orphan count per declared reference, with the first ten orphans
    (``sample``) or, for the check table, a text ``detail``."""
    if not with_sample:
        counts = foreign_key_counts(tables)
        return counts.select(
            "area",
            F.concat(F.lit("foreign key "), F.col("column"), F.lit(" -> "), F.col("column")).alias("check"),
            _status(F.col("n")).alias("status"),
            F.col("n").alias("failures"),
            F.concat(F.col("n").cast("string"), F.lit(" "), F.col("column"), F.lit(" values missing from "),
                     F.col("parent")).alias("detail"),
        )
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        orphans = foreign_key_orphans(tables[child], tables[parent], column)
        counted = orphans.agg(F.count(F.lit(1)).alias("n"))
        sample = orphans.orderBy("k").limit(10).agg(F.sort_array(F.collect_list("k")).alias("s"))
        frames.append(counted.select(
            F.lit(child).alias("area"),
            F.lit(f"foreign key {column} -> {column}").alias("check"),
            _status(F.col("n")).alias("status"),
            F.col("n").cast("long").alias("failures"),
            F.coalesce(sample.select("s").scalar(), F.array().cast("array<string>")).alias("sample"),
        ))
    return union_all(frames)


# Values --------------------------------------------------------------------


def date_rules(name: str, contracts: Mapping[str, TableContract] = CONTRACTS) -> list[Rule]:
    contract = contracts[name]
    unreadable = {c: ~valid_year(c) for c in contract.year_columns} | {c: iso_date(c).isNull() for c in contract.date_columns}
    return [row_rule(name, f"date parse: {c}", F.col(c).isNotNull() & bad, [c], "values do not parse") for c, bad in unreadable.items()]


def check_date_parse(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """Non-null date text that is not a real ``yyyy-MM-dd`` date, and years outside 1000..9999."""
    return union_all([evaluate_rules(df, date_rules(name, contracts)) for name, df in tables.items()
                      if date_rules(name, contracts)])


def reporting_months(year: int = 2025) -> tuple[str, ...]:
    return tuple(f"{year}-{m:02d}" for m in range(1, 13))


def check_month_coverage(
    tables: Mapping[str, DataFrame],
    expected: Sequence[str] = reporting_months(),
    contracts: Mapping[str, TableContract] = CONTRACTS,
) -> DataFrame:
    """Months observed (``yyyy-MM``) against the expected set; each month in exactly one counts."""
    frames = []
    expected = list(expected)
    for name, df in tables.items():
        col = contracts[name].month_column
        if col is None:
            continue
        ym = F.date_format(month_of_text(col), "yyyy-MM")
        inside = ym.isin(*expected)
        agg = df.agg(
            F.countDistinct(F.when(inside, ym)).alias("seen"),
            F.countDistinct(F.when(~inside, ym)).alias("extra"),
        )
        failures = F.col("extra") + (F.lit(len(expected)) - F.col("seen"))
        frames.append(check_row(agg, name, f"{expected[0][:4]} month coverage", failures, "FAIL",
                                F.concat(F.col("extra").cast("string"), F.lit(" unexpected months, "),
                                         (F.lit(len(expected)) - F.col("seen")).cast("string"),
                                         F.lit(" expected months missing"))))
    return union_all(frames)


def departs(stored: Column, formula: Column, tolerance: str = "0.02") -> Column:
    """Whether a stored amount departs from its formula: by more than ``tolerance``, or by being the only one present."""
    far = F.abs(stored - formula) > F.lit(tolerance).cast("decimal(9,4)")
    return F.coalesce(far, stored.isNotNull() | formula.isNotNull())


FORMULAS = {
    "monthly_financials": (
        ("income_variance = actual_income - budget_income", "income_variance", ("actual_income", "-", "budget_income")),
        ("expense_variance = actual_expenses - budget_expenses", "expense_variance", ("actual_expenses", "-", "budget_expenses")),
        ("net_operating_income = actual_income - actual_expenses", "net_operating_income", ("actual_income", "-", "actual_expenses")),
        ("ebitda = net_operating_income - management_fee", "ebitda", ("net_operating_income", "-", "management_fee")),
    ),
    "accounts_receivable": (
        ("outstanding_balance = billed_rent - amount_paid", "outstanding_balance", ("billed_rent", "-", "amount_paid")),
    ),
    "leasing_pipeline": (
        ("weighted_monthly_rent = expected_monthly_rent * probability", "weighted_monthly_rent",
         ("expected_monthly_rent", "*", "probability")),
    ),
}


def formula_rules(name: str, tolerance: str = "0.02") -> list[Rule]:
    rules = []
    for label, stored, (a, op, b) in FORMULAS.get(name, ()):
        expected = F.col(a) - F.col(b) if op == "-" else F.col(a) * F.col(b)
        rules.append(row_rule(name, label, departs(F.col(stored), expected, tolerance), [stored, a, b],
                              f"rows off by more than {tolerance}"))
    return rules


def check_formulas(tables: Mapping[str, DataFrame], tolerance: str = "0.02") -> DataFrame:
    """Stored derived money columns against their formulas, within two cents."""
    return union_all([evaluate_rules(tables[n], formula_rules(n, tolerance)) for n in FORMULAS if n in tables])


RANGE_RULES = {
    "monthly_financials": lambda: [row_rule("monthly_financials", "occupancy_rate between 0 and 1",
                                            (F.col("occupancy_rate") < 0) | (F.col("occupancy_rate") > 1),
                                            ["occupancy_rate"], "rows out of range")],
    "leasing_pipeline": lambda: [row_rule("leasing_pipeline", "probability between 0 and 1",
                                          (F.col("probability") < 0) | (F.col("probability") > 1),
                                          ["probability"], "rows out of range")],
    "tenants": lambda: [row_rule("tenants", "lease_end_date on or after lease_start_date",
                                 iso_date("lease_end_date") < iso_date("lease_start_date"),
                                 ["lease_start_date", "lease_end_date"], "leases end before they start")],
}


def check_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Occupancy and probability in [0, 1]; leases do not end before they start."""
    return union_all([evaluate_rules(tables[n], RANGE_RULES[n]()) for n in RANGE_RULES if n in tables])


def invoice_flag_rules() -> list[Rule]:
    late_expected = F.coalesce(iso_date("paid_date") > iso_date("due_date"), F.lit(False))
    return [
        row_rule("vendor_invoices", "missing_gl_code_flag matches null gl_code",
                 truthy("missing_gl_code_flag") != F.col("gl_code").isNull(), ["missing_gl_code_flag", "gl_code"],
                 "flags disagree with gl_code"),
        row_rule("vendor_invoices", "late_payment_flag matches paid_date > due_date",
                 F.col("paid_date").isNotNull() & (truthy("late_payment_flag") != late_expected),
                 ["late_payment_flag", "paid_date", "due_date"], "paid invoices with a wrong late flag"),
    ]


def work_order_rules() -> list[Rule]:
    closed = F.coalesce(F.col("status") == "Closed", F.lit(False))
    overdue_expected = F.coalesce(F.col("days_to_close") > F.col("sla_days"), F.lit(False))
    return [
        row_rule("work_orders", "closed_date aligns to work order status", closed == F.col("closed_date").isNull(),
                 ["status", "closed_date"], "orders with a misplaced closing date"),
        row_rule("work_orders", "overdue_flag matches days_to_close > sla_days",
                 closed & (truthy("overdue_flag") != overdue_expected), ["overdue_flag", "days_to_close", "sla_days"],
                 "closed orders with a wrong overdue flag"),
    ]


def check_missing_gl_flag(invoices: DataFrame) -> DataFrame:
    return evaluate_rules(invoices, invoice_flag_rules()[:1])


def check_late_flag(invoices: DataFrame) -> DataFrame:
    return evaluate_rules(invoices, invoice_flag_rules()[1:])


def check_duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Rows sharing vendor, invoice number and amount against the duplicate flag (WARN)."""
    groups = invoices.groupBy("vendor_id", "invoice_number", "invoice_amount").agg(
        F.count(F.lit(1)).alias("n"), _count_if(truthy("potential_duplicate_invoice_flag")).alias("flagged")
    )
    agg = groups.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - F.col("flagged")).otherwise(F.col("flagged"))), F.lit(0)).alias("f")
    )
    return check_row(agg, "vendor_invoices", "potential_duplicate_invoice_flag vs exact duplicate invoice triplets",
                     F.col("f"), "WARN", F.concat(F.col("f").cast("string"), F.lit(" rows where flag and triplet disagree")))


def check_closed_dates(work_orders: DataFrame) -> DataFrame:
    return evaluate_rules(work_orders, work_order_rules()[:1])


def check_overdue_flag(work_orders: DataFrame) -> DataFrame:
    return evaluate_rules(work_orders, work_order_rules()[1:])


def row_rules(name: str, df: DataFrame, contracts: Mapping[str, TableContract] = CONTRACTS) -> list[Rule]:
    """Every row-level rule of one table, to be evaluated in one scan."""
    rules = null_rules(name, df, contracts) + date_rules(name, contracts) + formula_rules(name)
    if name in RANGE_RULES:
        rules += RANGE_RULES[name]()
    if name == "vendor_invoices":
        rules += invoice_flag_rules()
    if name == "work_orders":
        rules += work_order_rules()
    return rules


def row_level_checks(tables: Mapping[str, DataFrame], contracts: Mapping[str, TableContract] = CONTRACTS) -> DataFrame:
    """Null, date, formula, range and flag checks of all tables: one aggregate per table."""
    return union_all([evaluate_rules(df, row_rules(name, df, contracts)) for name, df in tables.items()])


# Results -------------------------------------------------------------------


def validation_scorecard(checks: DataFrame) -> DataFrame:
    """Per area: failed, warned and passed checks."""
    s = F.col("status")
    return checks.groupBy("area").agg(
        _count_if(s == "FAIL").alias("fail_count"),
        _count_if(s == "WARN").alias("warn_count"),
        _count_if(s == "PASS").alias("pass_count"),
    )


def validation_exceptions(checks: DataFrame) -> DataFrame:
    """FAIL and WARN rows, FAIL first, then by area and check."""
    return checks.where(F.col("status").isin("FAIL", "WARN")).orderBy(
        F.when(F.col("status") == "FAIL", 0).otherwise(1), "area", "check"
    )


# Reconciliation of the stored monthly summary ---------------------------------

SUMMARY_METRICS = (
    "portfolio_budget_income",
    "portfolio_actual_income",
    "portfolio_budget_expenses",
    "portfolio_actual_expenses",
    "portfolio_noi",
    "portfolio_ebitda",
    "avg_occupancy",
    "income_variance",
    "expense_variance",
    "total_ar_outstanding",
    "critical_ar_count",
    "high_ar_count",
    "invoice_count",
    "invoice_amount",
    "invoice_exception_count",
    "late_invoice_count",
    "work_order_count",
    "overdue_work_order_count",
    "avg_estimated_cost",
)

# Reconciliation tolerances: occupancy is a ratio, mean cost is in dollars, the
# rest are money totals or counts.
SUMMARY_TOLERANCES = {"avg_occupancy": "0.005", "avg_estimated_cost": "0.01"}
DEFAULT_SUMMARY_TOLERANCE = "0.25"


def recomputed_monthly_summary(
    financials: DataFrame, receivables: DataFrame, invoices: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """The stored summary's nineteen figures rebuilt from the facts, for months in all four."""
    from estatebook.operators import monthly

    fin = monthly.monthly_financial_metrics(financials).select(
        "month",
        "portfolio_budget_income",
        "portfolio_actual_income",
        "portfolio_budget_expenses",
        "portfolio_actual_expenses",
        "portfolio_noi",
        "portfolio_ebitda",
        F.col("average_occupancy_rate").alias("avg_occupancy"),
        F.col("portfolio_income_variance").alias("income_variance"),
        F.col("portfolio_expense_variance").alias("expense_variance"),
    )
    ar = monthly.monthly_ar_metrics(receivables).select(
        "month", F.col("ar_outstanding_balance").alias("total_ar_outstanding"), "critical_ar_count", "high_ar_count"
    )
    inv = monthly.monthly_invoice_metrics(invoices).select(
        "month", "invoice_count", "invoice_amount", "invoice_exception_count", "late_invoice_count"
    )
    wo = monthly.monthly_work_order_metrics(work_orders).select(
        "month", "work_order_count", "overdue_work_order_count",
        F.col("average_estimated_work_order_cost").alias("avg_estimated_cost"),
    )
    return fin.join(ar, "month").join(inv, "month").join(wo, "month").select("month", *SUMMARY_METRICS)


def reconcile_summary(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Per metric: the largest stored-vs-recomputed difference, months outside
    tolerance, and months present on only one side."""
    s = stored.withColumn("month", iso_date("month")).select(
        "month", *[F.col(m).alias(f"s_{m}") for m in SUMMARY_METRICS], F.lit(True).alias("_s")
    )
    r = recomputed.select("month", *[F.col(m).alias(f"r_{m}") for m in SUMMARY_METRICS], F.lit(True).alias("_r"))
    both = s.join(r, "month", "full")
    body = ", ".join(
        f"'{m}', cast(abs(s_{m} - r_{m}) as decimal(20,4)), "
        f"cast({SUMMARY_TOLERANCES.get(m, DEFAULT_SUMMARY_TOLERANCE)} as decimal(9,3))"
        for m in SUMMARY_METRICS
    )
    long = both.selectExpr(
        "(_s is not null and _r is not null) as matched",
        f"stack({len(SUMMARY_METRICS)}, {body}) as (metric, diff, tolerance)",
    )
    return long.groupBy("metric", "tolerance").agg(
        F.max(F.when(F.col("matched"), F.col("diff"))).alias("max_abs_diff"),
        _count_if(F.col("matched") & (F.col("diff") > F.col("tolerance"))).alias("failures"),
        _count_if(~F.col("matched")).alias("unmatched_months"),
    ).select("metric", "max_abs_diff", "tolerance", "failures", "unmatched_months")


def reconcile_checks(reconciled: DataFrame) -> DataFrame:
    """Reconciliation results as check rows of the stored summary."""
    return reconciled.select(
        F.lit("monthly_summary_inputs").alias("area"),
        F.concat(F.lit("reconcile "), F.col("metric")).alias("check"),
        _status(F.col("failures")).alias("status"),
        F.col("failures").cast("long").alias("failures"),
        F.concat(
            F.lit("max difference "), F.coalesce(F.col("max_abs_diff").cast("string"), F.lit("n/a")),
            F.lit(", tolerance "), F.col("tolerance").cast("string"),
            F.lit(", unmatched months "), F.col("unmatched_months").cast("string"),
        ).alias("detail"),
    )


def narrative_preflight(summary_inputs: DataFrame, report: DataFrame) -> DataFrame:
    """Five gate checks: months non-null and unique on both sides, and equal sets."""
    s = summary_inputs.select(iso_date("month").alias("month"), F.col("month").isNull().alias("raw_null"))
    r = report.select("month")

    def facts(df: DataFrame, null_col: Column) -> DataFrame:
        return df.agg(
            (_count_if(null_col) == 0).alias("non_null"),
            (F.count("month") == F.countDistinct("month")).alias("unique"),
        )

    sf = facts(s, F.col("raw_null"))
    rf = facts(r, F.col("month").isNull())
    sm = s.where(F.col("month").isNotNull()).select("month").distinct().withColumn("_s", F.lit(1))
    rm = r.where(F.col("month").isNotNull()).select("month").distinct().withColumn("_r", F.lit(1))
    diff = sm.join(rm, "month", "full").agg(
        (_count_if(F.col("_s").isNull() | F.col("_r").isNull()) == 0).alias("equal")
    )
    return union_all(
        [
            sf.select(F.lit("summary months non-null").alias("check"), F.col("non_null").alias("passed")),
            sf.select(F.lit("summary months unique").alias("check"), F.col("unique").alias("passed")),
            rf.select(F.lit("report months non-null").alias("check"), F.col("non_null").alias("passed")),
            rf.select(F.lit("report months unique").alias("check"), F.col("unique").alias("passed")),
            diff.select(F.lit("month sets equal").alias("check"), F.col("equal").alias("passed")),
        ]
    )
