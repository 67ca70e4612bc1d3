"""Data quality checks that report violations in the raw ledgers without modifying them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import month_start, year_month
from tallyworks.functions.numbers import count_or_zero
from tallyworks.operators.curation import is_due_before_issue
from tallyworks.operators.frames import salted_join, side_by_side, skew_join, stack

DUPLICATE_INVOICE = "duplicate_invoice_rows"
MISSING_CUSTOMER = "missing_invoice_customer_id"
UNKNOWN_CUSTOMER = "orphan_invoice_customer_refs"
INVALID_DUE_DATE = "invalid_invoice_due_dates"
UNKNOWN_INVOICE = "orphan_payment_invoice_refs"
NONPOSITIVE_PAYMENT = "nonpositive_payments"
NONPOSITIVE_EXPENSE = "nonpositive_expenses"

RULES = (
    DUPLICATE_INVOICE,
    MISSING_CUSTOMER,
    UNKNOWN_CUSTOMER,
    INVALID_DUE_DATE,
    UNKNOWN_INVOICE,
    NONPOSITIVE_PAYMENT,
    NONPOSITIVE_EXPENSE,
)

# The ID, date and amount columns that analysts use to look up a record in each ledger.
_RECORD_COLUMNS = {
    "invoices": ("invoice_id", "invoice_date", "invoice_amount"),
    "payments": ("payment_id", "payment_date", "payment_amount"),
    "expenses": ("expense_id", "expense_date", "amount"),
}

# The primary key of each ledger, and the foreign keys as (ledger, column, target).
LEDGER_KEYS = {
    "customers": ["customer_id"],
    "invoices": ["invoice_id"],
    "payments": ["payment_id"],
    "adjustments": ["adjustment_id"],
    "expenses": ["expense_id"],
    "budgets": ["department", "month"],
}
LEDGER_REFERENCES = (
    ("invoices", "customer_id", "customers"),
    ("payments", "customer_id", "customers"),
    ("payments", "invoice_id", "invoices"),
    ("adjustments", "invoice_id", "invoices"),
)

# 2**14 registers give the HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def validation_report(
    customers: DataFrame, invoices: DataFrame, payments: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return a single row with the violation count for each rule and the overall total.

    Only per-ID counts are shuffled, and the two invoice ID rules share one shuffle.
    """
    invoice_rows = F.col("invoice_rows")
    payment_rows = F.col("payment_rows")
    invoice_ids_df = stack(
        [
            invoices.select("invoice_id", F.lit(True).alias("is_invoice")),
            payments.select("invoice_id", F.lit(False).alias("is_invoice")),
        ]
    )
    id_counts_df = invoice_ids_df.groupBy("invoice_id").agg(
        F.count_if("is_invoice").alias("invoice_rows"),
        F.count_if(~F.col("is_invoice")).alias("payment_rows"),
    )
    is_orphan = F.isnull("invoice_id") | (invoice_rows == 0)
    per_customer_df = (
        invoices.filter(F.isnotnull("customer_id")).groupBy("customer_id").count()
    )
    counts_df = side_by_side(
        id_counts_df.agg(
            F.sum(F.when(invoice_rows > 1, invoice_rows)).alias(DUPLICATE_INVOICE),
            F.sum(F.when(is_orphan, payment_rows)).alias(UNKNOWN_INVOICE),
        ),
        per_customer_df.join(customers, "customer_id", "left_anti").agg(
            F.sum("count").alias(UNKNOWN_CUSTOMER)
        ),
        invoices.agg(
            F.count_if(F.isnull("customer_id")).alias(MISSING_CUSTOMER),
            F.count_if(is_due_before_issue()).alias(INVALID_DUE_DATE),
        ),
        payments.agg(
            F.count_if(F.col("payment_amount") <= 0).alias(NONPOSITIVE_PAYMENT)
        ),
        expenses.agg(F.count_if(F.col("amount") <= 0).alias(NONPOSITIVE_EXPENSE)),
    )
    return counts_df.select(
        *[count_or_zero(rule).alias(rule) for rule in RULES]
    ).withColumn("total_detected_issues", sum(F.col(rule) for rule in RULES))


def rule_violations(
    customers: DataFrame, invoices: DataFrame, payments: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return one row per raw record and violated rule."""
    id_counts_df = invoices.groupBy("invoice_id").count()
    duplicates_df = skew_join(
        invoices, id_counts_df.filter(F.col("count") > 1), ["invoice_id"], "left_semi"
    )
    orphans_df = salted_join(
        payments, id_counts_df.drop("count"), "invoice_id", "left_anti"
    )
    return stack(
        [
            _build_violation_rows(DUPLICATE_INVOICE, "invoices", duplicates_df),
            _build_violation_rows(UNKNOWN_INVOICE, "payments", orphans_df),
            standalone_violations(customers, invoices, payments, expenses),
        ]
    )


def standalone_violations(
    customers: DataFrame, invoices: DataFrame, payments: DataFrame, expenses: DataFrame
) -> DataFrame:
    """Return violations of the five rules that do not depend on other invoices."""
    with_customer_df = invoices.filter(F.isnotnull("customer_id"))
    orphans_df = skew_join(
        with_customer_df, customers.select("customer_id"), ["customer_id"], "left_anti"
    )
    return stack(
        [
            _build_violation_rows(
                MISSING_CUSTOMER, "invoices", invoices.filter(F.isnull("customer_id"))
            ),
            _build_violation_rows(UNKNOWN_CUSTOMER, "invoices", orphans_df),
            _build_violation_rows(
                INVALID_DUE_DATE, "invoices", invoices.filter(is_due_before_issue())
            ),
            _build_violation_rows(
                NONPOSITIVE_PAYMENT, "payments", payments.filter("payment_amount <= 0")
            ),
            _build_violation_rows(
                NONPOSITIVE_EXPENSE, "expenses", expenses.filter("amount <= 0")
            ),
        ]
    )


def audit_keys(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Check key uniqueness and referential integrity, returning one row per check."""
    checks = [
        _check_uniqueness(tables[name], name, columns)
        for name, columns in primary_keys.items()
    ]
    checks += [
        _check_referential_integrity(tables[name], name, column, tables[target])
        for name, column, target in foreign_keys
    ]
    return stack(checks).withColumn("passed", F.col("violating_rows") == 0)


def approx_monthly_volumes(invoices: DataFrame) -> DataFrame:
    """Count raw invoice rows and estimate distinct invoices and customers, per month and overall.

    Only fixed-size sketches are shuffled, and the overall row merges the monthly sketches.
    """
    monthly_df = invoices.groupBy(month_start("invoice_date").alias("month")).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("invoice_id", _SKETCH_BITS).alias("ids"),
        F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("customers"),
    )
    overall_df = monthly_df.agg(
        F.lit("all").alias("period"),
        F.sum("rows").alias("rows"),
        F.hll_union_agg("ids").alias("ids"),
        F.hll_union_agg("customers").alias("customers"),
    )
    return stack(
        [monthly_df.withColumn("period", year_month("month")), overall_df]
    ).select(
        "period",
        count_or_zero("rows").alias("raw_invoice_rows"),
        F.hll_sketch_estimate("ids").alias("approx_invoice_ids"),
        F.hll_sketch_estimate("customers").alias("approx_customers"),
    )


def _build_violation_rows(rule: str, ledger: str, df: DataFrame) -> DataFrame:
    id_col, date_col, amount_col = _RECORD_COLUMNS[ledger]
    source_seq = (
        F.col("source_seq") if ledger == "invoices" else F.lit(None).cast("long")
    )
    return df.select(
        F.lit(rule).alias("rule"),
        F.lit(ledger).alias("ledger"),
        F.col(id_col).alias("record_id"),
        source_seq.alias("source_seq"),
        F.col(date_col).alias("record_date"),
        F.col(amount_col).alias("amount"),
    )


def _check_uniqueness(
    df: DataFrame, table_name: str, key_cols: Sequence[str]
) -> DataFrame:
    subject = f"{table_name}.{'_'.join(key_cols)}"
    key_counts_df = df.groupBy(*key_cols).count()
    return _summarise_check(
        key_counts_df, "unique", subject, key_cols[0], F.col("count") > 1
    )


def _check_referential_integrity(
    df: DataFrame, table_name: str, key_col: str, target_df: DataFrame
) -> DataFrame:
    """Count orphan foreign keys using a union, so duplicate target keys cause no join fan-out."""
    references_df = df.select(key_col, F.lit(True).alias("is_use"))
    combined_df = references_df.union(target_df.select(key_col, F.lit(False)))
    key_counts_df = combined_df.groupBy(key_col).agg(
        F.count_if("is_use").alias("count"), F.bool_and("is_use").alias("is_unknown")
    )
    is_orphan = (F.col("count") > 0) & (F.col("is_unknown") | F.isnull(key_col))
    return _summarise_check(
        key_counts_df, "reference", f"{table_name}.{key_col}", key_col, is_orphan
    )


def _summarise_check(
    counts_df: DataFrame,
    check_type: str,
    subject: str,
    key_col: str,
    is_violation: Column,
) -> DataFrame:
    return counts_df.agg(
        F.lit(check_type).alias("check_type"),
        F.lit(subject).alias("subject"),
        count_or_zero(F.sum("count")).alias("row_count"),
        count_or_zero(F.sum(F.when(is_violation, F.col("count")))).alias(
            "violating_rows"
        ),
        F.count_if(is_violation & F.isnotnull(key_col)).alias("violating_values"),
    )
