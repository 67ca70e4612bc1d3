"""DuckDB SQL equivalents of the job outputs that do not depend on a fitted model."""

from tallyworks.operators.quality import RULES
from tallyworks.operators.roll_forward import ADJUSTMENT_TYPES
from tallyworks.plans.books_sql import with_ctes
from tallyworks.plans.quality_sql import QUALITY_RULE_VIOLATIONS

_RULE_COUNTS = ", ".join(
    f"count(*) FILTER (rule = '{rule}') AS {rule}" for rule in RULES
)

VALIDATION_REPORT = f"""
    SELECT {_RULE_COUNTS}, count(*) AS total_detected_issues FROM ({QUALITY_RULE_VIOLATIONS})"""

CURATION_SUMMARY = with_ctes("""
    SELECT (SELECT count(*) FROM invoices) AS raw_invoice_rows,
        (SELECT count(DISTINCT invoice_id) FROM invoices) AS unique_invoice_ids,
        (SELECT count(*) - count(DISTINCT invoice_id) FROM invoices) AS duplicate_rows_removed,
        (SELECT count(*) FROM first_rows ANTI JOIN customers USING (customer_id))
            AS invoices_quarantined,
        (SELECT count(*) FROM trusted WHERE due_date_repaired) AS due_dates_repaired,
        (SELECT count(*) FROM unapplied) AS unapplied_payments,
        (SELECT count(*) FROM orphans) AS orphan_adjustments,
        (SELECT count(*) FROM trusted) AS trusted_invoice_rows,
        count(*) AS reconciliation_rows,
        count(*) FILTER (reconciliation_status = 'PAID') AS reconciled_paid,
        count(*) FILTER (reconciliation_status = 'PARTIALLY_PAID') AS reconciled_partial,
        count(*) FILTER (reconciliation_status = 'UNPAID') AS reconciled_unpaid,
        count(*) FILTER (reconciliation_status = 'OVERPAID') AS reconciled_overpaid,
        coalesce(sum(invoice_amount), 0) AS total_invoice_value,
        coalesce(sum(paid_amount), 0) AS total_paid_value,
        coalesce(sum(outstanding_amount), 0) AS total_outstanding_value,
        (SELECT coalesce(sum(payment_amount), 0) FROM unapplied) AS unapplied_cash_value
    FROM reconciled""")

# Maps each saved table to (amount column, SQL relation).
_CURATED_TABLES = {
    "customers_clean": (None, "customers"),
    "expenses_clean": ("amount", "expenses"),
    "budgets_clean": ("budget_amount", "budgets"),
    "invoices_clean": ("invoice_amount", "trusted"),
    "duplicate_invoice_rows": (
        "invoice_amount",
        "(FROM invoices EXCEPT ALL FROM first_rows)",
    ),
    "quarantined_invoices": (
        "invoice_amount",
        "first_rows ANTI JOIN trusted USING (invoice_id)",
    ),
    "payments_clean": ("payment_amount", "(FROM payments EXCEPT ALL FROM unapplied)"),
    "unapplied_payments": ("payment_amount", "unapplied"),
    "adjustments_clean": (
        "adjustment_amount",
        "(FROM adjustments EXCEPT ALL FROM orphans)",
    ),
    "orphan_adjustments": ("adjustment_amount", "orphans"),
    "invoice_reconciliation": ("outstanding_amount", "reconciled"),
}
_ANALYTICS_TABLES = {
    "invoice_analytics": ("positive_outstanding_amount", "aged"),
    "ar_aging_summary": (
        "owed",
        """(SELECT sum(outstanding_amount) AS owed FROM aged
            WHERE outstanding_amount > 0.01 GROUP BY aging_bucket)""",
    ),
    "customer_ar_summary": (
        "owed",
        "(SELECT sum(positive_outstanding_amount) AS owed FROM aged GROUP BY customer_id)",
    ),
    "budget_variance": ("variance_amount", "variances"),
}


def _control_totals_sql(tables: dict[str, tuple[str | None, str]]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{name}' AS table_name, count(*) AS row_count,
            {f"coalesce(sum({amount_col}), 0)" if amount_col else "NULL"} AS amount_total
        FROM {relation}""" for name, (amount_col, relation) in tables.items())


CONTROL_TOTALS = with_ctes(
    _control_totals_sql({**_CURATED_TABLES, **_ANALYTICS_TABLES})
)

CURATED_ROW_COUNTS = with_ctes(f"""
    SELECT table_name, row_count FROM ({_control_totals_sql(_CURATED_TABLES)})""")

# Scored open invoices, excluding the two model output columns.
OPEN_INVOICE_HISTORY = with_ctes("""
    SELECT a.invoice_id, a.customer_id, a.due_date, outstanding_amount,
        count(late_30_days) AS prior_invoice_count,
        coalesce(avg(late_30_days), 0) AS prior_late_rate
    FROM aged a LEFT JOIN labelled l ON l.customer_id = a.customer_id
        AND (l.invoice_date, l.invoice_id) < (a.invoice_date, a.invoice_id)
    WHERE outstanding_amount > 0.01 AND a.due_date > as_of_date - 30 GROUP BY ALL""")

_WAREHOUSE_BALANCES = """
    SELECT i.*, coalesce(a.adjustment_amount, 0) AS adjustment_amount,
        invoice_amount + coalesce(a.adjustment_amount, 0) AS net_amount_due,
        coalesce(p.paid_amount, 0) AS paid_amount,
        net_amount_due - coalesce(p.paid_amount, 0) AS outstanding_amount, last_payment_date,
        if(coalesce(p.paid_amount, 0) = 0, 'UNPAID', coalesce(
            ['OVERPAID', 'FULLY_RECONCILED', 'PARTIALLY_PAID'][sign(outstanding_amount) + 2],
            'REVIEW'
        )) AS reconciliation_status
    FROM (
        SELECT invoice_id, min(COLUMNS('customer_id|invoice_date')),
            max(COLUMNS('due_date|invoice_amount'))
        FROM invoices GROUP BY invoice_id
    ) i
    LEFT JOIN payment_totals p USING (invoice_id)
    LEFT JOIN adjustment_totals a USING (invoice_id)"""

WAREHOUSE_RECONCILIATION = with_ctes(_WAREHOUSE_BALANCES)

WAREHOUSE_AGING = with_ctes(
    """
    SELECT invoice_id, customer_id, due_date, outstanding_amount,
        (DATE '2026-01-15' - due_date)::INT AS days_past_due,
        CASE WHEN outstanding_amount <= 0 THEN 'CLOSED'
            WHEN due_date IS NULL OR days_past_due > 90 THEN '90+ DAYS'
            WHEN days_past_due > 60 THEN '61-90 DAYS'
            WHEN days_past_due > 30 THEN '31-60 DAYS'
            WHEN days_past_due > 0 THEN '1-30 DAYS'
            ELSE 'CURRENT' END AS aging_bucket
    FROM balances""",
    balances=_WAREHOUSE_BALANCES,
)

WAREHOUSE_TOTALS = with_ctes(
    """
    SELECT *, total_expenses - total_budget AS budget_variance_amount,
        budget_variance_amount / nullif(total_budget, 0) AS budget_variance_pct,
        cash_collected / nullif(invoiced_revenue, 0) AS collection_rate
    FROM (
        SELECT (SELECT sum(invoice_amount) FROM invoices) AS invoiced_revenue,
            (SELECT sum(payment_amount) FROM payments) AS cash_collected,
            (SELECT sum(if(outstanding_amount < 0, 0, outstanding_amount)) FROM balances)
                AS outstanding_ar,
            (SELECT sum(amount) FROM expenses) AS total_expenses,
            (SELECT sum(budget_amount) FROM budgets) AS total_budget
    )""",
    balances=_WAREHOUSE_BALANCES,
)

_ADJUSTMENT_SUMS = ", ".join(
    f"coalesce(sum(adjustment_amount) FILTER (adjustment_type = '{kind}'), 0) AS {kind}_amount"
    for kind in ADJUSTMENT_TYPES
)

RECEIVABLES_ROLL_FORWARD = with_ctes(
    """
    SELECT * EXCLUDE (adjusted),
        adjusted - credit_amount - refund_amount - write_off_amount - reversal_amount
            AS other_adjustment_amount,
        sum(invoiced_amount + adjusted - paid_amount)
            OVER (PARTITION BY customer_id ORDER BY month) AS closing_balance,
        closing_balance - invoiced_amount - adjusted + paid_amount AS opening_balance
    FROM monthly""",
    entries="""
        SELECT customer_id, booked, NULL::DECIMAL(18, 2) AS invoice_amount, payment_amount,
            adjustment_type, adjustment_amount
        FROM postings JOIN trusted USING (invoice_id)
        UNION ALL
        SELECT customer_id, invoice_date, invoice_amount, NULL, NULL, NULL FROM trusted""",
    monthly=f"""
        SELECT customer_id, date_trunc('month', booked)::DATE AS month,
            coalesce(sum(invoice_amount), 0) AS invoiced_amount, {_ADJUSTMENT_SUMS},
            coalesce(sum(adjustment_amount), 0) AS adjusted,
            coalesce(sum(payment_amount), 0) AS paid_amount
        FROM entries GROUP BY ALL""",
)


def expected_collections(as_of: str) -> str:
    """Build the query for the expected collections schedule.

    ``as_of`` is a SQL date expression evaluated over the trusted invoices.
    """
    return with_ctes(
        """
        SELECT invoice_id, customer_id, o.age_weeks, open_balance, o.horizon, week,
            coalesce(rate, 0) AS collection_rate,
            open_balance * collection_rate AS expected_collections
        FROM ahead o
        LEFT JOIN rates r ON r.age_weeks IS NOT DISTINCT FROM o.age_weeks AND r.horizon = o.horizon
        WHERE k = 0""",
        days=f"""
            SELECT k, (today - 7 * k::INT) AS day
            FROM (SELECT {as_of} AS today, min(invoice_date) AS start FROM trusted),
                generate_series(0, (today - start) // 7) weeks(k)""",
        observations="""
            SELECT k, day, t.invoice_id, customer_id,
                if(day - due_date > 91, 13, floor((day - due_date) / 7))::INT AS age_weeks,
                invoice_amount + coalesce(sum(adjustment_amount), 0)
                    - coalesce(sum(payment_amount), 0) AS open_balance
            FROM trusted t JOIN days ON invoice_date <= day
            LEFT JOIN postings p ON p.invoice_id = t.invoice_id AND booked <= day
            GROUP BY k, day, t.invoice_id, customer_id, due_date, invoice_amount
            HAVING open_balance > 0.01""",
        ahead="""
            SELECT o.*, h::INT AS horizon, date_trunc('week', day)::DATE + 7 * h::INT AS week
            FROM observations o, generate_series(1, 8) weeks(h)""",
        rates="""
            SELECT age_weeks, horizon, greatest(sum(received) / sum(open_balance), 0) AS rate
            FROM ahead LEFT JOIN (
                SELECT invoice_id, date_trunc('week', payment_date)::DATE AS week,
                    sum(payment_amount) AS received
                FROM payments GROUP BY ALL
            ) USING (invoice_id, week)
            WHERE k >= 9 GROUP BY ALL""",
    )


EXPECTED_COLLECTIONS = expected_collections("max(invoice_date)")
