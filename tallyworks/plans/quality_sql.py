"""DuckDB SQL for the data quality queries."""

from tallyworks import schemas
from tallyworks.operators.quality import LEDGER_KEYS, LEDGER_REFERENCES


def _column_profile_sql(ledger: str, field) -> str:
    column = f'"{field.name}"'
    text_expr, amount_expr, date_expr = (
        column if field.dataType == data_type else f"NULL::{data_type.simpleString()}"
        for data_type in (schemas.STRING, schemas.MONEY, schemas.DATE)
    )
    return f"""
        SELECT '{ledger}' AS ledger, '{field.name}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            sum(length({text_expr}))::BIGINT AS text_length, sum({amount_expr}) AS amount_total,
            min({date_expr}) AS first_date, max({date_expr}) AS last_date
        FROM {ledger}"""


LEDGER_PROFILE = " UNION ALL ".join(
    _column_profile_sql(ledger, field)
    for ledger, schema in schemas.LEDGERS.items()
    for field in schema
)

QUALITY_RULE_VIOLATIONS = """
    SELECT rule, 'invoices' AS ledger, invoice_id AS record_id, source_seq,
        invoice_date AS record_date, invoice_amount AS amount
    FROM (
        SELECT 'duplicate_invoice_rows' AS rule, * FROM invoices
        QUALIFY count(*) OVER (PARTITION BY invoice_id) > 1
        UNION ALL SELECT 'missing_invoice_customer_id', * FROM invoices WHERE customer_id IS NULL
        UNION ALL SELECT 'orphan_invoice_customer_refs', *
        FROM invoices ANTI JOIN customers USING (customer_id) WHERE customer_id IS NOT NULL
        UNION ALL SELECT 'invalid_invoice_due_dates', * FROM invoices WHERE due_date < invoice_date
    )
    UNION ALL
    SELECT rule, 'payments', payment_id, NULL, payment_date, payment_amount
    FROM (
        SELECT 'orphan_payment_invoice_refs' AS rule, *
        FROM payments ANTI JOIN invoices USING (invoice_id)
        UNION ALL SELECT 'nonpositive_payments', * FROM payments WHERE payment_amount <= 0
    )
    UNION ALL
    SELECT 'nonpositive_expenses', 'expenses', expense_id, NULL, expense_date, amount
    FROM expenses WHERE amount <= 0"""

MONTHLY_VIOLATIONS = f"""
    SELECT rule, date_trunc('month', record_date)::DATE AS month, count(*) AS violation_count
    FROM ({QUALITY_RULE_VIOLATIONS}) GROUP BY ALL"""

MONTHLY_DISTINCT_COUNTS = """
    SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'all') AS period, count(*) AS raw_rows,
        count(DISTINCT invoice_id) AS ids, count(DISTINCT customer_id) AS billed
    FROM invoices GROUP BY ROLLUP (strftime(invoice_date, '%Y-%m'))"""


def _key_check_sql(
    check_type: str, ledger: str, columns: list[str], violation_clause: str
) -> str:
    return f"""
        SELECT '{check_type}' AS check_type, '{ledger}.{"_".join(columns)}' AS subject,
            (SELECT count(*) FROM {ledger}) AS row_count, count(*) AS violating_rows,
            count(DISTINCT ({", ".join(columns)})) AS violating_values, count(*) = 0 AS passed
        FROM (SELECT * FROM {ledger} {violation_clause})"""


KEY_INTEGRITY_AUDIT = " UNION ALL ".join(
    [
        _key_check_sql(
            "unique",
            ledger,
            key,
            f"QUALIFY count(*) OVER (PARTITION BY {','.join(key)}) > 1",
        )
        for ledger, key in LEDGER_KEYS.items()
    ]
    + [
        _key_check_sql(
            "reference",
            ledger,
            [foreign_key],
            f"ANTI JOIN {parent} USING ({foreign_key})",
        )
        for ledger, foreign_key, parent in LEDGER_REFERENCES
    ]
)
