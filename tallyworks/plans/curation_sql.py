"""DuckDB reference SQL for the curation and reconciliation queries."""

from tallyworks.plans.books_sql import with_ctes

DEDUP_INVOICES = with_ctes("""
    SELECT * FROM first_rows
    JOIN (SELECT invoice_id, count(*) - 1 AS duplicate_count FROM invoices GROUP BY 1)
    USING (invoice_id)""")

DUPLICATE_EVIDENCE = with_ctes(
    "SELECT * FROM invoices ANTI JOIN first_rows USING (source_seq)"
)

QUARANTINE_INVOICES = with_ctes("""
    SELECT *,
        if(customer_id IS NULL, 'missing_customer_id', 'unknown_customer_id') AS quarantine_reason
    FROM first_rows ANTI JOIN customers USING (customer_id)""")

TRUSTED_INVOICES = with_ctes("SELECT * FROM trusted")

DUE_DATE_REPAIRS = with_ctes("""
    SELECT invoice_id, t.customer_id, t.invoice_date, f.due_date AS source_due_date,
        payment_terms_days, t.due_date
    FROM trusted t JOIN first_rows f USING (invoice_id) WHERE due_date_repaired""")

INVOICES_WITH_CUSTOMERS = (
    "SELECT * FROM invoices LEFT JOIN customers USING (customer_id)"
)

UNAPPLIED_PAYMENTS = with_ctes("SELECT * FROM unapplied")

ORPHAN_ADJUSTMENTS = with_ctes("SELECT * FROM orphans")

PAYMENT_SUMMARY = with_ctes(
    "SELECT * FROM payment_totals SEMI JOIN trusted USING (invoice_id)"
)

ADJUSTMENT_SUMMARY = with_ctes("""
    SELECT * FROM adjustment_totals SEMI JOIN trusted USING (invoice_id)""")

INVOICE_RECONCILIATION = with_ctes("SELECT * FROM reconciled")

UNAPPLIED_CASH_CANDIDATES = with_ctes("""
    SELECT payment_id, customer_id, payment_date, payment_amount, candidate_count,
        if(candidate_count = 1, candidate, NULL) AS suggested_invoice_id
    FROM unapplied u, LATERAL (
        SELECT count(*) AS candidate_count, min(r.invoice_id) AS candidate FROM reconciled r
        WHERE r.customer_id = u.customer_id AND outstanding_amount > 0.01
            AND abs(outstanding_amount - u.payment_amount) <= 0.01
    )""")
