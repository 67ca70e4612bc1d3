-- Balance and status per invoice id. Each ledger is reduced to one row per id before the joins,
-- which then reuse that partitioning and meet no hot key.
WITH billed AS (
    SELECT
        invoice_id,
        min(customer_id) AS customer_id,
        min(invoice_date) AS invoice_date,
        max(due_date) AS due_date,
        max(invoice_amount) AS invoice_amount
    FROM {invoices}
    GROUP BY ALL
),
received AS (
    SELECT invoice_id, sum(payment_amount) AS cash, max(payment_date) AS last_payment_date
    FROM {payments}
    GROUP BY ALL
),
corrected AS (
    SELECT invoice_id, sum(adjustment_amount) AS correction FROM {adjustments} GROUP BY ALL
)
SELECT
    invoice_id,
    customer_id,
    invoice_date,
    due_date,
    invoice_amount,
    zeroifnull(correction)::DECIMAL(18, 2) AS adjustment_amount,
    (invoice_amount + adjustment_amount)::DECIMAL(18, 2) AS net_amount_due,
    zeroifnull(cash)::DECIMAL(18, 2) AS paid_amount,
    (net_amount_due - paid_amount)::DECIMAL(18, 2) AS outstanding_amount,
    last_payment_date,
    CASE
        WHEN paid_amount = 0 THEN 'UNPAID'
        WHEN outstanding_amount > 0 THEN 'PARTIALLY_PAID'
        WHEN outstanding_amount = 0 THEN 'FULLY_RECONCILED'
        WHEN outstanding_amount < 0 THEN 'OVERPAID'
        ELSE 'REVIEW'
    END AS reconciliation_status
FROM billed
LEFT JOIN received USING (invoice_id)
LEFT JOIN corrected USING (invoice_id)
