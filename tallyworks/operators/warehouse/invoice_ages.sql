-- Age and bucket of every reconciled invoice. An open one without a due date counts as oldest.
SELECT
    invoice_id,
    customer_id,
    due_date,
    outstanding_amount,
    datediff(coalesce(:report_date, current_date()), due_date) AS days_past_due,
    CASE
        WHEN outstanding_amount <= 0 THEN 'CLOSED'
        WHEN days_past_due <= 0 THEN 'CURRENT'
        WHEN days_past_due <= 30 THEN '1-30 DAYS'
        WHEN days_past_due <= 60 THEN '31-60 DAYS'
        WHEN days_past_due <= 90 THEN '61-90 DAYS'
        ELSE '90+ DAYS'
    END AS aging_bucket
FROM {reconciliation}
