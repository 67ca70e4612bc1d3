"""DuckDB SQL for the receivables queries."""

from tallyworks.plans.books_sql import with_ctes

AR_AGING = with_ctes(
    """
    SELECT * EXCLUDE (first_payment_date, last_payment_date, adjustment_count) FROM aged"""
)

AR_AGING_SUMMARY = with_ctes("""
    SELECT aging_bucket,
        list_position(['CURRENT', '1-30', '31-60', '61-90', '90+', 'REVIEW'], aging_bucket)
            AS sort_order,
        count(*) AS invoice_count, sum(outstanding_amount) AS outstanding_amount
    FROM aged WHERE outstanding_amount > 0.01 GROUP BY aging_bucket""")

CUSTOMER_AR_SUMMARY = with_ctes("""
    SELECT * EXCLUDE (signup_date),
        if(outstanding_ar > 0.01, overdue_ar / outstanding_ar, 0) AS overdue_share
    FROM (
        SELECT customer_id, count(*) AS invoice_count,
            coalesce(sum(invoice_amount), 0) AS invoice_value,
            coalesce(sum(net_amount_due), 0) AS net_amount_due,
            sum(paid_amount) AS paid_amount,
            coalesce(sum(positive_outstanding_amount), 0) AS outstanding_ar,
            coalesce(sum(credit_balance_amount), 0) AS credit_balance,
            sum(if(is_overdue, outstanding_amount, 0)) AS overdue_ar,
            count(*) FILTER (paid_late) AS late_paid_invoices,
            avg(days_to_last_payment) AS avg_days_to_last_payment
        FROM aged GROUP BY customer_id
    ) JOIN customers USING (customer_id)""")

FINANCIAL_KPIS = with_ctes("""
    SELECT max(as_of_date) AS as_of_date, count(*) AS trusted_invoice_count,
        count(*) FILTER (outstanding_amount > 0.01) AS open_invoice_count,
        count(*) FILTER (is_overdue) AS overdue_invoice_count,
        coalesce(sum(invoice_amount), 0) AS total_invoice_value,
        coalesce(sum(a.net_amount_due), 0) AS net_amount_due,
        coalesce(sum(paid_amount), 0) AS total_collections,
        coalesce(sum(positive_outstanding_amount), 0) AS gross_outstanding_ar,
        coalesce(sum(outstanding_amount) FILTER (is_overdue), 0) AS overdue_ar,
        coalesce(sum(credit_balance_amount), 0) AS customer_credit_balances,
        (SELECT coalesce(sum(payment_amount), 0) FROM unapplied) AS unapplied_cash,
        if(abs(sum(a.net_amount_due)) > 0.01,
            round(total_collections / sum(a.net_amount_due), 4), NULL) AS cash_coverage_ratio,
        if(gross_outstanding_ar > 0.01, round(overdue_ar / gross_outstanding_ar, 4), 0)
            AS overdue_ar_share,
        coalesce(round(avg(paid_late::INT) FILTER (payment_count > 0), 4), 0) AS late_payment_rate,
        round(avg(days_to_last_payment), 2) AS avg_days_to_last_payment,
        (SELECT coalesce(sum(amount), 0) FROM expenses) AS total_expense,
        (SELECT coalesce(sum(budget_amount), 0) FROM budgets) AS total_budget,
        (SELECT coalesce(sum(variance_amount), 0) FROM variances) AS total_budget_variance,
        (SELECT count(*) FROM variances WHERE budget_status = 'OVER_BUDGET')
            AS over_budget_department_months
    FROM aged a""")

MONTH_END_AR_HISTORY = with_ctes(
    """
    SELECT month_end,
        CASE WHEN due_date IS NULL THEN 'REVIEW'
            WHEN month_end - due_date > 90 THEN '90+'
            WHEN month_end - due_date > 60 THEN '61-90'
            WHEN month_end - due_date > 30 THEN '31-60'
            WHEN month_end > due_date THEN '1-30'
            ELSE 'CURRENT' END AS aging_bucket,
        count(*) AS invoice_count, sum(balance) AS outstanding_amount
    FROM snapshots WHERE balance > 0.01 GROUP BY ALL""",
    month_ends="""
        SELECT DISTINCT last_day(
            unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))
        ) AS month_end FROM trusted""",
    movements="""
        SELECT invoice_id, payment_date AS booked, -payment_amount AS change FROM payments
        UNION ALL SELECT invoice_id, adjustment_date, adjustment_amount FROM adjustments""",
    snapshots="""
        SELECT month_end, t.invoice_id, due_date,
            invoice_amount + coalesce(sum(change), 0) AS balance
        FROM trusted t JOIN month_ends ON invoice_date <= month_end
        LEFT JOIN movements m ON m.invoice_id = t.invoice_id AND booked <= month_end
        GROUP BY month_end, t.invoice_id, due_date, invoice_amount""",
)

MONTHLY_COLLECTION_RATE = with_ctes("""
    SELECT date_trunc('month', booked)::DATE AS month,
        coalesce(sum(billed), 0) AS invoiced_revenue, coalesce(sum(received), 0) AS cash_collected,
        cash_collected / nullif(invoiced_revenue, 0) AS collection_rate
    FROM (
        SELECT invoice_date AS booked, invoice_amount AS billed, NULL AS received FROM first_rows
        UNION ALL SELECT payment_date, NULL, payment_amount FROM payments
    ) GROUP BY 1""")
