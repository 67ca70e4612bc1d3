-- Company-wide totals of the raw ledgers. The five sums are stacked and pivoted into one row.
WITH totals (figure, amount) AS (
    SELECT 'revenue', sum(invoice_amount) FROM {invoices}
    UNION ALL
    SELECT 'cash', sum(payment_amount) FROM {payments}
    UNION ALL
    SELECT 'owed', sum(if(outstanding_amount < 0, 0, outstanding_amount)) FROM {reconciliation}
    UNION ALL
    SELECT 'spend', sum(amount) FROM {expenses}
    UNION ALL
    SELECT 'budget', sum(budget_amount) FROM {budgets}
)
SELECT
    revenue::DECIMAL(18, 2) AS invoiced_revenue,
    cash::DECIMAL(18, 2) AS cash_collected,
    owed::DECIMAL(18, 2) AS outstanding_ar,
    spend::DECIMAL(18, 2) AS total_expenses,
    budget::DECIMAL(18, 2) AS total_budget,
    (spend - budget)::DECIMAL(18, 2) AS budget_variance_amount,
    try_divide((spend - budget)::DOUBLE, budget::DOUBLE) AS budget_variance_pct,
    try_divide(cash::DOUBLE, revenue::DOUBLE) AS collection_rate
FROM totals
PIVOT (max(amount) FOR figure IN ('revenue', 'cash', 'owed', 'spend', 'budget'))
