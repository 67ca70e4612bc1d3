"""DuckDB CTEs for the derived tables, shared by the ``*_sql`` modules.

These are reference queries for validation only. They use global windows, cross joins and
built-in medians, which are easy to verify but do not scale.
"""

import re

SHARED_CTES = {
    "first_rows": """
        SELECT * FROM invoices
        QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY source_seq) = 1""",
    "trusted": """
        SELECT
            i.* REPLACE (
                if(due_date < invoice_date, invoice_date + payment_terms_days, due_date) AS due_date
            ),
            payment_terms_days,
            coalesce(i.due_date < invoice_date, false) AS due_date_repaired
        FROM first_rows i JOIN customers USING (customer_id)""",
    "unapplied": "SELECT * FROM payments ANTI JOIN trusted USING (invoice_id)",
    "orphans": "SELECT * FROM adjustments ANTI JOIN trusted USING (invoice_id)",
    "payment_totals": """
        SELECT invoice_id, coalesce(sum(payment_amount), 0) AS paid_amount,
            count(*) AS payment_count, min(payment_date) AS first_payment_date,
            max(payment_date) AS last_payment_date
        FROM payments GROUP BY invoice_id""",
    "adjustment_totals": """
        SELECT invoice_id, coalesce(sum(adjustment_amount), 0) AS adjustment_amount,
            count(*) AS adjustment_count
        FROM adjustments GROUP BY invoice_id""",
    "postings": """
        SELECT invoice_id, payment_date AS booked, payment_date, payment_amount,
            NULL::VARCHAR AS adjustment_type, NULL::DECIMAL(18, 2) AS adjustment_amount
        FROM payments
        UNION ALL
        SELECT invoice_id, adjustment_date, NULL, NULL, adjustment_type, adjustment_amount
        FROM adjustments""",
    "posted": """
        SELECT invoice_id, customer_id, invoice_date, due_date, invoice_amount,
            coalesce(paid_amount, 0) AS paid_amount, coalesce(payment_count, 0) AS payment_count,
            first_payment_date, last_payment_date,
            coalesce(adjustment_amount, 0) AS adjustment_amount,
            coalesce(adjustment_count, 0) AS adjustment_count
        FROM trusted
        LEFT JOIN payment_totals USING (invoice_id)
        LEFT JOIN adjustment_totals USING (invoice_id)""",
    "reconciled": """
        SELECT *,
            invoice_amount + adjustment_amount AS net_amount_due,
            net_amount_due - paid_amount AS outstanding_amount,
            CASE WHEN outstanding_amount IS NULL THEN 'REVIEW'
                WHEN outstanding_amount < -0.01 THEN 'OVERPAID'
                WHEN outstanding_amount <= 0.01 THEN 'PAID'
                WHEN paid_amount > 0.01 THEN 'PARTIALLY_PAID'
                ELSE 'UNPAID' END AS reconciliation_status,
            (last_payment_date - invoice_date)::INT AS days_to_last_payment,
            coalesce(last_payment_date > due_date, false) AS paid_late
        FROM posted""",
    "aged": """
        SELECT *,
            if(outstanding_amount < 0, 0, outstanding_amount) AS positive_outstanding_amount,
            positive_outstanding_amount - outstanding_amount AS credit_balance_amount,
            if(outstanding_amount > 0.01, (as_of_date - due_date)::INT, NULL) AS days_past_due,
            CASE WHEN outstanding_amount <= 0.01 THEN 'CLOSED_OR_CREDIT'
                WHEN days_past_due > 90 THEN '90+'
                WHEN days_past_due > 60 THEN '61-90'
                WHEN days_past_due > 30 THEN '31-60'
                WHEN days_past_due > 0 THEN '1-30'
                WHEN days_past_due <= 0 THEN 'CURRENT'
                ELSE 'REVIEW' END AS aging_bucket,
            coalesce(days_past_due > 0, false) AS is_overdue
        FROM reconciled, (SELECT max(invoice_date) AS as_of_date FROM reconciled)""",
    "spend_by_month": """
        SELECT department, date_trunc('month', expense_date)::DATE AS month,
            count(*) AS expense_count, coalesce(sum(amount), 0) AS actual_expense
        FROM expenses WHERE department IS NOT NULL GROUP BY ALL""",
    "variances": """
        SELECT department, month, budget_amount,
            coalesce(s.actual_expense, 0) AS actual_expense,
            coalesce(s.actual_expense, 0) - budget_amount AS variance_amount,
            if(abs(budget_amount) > 0.01, variance_amount / budget_amount, NULL) AS variance_pct,
            if(variance_amount > 0.01, 'OVER_BUDGET', 'AT_OR_UNDER_BUDGET') AS budget_status,
            department || '|' || strftime(month, '%Y-%m') AS budget_key
        FROM budgets LEFT JOIN spend_by_month s USING (department, month)""",
    "labelled": """
        SELECT invoice_id, customer_id, invoice_date, due_date, invoice_amount,
            if(last_payment_date > due_date + 30 OR outstanding_amount > 0.01, 1, 0) AS late_30_days
        FROM aged WHERE due_date <= as_of_date - 30 AND net_amount_due > 0.01""",
    "modeling": """
        SELECT invoice_id, customer_id, invoice_date, late_30_days, invoice_amount,
            payment_terms_days,
            if(invoice_date < signup_date, 0, invoice_date - signup_date)::INT
                AS customer_tenure_days,
            count(*) OVER earlier AS prior_invoice_count,
            coalesce(sum(late_30_days) OVER earlier / count(*) OVER earlier, 0) AS prior_late_rate,
            month(invoice_date)::INT AS invoice_month,
            credit_rating, customer_size, industry, region
        FROM labelled JOIN customers USING (customer_id)
        WINDOW earlier AS (
            PARTITION BY customer_id ORDER BY invoice_date, invoice_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )""",
    "divided": """
        SELECT *, if(invoice_date <= cutoff_date, 'train', 'test') AS split
        FROM modeling, (
            SELECT dates[least(greatest(len(dates) * 4 // 5, 1), len(dates) - 1)] AS cutoff_date
            FROM (SELECT list_sort(list(DISTINCT invoice_date)) AS dates FROM labelled)
        )""",
    "risks": """
        SELECT invoice_id, customer_id, invoice_date, late_30_days, invoice_amount,
            prior_late_rate AS selected_risk_probability,
            0.35::DOUBLE AS priority_threshold,
            if(prior_late_rate >= 0.35, 'PRIORITY_REVIEW', 'STANDARD') AS collection_priority,
            ((rank() OVER upward + count(*) OVER upward) * 1000000 + count(*) OVER ())
                // (2 * count(*) OVER ()) / 1e6 AS risk_percentile
        FROM divided WHERE split = 'test' WINDOW upward AS (ORDER BY prior_late_rate)""",
    "scorable": "SELECT *, (amount * 100)::BIGINT AS cents FROM expenses WHERE amount > 0",
    "peer_groups": """
        SELECT peer_type, peer, count(*) AS expense_count,
            median(cents::DOUBLE) / 100 AS median_amount,
            coalesce(
                nullif(mad(cents::DOUBLE), 0),
                (SELECT nullif(mad(cents::DOUBLE), 0) FROM scorable),
                100
            ) / 100 AS mad,
            mad(cents::DOUBLE) = 0 AS mad_replaced
        FROM (
            SELECT 'vendor' AS peer_type, vendor AS peer, cents FROM scorable
            UNION ALL SELECT 'category', expense_category, cents FROM scorable
            UNION ALL SELECT 'department', department, cents FROM scorable
        ) WHERE peer IS NOT NULL GROUP BY peer_type, peer""",
    "compared": """
        SELECT e.* EXCLUDE (cents), ln(1 + amount::DOUBLE) AS log_amount,
            v.median_amount AS vendor_median_amount,
            c.median_amount AS category_median_amount,
            d.median_amount AS department_median_amount,
            0.6745 * (amount - v.median_amount) / (v.mad + 1e-9) AS vendor_robust_z,
            0.6745 * (amount - c.median_amount) / (c.mad + 1e-9) AS category_robust_z,
            0.6745 * (amount - d.median_amount) / (d.mad + 1e-9) AS department_robust_z,
            amount / (v.median_amount + 1e-9) AS vendor_ratio,
            amount / (c.median_amount + 1e-9) AS category_ratio,
            amount / (d.median_amount + 1e-9) AS department_ratio,
            greatest(vendor_robust_z, category_robust_z, department_robust_z) AS strongest,
            round(if(strongest < 0, 0, strongest), 9) AS robust_signal,
            round(coalesce(vendor_ratio, 0), 6) AS isolation_score
        FROM scorable e
        LEFT JOIN peer_groups v ON v.peer_type = 'vendor' AND v.peer = vendor
        LEFT JOIN peer_groups c ON c.peer_type = 'category' AND c.peer = expense_category
        LEFT JOIN peer_groups d ON d.peer_type = 'department' AND d.peer = department""",
    "blended": """
        SELECT *,
            rank() OVER by_signal + count(*) OVER by_signal AS signal_ranks,
            rank() OVER by_score + count(*) OVER by_score AS score_ranks,
            if(robust_signal IS NULL, NULL, count(robust_signal) OVER ())::HUGEINT AS signals,
            (count(*) OVER ())::HUGEINT AS scores,
            signal_ranks / 2 / signals AS robust_signal_percentile,
            score_ranks / 2 / scores AS isolation_percentile,
            (650000 * score_ranks * signals + 350000 * signal_ranks * scores + signals * scores)
                // (2 * signals * scores) AS millionths
        FROM compared
        WINDOW by_signal AS (ORDER BY robust_signal NULLS LAST),
            by_score AS (ORDER BY isolation_score)""",
    "reviewed": """
        SELECT *, millionths / 1e6 AS expense_risk_score,
            coalesce(millionths * 100 >= cutoff, false) AS review_flag,
            nullif(concat_ws('; ',
                if(vendor_ratio >= 4, printf('%.1fx vendor median', vendor_ratio), NULL),
                if(category_ratio >= 4, printf('%.1fx category median', category_ratio), NULL),
                if(department_ratio >= 4, printf('%.1fx department median', department_ratio), NULL)
            ), '') AS ratio_reasons,
            if(isolation_percentile >= 0.99,
                concat_ws('; ', ratio_reasons, 'top 1% multivariate anomaly score'),
                coalesce(ratio_reasons, 'unusual peer-group pattern')) AS review_reason
        FROM blended, (
            SELECT round(quantile_cont(millionths::DOUBLE, 0.99) * 100)::BIGINT AS cutoff
            FROM blended
        )""",
    "expense_facts": """
        SELECT expense_id, e.expense_date, e.department, e.vendor, e.expense_category, e.amount,
            expense_risk_score, coalesce(review_flag, false) AS review_flag, review_reason,
            vendor_ratio, category_ratio, department_ratio
        FROM expenses e LEFT JOIN reviewed USING (expense_id)""",
    "cash_weeks": """
        SELECT date_trunc('week', booked)::DATE AS week,
            coalesce(sum(received), 0) AS collections, coalesce(sum(spent), 0) AS expenses
        FROM (
            SELECT payment_date AS booked, payment_amount AS received, NULL AS spent
            FROM payments SEMI JOIN trusted USING (invoice_id)
            UNION ALL SELECT expense_date, NULL, amount FROM expenses
        ) GROUP BY 1""",
    "all_weeks": """
        SELECT week, coalesce(c.collections, 0) AS collections, coalesce(c.expenses, 0) AS expenses
        FROM (
            SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
            FROM cash_weeks
        ) LEFT JOIN cash_weeks c USING (week)""",
    "cash_series": """
        SELECT 'collections' AS target, week, collections AS actual FROM all_weeks
        UNION ALL SELECT 'expenses', week, w.expenses FROM all_weeks w""",
    "baseline_paths": """
        SELECT target, max(week) AS week, 0 AS horizon,
            list((actual * 100)::DOUBLE ORDER BY week DESC)[1:4] AS cents
        FROM cash_series GROUP BY target
        UNION ALL
        SELECT target, week + 7, horizon + 1, [greatest(list_avg(cents), 0)] || cents[1:3]
        FROM baseline_paths WHERE horizon < 8""",
    "outlook": """
        SELECT week,
            max(round(cents[1])::BIGINT * 0.01) FILTER (target = 'collections')
                AS forecast_collections,
            max(round(cents[1])::BIGINT * 0.01) FILTER (target = 'expenses') AS forecast_expenses,
            forecast_collections - forecast_expenses AS forecast_net_cash_flow
        FROM baseline_paths WHERE horizon > 0 GROUP BY week""",
}


def with_ctes(query: str, **extra_ctes: str) -> str:
    """Prepend the shared and query-specific CTEs that ``query`` transitively depends on."""
    clauses: list[str] = []
    for name, cte_sql in reversed({**SHARED_CTES, **extra_ctes}.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (query, *clauses)):
            clauses.insert(0, f"{name} AS ({cte_sql}\n)")
    return "WITH RECURSIVE " + ",\n".join(clauses) + "\n" + query if clauses else query
