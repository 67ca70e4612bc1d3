"""DuckDB reference SQL for the budget queries."""

from tallyworks.plans.books_sql import with_ctes

MONTHLY_EXPENSE = with_ctes("""
    SELECT s.*, b.department IS NOT NULL AS has_budget
    FROM spend_by_month s LEFT JOIN budgets b USING (department, month)""")

BUDGET_VARIANCE = with_ctes("SELECT * FROM variances")

BUDGET_BASELINE = with_ctes(
    """
    SELECT department, month,
        coalesce(actual_expense::DECIMAL(19, 3), usual, 50000) AS baseline_amount,
        CASE WHEN actual_expense IS NOT NULL THEN 'actual'
            WHEN usual IS NOT NULL THEN 'department_median' ELSE 'default' END AS baseline_source,
        round(greatest(baseline_amount * 1.05, 1000), 2) AS proposed_budget
    FROM grid
    LEFT JOIN spend_by_month USING (department, month)
    LEFT JOIN usual_months USING (department)""",
    grid="""
        SELECT department, start::DATE AS month
        FROM (SELECT department FROM spend_by_month UNION SELECT department FROM budgets),
            generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) m(start)""",
    usual_months="""
        SELECT department, median((actual_expense * 1000)::BIGINT)::BIGINT * 0.001 AS usual
        FROM spend_by_month GROUP BY department""",
)
