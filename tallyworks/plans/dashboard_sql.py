"""DuckDB SQL for the dashboard queries over the live star schema."""

from tallyworks.plans.books_sql import with_ctes

_RECEIVABLE_TOTALS = """
    sum(invoice_amount) AS total_invoice_value, sum(paid_amount) AS total_collections,
    sum(positive_outstanding_amount) AS gross_outstanding_ar,
    sum(outstanding_amount) FILTER (is_overdue) AS overdue_ar,
    overdue_ar / nullif(gross_outstanding_ar, 0) AS overdue_ar_pct"""

_RECEIVABLE_MEASURES = f"""{_RECEIVABLE_TOTALS},
    count(*) FILTER (outstanding_amount > 0.01) AS open_invoice_count,
    count(*) FILTER (is_overdue) AS overdue_invoice_count"""

DIM_CUSTOMER = "SELECT * FROM customers"

DIM_DATE = with_ctes(
    """
    SELECT date, strftime(date, '%Y%m%d')::INT AS date_key, year(date)::INT AS year,
        'Q' || quarter(date) AS quarter, month(date)::INT AS month_number,
        monthname(date) AS month_name, strftime(date, '%Y-%m') AS year_month,
        weekofyear(date)::INT AS week_number, date_trunc('week', date)::DATE AS week_start,
        dayname(date) AS day_name, isodow(date) > 5 AS is_weekend
    FROM (
        SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS date
        FROM mentioned
    )""",
    mentioned="""
        SELECT unnest([invoice_date, due_date, first_payment_date, last_payment_date]) AS seen
        FROM reconciled
        UNION ALL SELECT expense_date FROM expenses
        UNION ALL SELECT month FROM budgets
        UNION ALL SELECT week FROM outlook""",
)

EXECUTIVE_OVERVIEW = with_ctes(f"""
    SELECT {_RECEIVABLE_TOTALS},
        (SELECT sum(amount) FROM expenses) AS total_expense,
        (SELECT sum(actual_expense - coalesce(budget_amount, 0)) FROM variances) AS budget_variance,
        (SELECT sum(forecast_net_cash_flow) FROM outlook) AS forecast_net_cash_flow
    FROM aged""")

SLICE_MEASURES = with_ctes(
    """
    SELECT strftime(booked, '%Y-%m') AS year_month, sum(invoice_amount) AS total_invoice_value,
        sum(overdue) AS overdue_ar,
        count(*) FILTER (collection_priority = 'PRIORITY_REVIEW') AS priority_invoice_count,
        avg(selected_risk_probability) AS average_risk_probability,
        sum(amount) AS total_expense, count(*) FILTER (review_flag) AS review_queue_count,
        sum(budget_amount) AS budget_amount, sum(actual_expense) AS budget_actual,
        sum(forecast_net_cash_flow) AS forecast_net_cash_flow
    FROM (
        SELECT invoice_date AS booked, invoice_amount,
            if(is_overdue, outstanding_amount, NULL) AS overdue
        FROM aged SEMI JOIN key_accounts USING (customer_id)
        UNION ALL BY NAME
        SELECT invoice_date AS booked, collection_priority, selected_risk_probability
        FROM risks SEMI JOIN key_accounts USING (customer_id)
        UNION ALL BY NAME SELECT expense_date AS booked, amount, review_flag FROM expense_facts
        UNION ALL BY NAME SELECT month AS booked, budget_amount, actual_expense FROM variances
        UNION ALL BY NAME SELECT week AS booked, forecast_net_cash_flow FROM outlook
    ) WHERE year(booked) >= 2025 GROUP BY 1""",
    key_accounts="SELECT * FROM customers WHERE customer_size = 'Enterprise'",
)

RECEIVABLE_MEASURES_BY_SLICERS = with_ctes(f"""
    SELECT
        coalesce(nullif(concat_ws(',',
            if(grouping(year) = 0, 'year', NULL), if(grouping(industry) = 0, 'industry', NULL),
            if(grouping(region) = 0, 'region', NULL),
            if(grouping(customer_size) = 0, 'customer_size', NULL)
        ), ''), 'all') AS grouped_by,
        year, industry, region, customer_size, {_RECEIVABLE_MEASURES}
    FROM (SELECT *, year(invoice_date)::INT AS year FROM aged JOIN customers USING (customer_id))
    GROUP BY CUBE (year, industry, region, customer_size)""")

RECEIVABLES_BY_MONTH = with_ctes(f"""
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, {_RECEIVABLE_MEASURES}
    FROM aged GROUP BY 1""")

MONTHLY_INVOICED_VS_COLLECTED = with_ctes("""
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, count(*) AS invoice_count,
        sum(invoice_amount) AS total_invoice_value, sum(paid_amount) AS total_collections
    FROM reconciled GROUP BY 1""")

DUE_DATE_AR = with_ctes("""
    SELECT strftime(booked, '%Y-%m') AS year_month,
        sum(owed) FILTER (is_due_date) AS due_date_outstanding_ar,
        sum(owed) FILTER (NOT is_due_date) AS gross_outstanding_ar
    FROM (
        SELECT unnest([due_date, invoice_date]) AS booked, unnest([true, false]) AS is_due_date,
            positive_outstanding_amount AS owed
        FROM aged
    ) GROUP BY 1""")

AR_BY_BUCKET = with_ctes("""
    SELECT aging_bucket,
        list_position(
            ['CURRENT', '1-30', '31-60', '61-90', '90+', 'CLOSED_OR_CREDIT', 'REVIEW'], aging_bucket
        ) AS aging_bucket_sort,
        count(*) AS invoice_count, sum(positive_outstanding_amount) AS gross_outstanding_ar
    FROM aged GROUP BY aging_bucket""")

OVERDUE_AR_BY_SEGMENT = with_ctes("""
    SELECT dimension, member, count(*) AS overdue_invoice_count,
        sum(outstanding_amount) AS overdue_ar,
        overdue_ar / sum(overdue_ar) OVER (PARTITION BY dimension) AS share_of_overdue
    FROM (
        SELECT outstanding_amount, unnest(['customer', 'industry', 'region']) AS dimension,
            unnest([customer_id, industry, c.region]) AS member
        FROM aged JOIN customers c USING (customer_id) WHERE is_overdue
    ) GROUP BY dimension, member""")

TOP_OVERDUE_CUSTOMERS = with_ctes(
    """
    SELECT row_number() OVER (ORDER BY sum(outstanding_amount) DESC, customer_id)::INT
            AS exposure_position,
        customer_id, company_name, credit_rating, sum(outstanding_amount) AS overdue_ar,
        count(*) AS overdue_invoice_count, max(days_past_due) AS max_days_past_due
    FROM aged JOIN customers USING (customer_id) WHERE is_overdue
    GROUP BY customer_id, company_name, credit_rating QUALIFY exposure_position <= 20"""
)

STATUS_DISTRIBUTION = with_ctes("""
    SELECT reconciliation_status, count(*) AS invoice_count,
        count(*) / sum(count(*)) OVER () AS invoice_share
    FROM reconciled GROUP BY 1""")

OPEN_INVOICE_DETAIL = with_ctes("""
    SELECT invoice_id, customer_id, company_name, due_date, invoice_amount, paid_amount,
        positive_outstanding_amount, days_past_due, aging_bucket, reconciliation_status
    FROM aged JOIN customers USING (customer_id) WHERE outstanding_amount > 0.01""")

BUDGET_VS_ACTUAL = with_ctes("""
    SELECT ['department', 'month', 'all'][grouping(department, period)] AS dimension,
        coalesce(department, period) AS member, sum(b.budget_amount) AS budget_amount,
        sum(actual_expense) AS budget_actual,
        budget_actual - coalesce(sum(b.budget_amount), 0) AS budget_variance,
        budget_variance / nullif(sum(b.budget_amount), 0) AS budget_variance_pct,
        count(*) FILTER (budget_status = 'OVER_BUDGET') AS over_budget_department_months
    FROM (SELECT *, strftime(month, '%Y-%m') AS period FROM variances) b
    GROUP BY GROUPING SETS ((), (department), (period))""")

_MONTH_PIVOT_COLUMNS = ", ".join(
    f'max(variance_pct) FILTER (month(month) = {month_number}) AS "{month_name}"'
    for month_number, month_name in enumerate(
        "jan feb mar apr may jun jul aug sep oct nov dec".split(), 1
    )
)

BUDGET_VARIANCE_MATRIX = with_ctes(f"""
    SELECT department, year(month)::INT AS year, {_MONTH_PIVOT_COLUMNS}
    FROM variances WHERE day(month) = 1 GROUP BY 1, 2""")

OVER_BUDGET_EXCEPTIONS = with_ctes("""
    SELECT
        row_number() OVER (ORDER BY variance_amount DESC, month, department) AS exception_position,
        * EXCLUDE (budget_status, budget_key)
    FROM variances WHERE budget_status = 'OVER_BUDGET'""")

CUMULATIVE_FORECAST = with_ctes("""
    SELECT *,
        sum(forecast_net_cash_flow) OVER (chosen ORDER BY week) AS cumulative_net_cash_flow,
        sum(forecast_collections) OVER chosen AS selection_collections,
        sum(forecast_expenses) OVER chosen AS selection_expenses,
        sum(forecast_net_cash_flow) OVER chosen AS selection_net_cash_flow
    FROM (SELECT unnest(['all', strftime(week, '%Y-%m')]) AS selection, * FROM outlook)
    WINDOW chosen AS (PARTITION BY selection)""")
