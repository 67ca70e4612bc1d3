"""DuckDB reference SQL for the cash flow queries that do not use the boosted model."""

from tallyworks.plans.books_sql import with_ctes

WEEKLY_CASH_FLOW = with_ctes(
    "SELECT *, collections - w.expenses AS net_cash_flow FROM all_weeks w"
)

TIME_FEATURES = with_ctes(
    """
    SELECT target, week, actual,
        lag(actual, 1) OVER past AS lag_1, lag(actual, 2) OVER past AS lag_2,
        lag(actual, 4) OVER past AS lag_4, lag(actual, 8) OVER past AS lag_8,
        avg(actual) OVER (past ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_4,
        avg(actual) OVER (past ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_8,
        round(sin(2 * pi() * weekofyear(week) / 52), 9) + 0 AS sin_week,
        round(cos(2 * pi() * weekofyear(week) / 52), 9) + 0 AS cos_week,
        (row_number() OVER past - 1)::INT AS trend,
        if(lead(week, 16) OVER past IS NULL, 'test', 'train') AS split
    FROM cash_series WINDOW past AS (PARTITION BY target ORDER BY week) QUALIFY trend >= 8"""
)

RECURSIVE_BASELINE_FORECAST = with_ctes("SELECT * FROM outlook")

CUSTOMER_COLLECTIONS_FORECAST = with_ctes(
    """
    SELECT customer_id, week, round(cents[1])::BIGINT * 0.01 AS forecast_collections
    FROM paths WHERE horizon > 0""",
    receipts="""
        SELECT t.customer_id, date_trunc('week', payment_date)::DATE AS week,
            sum(payment_amount) AS amount
        FROM payments JOIN trusted t USING (invoice_id) GROUP BY ALL""",
    grid="""
        SELECT DISTINCT customer_id, (SELECT max(week) FROM receipts) - 7 * ago::INT AS week
        FROM receipts, range(4) steps(ago)""",
    paths="""
        SELECT customer_id, max(week) AS week, 0 AS horizon,
            list(coalesce(amount * 100, 0)::DOUBLE ORDER BY week DESC) AS cents
        FROM grid LEFT JOIN receipts USING (customer_id, week) GROUP BY customer_id
        UNION ALL
        SELECT customer_id, week + 7, horizon + 1, [greatest(list_avg(cents), 0)] || cents[1:3]
        FROM paths WHERE horizon < 8""",
)

ROLLING_ORIGIN_BACKTEST = with_ctes(
    """
    SELECT department, horizon, avg(error) AS mae, sqrt(avg(error * error)) AS rmse,
        avg(error / greatest(abs(actual), 1)) AS mape
    FROM (
        SELECT *, coalesce(amount, 0) AS actual, abs(actual * 100 - cents[1]) / 100 AS error
        FROM paths LEFT JOIN spend USING (department, week) WHERE horizon > 0
    ) GROUP BY department, horizon""",
    spend="""
        SELECT department, date_trunc('week', expense_date)::DATE AS week, sum(amount) AS amount
        FROM expenses GROUP BY ALL""",
    grid="""
        SELECT department, origin, (SELECT max(week) FROM spend) - 7 * (origin + ago)::INT AS week
        FROM (SELECT DISTINCT department FROM spend WHERE department IS NOT NULL),
            range(8, 24) origins(origin), range(4) steps(ago)""",
    paths="""
        SELECT department, max(week) AS week, 0 AS horizon,
            list(coalesce(amount * 100, 0)::DOUBLE ORDER BY week DESC) AS cents
        FROM grid LEFT JOIN spend USING (department, week) GROUP BY department, origin
        UNION ALL
        SELECT department, week + 7, horizon + 1, [greatest(list_avg(cents), 0)] || cents[1:3]
        FROM paths WHERE horizon < 8""",
)
