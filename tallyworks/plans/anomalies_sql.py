"""DuckDB reference SQL for the anomaly queries, using the baseline isolation score."""

from tallyworks.plans.books_sql import with_ctes

_REVIEW_MEASURES = """
    sum(amount) AS total_expense, count(*) FILTER (review_flag) AS review_queue_count,
    sum(amount) FILTER (review_flag) AS review_queue_value,
    review_queue_value / nullif(total_expense, 0) AS review_share_of_spend"""

PEER_MEDIAN_MAD = with_ctes("SELECT * FROM peer_groups")

ANOMALY_FEATURES = with_ctes("""
    SELECT expense_id, amount, log_amount, COLUMNS('_(median_amount|robust_z|ratio)$')
    FROM compared""")

ROBUST_SIGNAL_RANKING = with_ctes("""
    SELECT expense_id, robust_signal, robust_signal_percentile FROM blended""")

EXPENSE_RISK_SCORING = with_ctes("""
    SELECT expense_id, isolation_percentile, robust_signal_percentile, expense_risk_score,
        review_flag, review_reason
    FROM reviewed""")

REVIEW_QUEUE = with_ctes("""
    SELECT row_number() OVER (ORDER BY expense_risk_score DESC, expense_id) AS queue_position,
        expense_id, expense_date, department, vendor, expense_category, amount,
        expense_risk_score, review_reason
    FROM reviewed WHERE review_flag""")

ANOMALY_SUMMARY = with_ctes("""
    SELECT count(*) AS expense_rows, count(*) FILTER (review_flag) AS review_rows,
        coalesce(round(review_rows / nullif(expense_rows, 0), 4), 0) AS review_rate,
        (max(cutoff) + 50) // 100 / 1e6 AS risk_score_cutoff,
        coalesce(sum(amount), 0) AS total_expense_value,
        coalesce(sum(amount) FILTER (review_flag), 0) AS review_queue_value,
        coalesce(round(review_queue_value / nullif(total_expense_value, 0), 4), 0)
            AS review_value_share,
        round(median((amount * 100)::BIGINT) FILTER (review_flag))::BIGINT * 0.01
            AS median_review_amount,
        round(median((amount * 100)::BIGINT) FILTER (NOT review_flag))::BIGINT * 0.01
            AS median_nonreview_amount,
        max(amount) FILTER (review_flag) AS max_review_amount
    FROM reviewed""")

FACT_EXPENSE = with_ctes("SELECT * FROM expense_facts")

REVIEW_SPEND_BY_GROUP = with_ctes(f"""
    SELECT ['department', 'vendor', 'all'][grouping(department, vendor)] AS dimension,
        coalesce(department, vendor) AS member, {_REVIEW_MEASURES}
    FROM expense_facts GROUP BY GROUPING SETS ((), (department), (vendor))""")

REVIEW_SPEND_BY_MONTH = with_ctes(f"""
    SELECT strftime(expense_date, '%Y-%m') AS year_month, {_REVIEW_MEASURES}
    FROM expense_facts GROUP BY 1""")

PAYMENT_PEER_OUTLIERS = with_ctes(
    """
    SELECT payment_id, customer_id, payment_date, payment_amount, customer_median_amount,
        payment_amount / (customer_median_amount + 1e-9) AS customer_ratio,
        0.6745 * (payment_amount - customer_median_amount) / (spread + 1e-9) AS customer_robust_z
    FROM receipts JOIN payers USING (customer_id) WHERE customer_ratio >= 4""",
    receipts="""
        SELECT *, (payment_amount * 100)::DOUBLE AS cents FROM payments WHERE payment_amount > 0""",
    payers="""
        SELECT customer_id, median(cents) / 100 AS customer_median_amount,
            coalesce(nullif(mad(cents), 0), (SELECT nullif(mad(cents), 0) FROM receipts), 100) / 100
                AS spread
        FROM receipts GROUP BY customer_id""",
)
