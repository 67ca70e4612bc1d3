"""DuckDB SQL for the collections queries, using the baseline probabilities."""

from tallyworks.plans.books_sql import with_ctes

_THRESHOLD_OUTCOMES = """
    SELECT hundredths / 100 AS threshold,
        count(*) FILTER (flagged) AS flagged_invoices,
        count(*) FILTER (flagged AND late_30_days = 1) AS tp,
        flagged_invoices - tp AS fp,
        count(*) FILTER (late_30_days = 1) - tp AS fn,
        count(*) - tp - fp - fn AS tn,
        if(tp = 0, 0, tp / (tp + fp)) AS "precision",
        if(tp = 0, 0, tp / (tp + fn)) AS recall,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (
        SELECT *, selected_risk_probability >= hundredths / 100 AS flagged
        FROM risks, generate_series(20, 80, 5) grid(hundredths)
    ) GROUP BY hundredths"""

_RISK_MEASURES = """
    count(*) FILTER (collection_priority = 'PRIORITY_REVIEW') AS priority_invoice_count,
    sum(invoice_amount) FILTER (collection_priority = 'PRIORITY_REVIEW') AS priority_invoice_value,
    avg(selected_risk_probability) AS average_risk_probability,
    avg(late_30_days) AS actual_late_rate"""

CLASSIFICATION_METRICS = with_ctes(
    """
    SELECT
        (SELECT round(avg(beaten), 4) FROM standings WHERE late_30_days = 1) AS roc_auc,
        (SELECT coalesce(round(avg(purity), 4), 0) FROM standings WHERE late_30_days = 1) AS pr_auc,
        round("precision", 4) AS "precision", round(recall, 4) AS recall, round(f1, 4) AS f1,
        tn, fp, fn, tp
    FROM outcomes WHERE threshold = 0.5""",
    outcomes=_THRESHOLD_OUTCOMES,
    standings="""
        SELECT late_30_days,
            avg(late_30_days) OVER (ORDER BY selected_risk_probability DESC) AS purity,
            (sum(1 - late_30_days) OVER (ORDER BY selected_risk_probability)
                - sum(1 - late_30_days) OVER (PARTITION BY selected_risk_probability) / 2)
                / nullif(sum(1 - late_30_days) OVER (), 0) AS beaten
        FROM risks""",
)

THRESHOLD_TABLE = with_ctes(_THRESHOLD_OUTCOMES)

OPERATING_THRESHOLD = with_ctes(
    """
    SELECT wanted::DOUBLE AS minimum_recall_policy, threshold AS recommended_threshold,
        recall >= wanted AS policy_met, round("precision", 4) AS precision_at_threshold,
        round(recall, 4) AS recall_at_threshold, round(f1, 4) AS f1_at_threshold,
        flagged_invoices, tp AS true_positives, fp AS false_positives, fn AS false_negatives
    FROM outcomes, (VALUES (0.5), (0.7), (0.9)) policies(wanted)
    QUALIFY row_number() OVER (
        PARTITION BY wanted
        ORDER BY if(recall >= wanted, [1, "precision", f1, threshold], [0, recall, -threshold]) DESC
    ) = 1""",
    outcomes=_THRESHOLD_OUTCOMES,
)

RISK_CONCENTRATION = with_ctes("""
    SELECT fraction::DOUBLE AS portfolio_fraction, count(*) FILTER (inside) AS invoice_count,
        count(*) FILTER (inside AND late_30_days = 1) AS late_invoices_captured,
        coalesce(late_invoices_captured / nullif(sum(late_30_days), 0), 0) AS late_capture_rate,
        late_invoices_captured / invoice_count AS segment_late_rate,
        coalesce(segment_late_rate / nullif(avg(late_30_days), 0), 0) AS lift_vs_average,
        sum(invoice_amount) FILTER (inside) AS invoice_value_reviewed,
        coalesce(invoice_value_reviewed / nullif(sum(invoice_amount), 0), 0)
            AS portfolio_value_share
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY fraction ORDER BY selected_risk_probability DESC, invoice_id
        ) <= ceil(count(*) OVER (PARTITION BY fraction) * fraction) AS inside
        FROM risks, (VALUES (0.05), (0.10), (0.20)) fractions(fraction)
    ) GROUP BY fraction""")

FACT_COLLECTION_RISK = with_ctes("SELECT * FROM risks")

RISK_HISTOGRAM = with_ctes("""
    SELECT bin::INT AS bin, (bin - 1) / 10 AS bin_start, bin / 10 AS bin_end,
        count(invoice_id) AS invoice_count, coalesce(sum(invoice_amount), 0) AS invoice_value
    FROM generate_series(1, 10) bins(bin) LEFT JOIN risks
        ON selected_risk_probability >= (bin - 1) / 10
        AND (selected_risk_probability < bin / 10 OR bin = 10)
    GROUP BY bins.bin""")

RISK_BY_SEGMENT = with_ctes(f"""
    SELECT dimension, member, count(*) AS invoice_count, {_RISK_MEASURES}
    FROM (
        SELECT *, unnest(['all', 'credit_rating', 'industry', 'customer_size']) AS dimension,
            unnest([NULL, credit_rating, industry, customer_size]) AS member
        FROM risks JOIN customers USING (customer_id)
    ) GROUP BY dimension, member""")

RISK_BY_MONTH = with_ctes(
    f"""
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, {_RISK_MEASURES} FROM risks GROUP BY 1"""
)

PRIORITY_WORKLIST = with_ctes("""
    SELECT row_number() OVER (ORDER BY selected_risk_probability DESC, invoice_id)
            AS worklist_position,
        invoice_id, r.customer_id, company_name, r.invoice_amount, outstanding_amount,
        selected_risk_probability, risk_percentile
    FROM risks r JOIN customers USING (customer_id) JOIN reconciled USING (invoice_id)
    WHERE collection_priority = 'PRIORITY_REVIEW'""")
