"""DuckDB SQL for the late-payment queries that do not require a fitted classifier."""

from tallyworks.operators.risk_features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tallyworks.plans.books_sql import with_ctes

LATE_PAYMENT_LABEL = with_ctes("SELECT * EXCLUDE (invoice_amount) FROM labelled")

PRIOR_PAYMENT_HISTORY = with_ctes("""
    SELECT invoice_id, customer_id, invoice_date, late_30_days, prior_invoice_count, prior_late_rate
    FROM modeling""")

POINT_IN_TIME_PAYMENT_HISTORY = with_ctes(
    """
    SELECT invoice_id, customer_id, invoice_date, count(was_late) AS prior_invoice_count,
        count(*) FILTER (was_late) AS prior_late_count,
        coalesce(prior_late_count / nullif(prior_invoice_count, 0), 0) AS prior_late_rate
    FROM trusted LEFT JOIN known USING (customer_id, invoice_date)
    GROUP BY invoice_id, customer_id, invoice_date""",
    known="""
        SELECT asked.customer_id, asked.invoice_date,
            e.invoice_amount + coalesce(sum(adjustment_amount), 0) AS net_due,
            coalesce(max(payment_date) > e.due_date + 30, false)
                OR net_due - coalesce(sum(payment_amount), 0) > 0.01 AS was_late
        FROM (SELECT DISTINCT customer_id, invoice_date FROM trusted) asked
        JOIN trusted e ON e.customer_id = asked.customer_id
            AND e.invoice_date < asked.invoice_date AND e.due_date + 30 < asked.invoice_date
        LEFT JOIN postings p ON p.invoice_id = e.invoice_id AND booked < asked.invoice_date
        GROUP BY asked.customer_id, asked.invoice_date, e.invoice_id, e.due_date, e.invoice_amount
        HAVING net_due > 0.01""",
)

MODELING_DATASET = with_ctes("SELECT * FROM modeling")

CHRONOLOGICAL_SPLIT = with_ctes("""
    SELECT invoice_id, invoice_date, late_30_days, split, cutoff_date FROM divided""")


def _render_per_feature(
    template: str, features: tuple[str, ...], separator: str = ", "
) -> str:
    return separator.join(
        template.format(x=name, n=index) for index, name in enumerate(features)
    )


_IMPUTE_TEMPLATE = "coalesce({x}, (SELECT median({x}::DOUBLE) FROM divided WHERE split = 'train')) AS {x}"
_SCALE_TEMPLATE = """
    coalesce(
        ({x} - (SELECT avg({x}) FROM filled_train))
        / (SELECT if(min({x}) = max({x}), 1, stddev_pop({x})) FROM filled_train), 0
    ) AS {x}_z"""

IMPUTE_AND_SCALE = with_ctes(
    f"SELECT invoice_id, split, {_render_per_feature(_SCALE_TEMPLATE, NUMERIC_FEATURES)} FROM filled",
    filled=f"SELECT invoice_id, split, {_render_per_feature(_IMPUTE_TEMPLATE, NUMERIC_FEATURES)} FROM divided",
    filled_train="SELECT * FROM filled WHERE split = 'train'",
)

_CATEGORY_COUNTS_TEMPLATE = """
    SELECT {n} AS feature, {x} AS category, count(*) AS uses
    FROM divided WHERE split = 'train' AND {x} IS NOT NULL GROUP BY {x}"""
_ONE_HOT_INDEX_TEMPLATE = """
    if({x} IS NULL,
        (SELECT slot FROM slots WHERE feature = {n} ORDER BY uses DESC, category LIMIT 1),
        (SELECT slot FROM slots WHERE feature = {n} AND category = {x})
    ) AS {x}_slot"""

IMPUTE_AND_ENCODE = with_ctes(
    f"""
    SELECT invoice_id, split, {_render_per_feature(_ONE_HOT_INDEX_TEMPLATE, CATEGORICAL_FEATURES)},
        (SELECT count(*)::INT FROM slots) AS slot_count
    FROM divided""",
    slots=f"""
        SELECT *, (row_number() OVER (ORDER BY feature, category) - 1)::INT AS slot
        FROM ({_render_per_feature(_CATEGORY_COUNTS_TEMPLATE, CATEGORICAL_FEATURES, " UNION ALL ")})""",
)
