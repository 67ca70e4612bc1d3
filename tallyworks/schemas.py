"""Schemas for the raw ledgers and every table read by a downstream job."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)


def table(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


CUSTOMERS = table(
    customer_id=STRING,
    company_name=STRING,
    industry=STRING,
    region=STRING,
    customer_size=STRING,
    signup_date=DATE,
    credit_rating=STRING,
    payment_terms_days=INT,
)
INVOICES = table(
    source_seq=LONG,
    invoice_id=STRING,
    customer_id=STRING,
    invoice_date=DATE,
    due_date=DATE,
    subtotal_amount=MONEY,
    tax_amount=MONEY,
    invoice_amount=MONEY,
)
PAYMENTS = table(
    payment_id=STRING,
    invoice_id=STRING,
    customer_id=STRING,
    payment_date=DATE,
    payment_amount=MONEY,
    payment_method=STRING,
)
ADJUSTMENTS = table(
    adjustment_id=STRING,
    invoice_id=STRING,
    adjustment_date=DATE,
    adjustment_type=STRING,
    adjustment_amount=MONEY,
    reason=STRING,
)
EXPENSES = table(
    expense_id=STRING,
    department=STRING,
    vendor=STRING,
    expense_category=STRING,
    expense_date=DATE,
    amount=MONEY,
)
BUDGETS = table(department=STRING, month=DATE, budget_amount=MONEY)

LEDGERS = {
    "customers": CUSTOMERS,
    "invoices": INVOICES,
    "payments": PAYMENTS,
    "adjustments": ADJUSTMENTS,
    "expenses": EXPENSES,
    "budgets": BUDGETS,
}

TRUSTED_INVOICES = table(INVOICES, payment_terms_days=INT, due_date_repaired=BOOLEAN)
RECONCILIATION = table(
    select_fields(
        INVOICES,
        "invoice_id",
        "customer_id",
        "invoice_date",
        "due_date",
        "invoice_amount",
    ),
    paid_amount=MONEY,
    payment_count=LONG,
    first_payment_date=DATE,
    last_payment_date=DATE,
    adjustment_amount=MONEY,
    adjustment_count=LONG,
    net_amount_due=MONEY,
    outstanding_amount=MONEY,
    reconciliation_status=STRING,
    days_to_last_payment=INT,
    paid_late=BOOLEAN,
)

CURATED = {
    "customers_clean": CUSTOMERS,
    "expenses_clean": EXPENSES,
    "budgets_clean": BUDGETS,
    # source_due_date is the due date as received, so that a repair can be audited and undone.
    "invoices_clean": table(TRUSTED_INVOICES, source_due_date=DATE),
    "payments_clean": PAYMENTS,
    "adjustments_clean": ADJUSTMENTS,
    "duplicate_invoice_rows": INVOICES,
    "quarantined_invoices": table(INVOICES, quarantine_reason=STRING),
    "unapplied_payments": PAYMENTS,
    "orphan_adjustments": ADJUSTMENTS,
    "invoice_reconciliation": RECONCILIATION,
}

AGED_INVOICES = table(
    RECONCILIATION,
    positive_outstanding_amount=MONEY,
    credit_balance_amount=MONEY,
    days_past_due=INT,
    aging_bucket=STRING,
    is_overdue=BOOLEAN,
    as_of_date=DATE,
)
BUDGET_VARIANCE = table(
    BUDGETS,
    actual_expense=MONEY,
    variance_amount=MONEY,
    variance_pct=DOUBLE,
    budget_status=STRING,
    budget_key=STRING,
)
PREDICTIONS = table(
    invoice_id=STRING,
    customer_id=STRING,
    invoice_date=DATE,
    late_30_days=INT,
    invoice_amount=MONEY,
    logistic_regression_risk_probability=DOUBLE,
    random_forest_risk_probability=DOUBLE,
    selected_model=STRING,
    selected_risk_probability=DOUBLE,
)
MODELING_DATASET = table(
    select_fields(
        PREDICTIONS, "invoice_id", "customer_id", "invoice_date", "late_30_days"
    ),
    table(
        invoice_amount=MONEY,
        payment_terms_days=INT,
        customer_tenure_days=INT,
        prior_invoice_count=LONG,
        prior_late_rate=DOUBLE,
        invoice_month=INT,
    ),
    select_fields(CUSTOMERS, "credit_rating", "customer_size", "industry", "region"),
)
EXPENSE_DETAILS = select_fields(
    EXPENSES,
    "expense_id",
    "expense_date",
    "department",
    "vendor",
    "expense_category",
    "amount",
)
PEER_RATIOS = table(vendor_ratio=DOUBLE, category_ratio=DOUBLE, department_ratio=DOUBLE)
REVIEW_RESULT = table(
    expense_risk_score=DOUBLE, review_flag=BOOLEAN, review_reason=STRING
)
SCORED_EXPENSES = table(
    EXPENSE_DETAILS,
    PEER_RATIOS,
    table(
        robust_signal_percentile=DOUBLE,
        isolation_anomaly_score=DOUBLE,
        isolation_percentile=DOUBLE,
    ),
    REVIEW_RESULT,
)
PEER_STATISTICS = table(
    log_amount=DOUBLE,
    vendor_median_amount=DOUBLE,
    category_median_amount=DOUBLE,
    department_median_amount=DOUBLE,
    vendor_robust_z=DOUBLE,
    category_robust_z=DOUBLE,
    department_robust_z=DOUBLE,
)
AUDITED_EXPENSES = table(SCORED_EXPENSES, PEER_STATISTICS)
CASH_FORECAST = table(
    week=DATE,
    forecast_collections=MONEY,
    forecast_expenses=MONEY,
    forecast_net_cash_flow=MONEY,
)

STAR_SCHEMA = {
    "dim_customer": CUSTOMERS,
    "dim_date": table(
        date=DATE,
        date_key=INT,
        year=INT,
        quarter=STRING,
        month_number=INT,
        month_name=STRING,
        year_month=STRING,
        week_number=INT,
        week_start=DATE,
        day_name=STRING,
        is_weekend=BOOLEAN,
    ),
    "fact_invoice": select_fields(
        AGED_INVOICES,
        "invoice_id",
        "customer_id",
        "invoice_date",
        "due_date",
        "invoice_amount",
        "adjustment_amount",
        "net_amount_due",
        "paid_amount",
        "outstanding_amount",
        "positive_outstanding_amount",
        "credit_balance_amount",
        "payment_count",
        "days_to_last_payment",
        "paid_late",
        "days_past_due",
        "aging_bucket",
        "is_overdue",
        "reconciliation_status",
    ),
    "fact_expense": table(EXPENSE_DETAILS, REVIEW_RESULT, PEER_RATIOS),
    "fact_budget": BUDGET_VARIANCE,
    "fact_collection_risk": table(
        PREDICTIONS,
        priority_threshold=DOUBLE,
        collection_priority=STRING,
        risk_percentile=DOUBLE,
    ),
    "fact_cash_forecast": CASH_FORECAST,
}

SAVED_TABLES = {
    **LEDGERS,
    **CURATED,
    **STAR_SCHEMA,
    "late_payment_modeling_dataset": MODELING_DATASET,
    "touched_invoices": select_fields(INVOICES, "invoice_id"),
    "invoice_analytics": AGED_INVOICES,
    "budget_variance": BUDGET_VARIANCE,
    "late_payment_predictions": PREDICTIONS,
    "expense_anomaly_scores": AUDITED_EXPENSES,
    "unscored_expenses": EXPENSES,
    "cash_flow_forecast": table(
        CASH_FORECAST, collections_method=STRING, expenses_method=STRING
    ),
    "warehouse_reconciliation": select_fields(
        RECONCILIATION,
        "invoice_id",
        "customer_id",
        "invoice_date",
        "due_date",
        "invoice_amount",
        "adjustment_amount",
        "net_amount_due",
        "paid_amount",
        "outstanding_amount",
        "last_payment_date",
        "reconciliation_status",
    ),
}
