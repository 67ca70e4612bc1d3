"""Tables derived from the raw ledgers, each built lazily on first access."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallyworks.functions.dates import add_weeks, week_start
from tallyworks.jobs import expense_anomalies, late_payment
from tallyworks.operators import (
    anomalies,
    budgets,
    curation,
    forecasting,
    outreach,
    receivables,
    reconciliation,
    risk_features,
    star,
    weekly,
)
from tallyworks.sources.ledgers import read_ledger
from tallyworks.sources.scratch import materialize
from tallyworks.sources.store import TableStore


class Books:
    """Derived tables computed on demand from the raw ledgers in ``source``.

    Late-payment probabilities and isolation scores are read from the model outputs in
    ``saved_dir``. If it is not set, they come from baselines that require no training.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        saved_dir: str | None = None,
        as_of: dt.date | None = None,
    ):
        self.spark = spark
        self.source = source
        self.as_of = as_of
        self._saved = TableStore(spark, saved_dir) if saved_dir else None
        self._ledgers: dict[str, DataFrame] = {}

    def ledger(self, name: str) -> DataFrame:
        if name not in self._ledgers:
            self._ledgers[name] = read_ledger(self.spark, self.source, name)
        return self._ledgers[name]

    def ledgers(self, *names: str) -> list[DataFrame]:
        return [self.ledger(name) for name in names]

    @cached_property
    def first_rows(self) -> DataFrame:
        """Deduplicated invoices without the unused subtotal and tax columns."""
        invoices = self.ledger("invoices").drop("subtotal_amount", "tax_amount")
        # invoice_id is never null, but filter explicitly: if a join inferred this predicate on
        # only one branch of the plan, Spark could not reuse the deduplication across branches.
        return curation.dedup_invoices(invoices.filter("invoice_id IS NOT NULL"))

    @cached_property
    def cutoff(self) -> Column | dt.date:
        return self.as_of or curation.latest_trusted_date(
            self.first_rows, self.ledger("customers")
        )

    @cached_property
    def trusted(self) -> DataFrame:
        return curation.get_trusted_invoices(self.first_rows, self.ledger("customers"))

    @cached_property
    def trusted_ids(self) -> DataFrame:
        return curation.trusted_ids(*self.ledgers("invoices", "customers"))

    @cached_property
    def reconciliation(self) -> DataFrame:
        related_ledgers = self.ledgers("customers", "payments", "adjustments")
        return reconciliation.reconcile_deduplicated(self.first_rows, *related_ledgers)

    @cached_property
    def aged(self) -> DataFrame:
        return receivables.age_invoices(self.reconciliation, self.cutoff)

    @cached_property
    def labelled(self) -> DataFrame:
        return risk_features.label_invoices(self.reconciliation, self.cutoff)

    @cached_property
    def modeling_rows(self) -> DataFrame:
        return risk_features.modeling_dataset(self.labelled, self.ledger("customers"))

    @cached_property
    def split(self) -> DataFrame:
        """Train/test split of the modeling dataset, materialized for multi-pass training."""
        return risk_features.chronological_split(materialize(self.modeling_rows))

    @cached_property
    def predictions(self) -> DataFrame:
        if self._saved:
            return self._saved.read_available(late_payment.PREDICTIONS_TABLE)
        split_df = risk_features.chronological_split(
            materialize(self.labelled.drop("due_date"))
        )
        return risk_features.history_baseline(split_df)

    @cached_property
    def ranked_predictions(self) -> DataFrame:
        return outreach.collection_risk(materialize(self.predictions))

    @cached_property
    def budget_variance(self) -> DataFrame:
        return budgets.budget_variance(*self.ledgers("expenses", "budgets"))

    @cached_property
    def scorable_expenses(self) -> DataFrame:
        return self.ledger("expenses").filter(anomalies.is_scorable())

    @cached_property
    def expense_features(self) -> DataFrame:
        return anomalies.expense_features(self.scorable_expenses)

    def review(
        self, review_fraction: float = anomalies.REVIEW_FRACTION
    ) -> anomalies.ReviewResult:
        anomalies.validate_review_fraction(review_fraction)
        if self._saved:
            saved_scores = self._saved.read(expense_anomalies.SCORES_TABLE)
            scores = saved_scores.select("expense_id", anomalies.ISOLATION_SCORE_COLUMN)
            scored_expenses = self.expense_features.join(scores, "expense_id", "left")
        else:
            scored_expenses = anomalies.add_vendor_baseline_score(self.expense_features)
        return anomalies.flag_expenses_for_review(scored_expenses, review_fraction)

    @cached_property
    def reviewed_expenses(self) -> DataFrame:
        unscored_expenses = self.ledger("expenses").filter(~anomalies.is_scorable())
        return star.expense_fact(self.review().scored, unscored_expenses)

    @cached_property
    def weekly_cash(self) -> DataFrame:
        receipts = weekly.weekly_receipts(self.ledger("payments"), self.trusted_ids)
        return weekly.weekly_cash_flow(receipts, self.ledger("expenses"))

    @cached_property
    def cash_series(self) -> DataFrame:
        """Collections and expenses time series, validated to have enough history for training."""
        series = materialize(weekly.cash_series(self.weekly_cash))
        forecasting.require_history(series)
        return series

    @cached_property
    def receipts(self) -> DataFrame:
        """Weekly receipts, built from ``trusted`` to reuse the invoice fact's deduplication."""
        return weekly.weekly_receipts(self.ledger("payments"), self.trusted)

    @cached_property
    def baseline_outlook(self) -> DataFrame:
        series = weekly.cash_series(
            weekly.weekly_cash_flow(self.receipts, self.ledger("expenses"))
        )
        return forecasting.cash_outlook(forecasting.baseline_forecast(series))

    @cached_property
    def calendar(self) -> DataFrame:
        def add_forecast_end_week(df: DataFrame, date_col: str) -> DataFrame:
            return df.withColumn(
                "week", add_weeks(week_start(date_col), forecasting.HORIZON)
            )

        date_sources = [
            add_forecast_end_week(self.reconciliation, "last_payment_date"),
            add_forecast_end_week(self.ledger("expenses"), "expense_date"),
            self.ledger("budgets"),
        ]
        return star.calendar(self.spark, *star.date_span(date_sources))


class ReconciledBooks(Books):
    """Books that materialize the reconciliation to a scratch table once for multi-fact reports."""

    @cached_property
    def reconciliation(self) -> DataFrame:
        return materialize(super().reconciliation)

    @cached_property
    def cutoff(self) -> Column:
        return receivables.reporting_cutoff(self.reconciliation, self.as_of)

    @cached_property
    def receipts(self) -> DataFrame:
        return weekly.weekly_receipts(self.ledger("payments"), self.reconciliation)


@dataclass(frozen=True)
class LiveStarSchema:
    """A star schema view over ``Books`` that uses the baseline cash forecast.

    Expense review results and risk percentiles are opt-in because each requires a global ranking.
    """

    books: Books
    with_reviews: bool = False
    with_percentiles: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        return star.select_declared_columns(self._table(name), name)

    def _table(self, name: str) -> DataFrame:
        match name:
            case "dim_customer":
                return self.books.ledger("customers")
            case "dim_date":
                return self.books.calendar
            case "fact_invoice":
                return self.books.aged
            case "fact_expense" if self.with_reviews:
                return self.books.reviewed_expenses
            case "fact_expense":
                return self.books.ledger("expenses")
            case "fact_budget":
                return self.books.budget_variance
            case "fact_collection_risk" if self.with_percentiles:
                return self.books.ranked_predictions
            case "fact_collection_risk":
                return outreach.with_priority(self.books.predictions)
            case "fact_cash_forecast":
                return self.books.baseline_outlook
        raise KeyError(name)
