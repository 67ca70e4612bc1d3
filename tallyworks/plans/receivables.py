"""Accounts receivable queries: aging, customer balances, KPIs and collection rates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyworks import schemas
from tallyworks.operators import kpis, receivables
from tallyworks.plans.books import Books


def ar_aging(
    spark: SparkSession, source: str, as_of: dt.date | None = None
) -> DataFrame:
    """Age each trusted invoice at the cutoff and split its balance into receivable and credit."""
    aged_df = Books(spark, source, as_of=as_of).aged
    return aged_df.select(*schemas.STAR_SCHEMA["fact_invoice"].names, "as_of_date")


def ar_aging_summary(
    spark: SparkSession, source: str, as_of: dt.date | None = None
) -> DataFrame:
    """Return the open invoice count and outstanding balance per aging bucket."""
    return receivables.aging_summary(Books(spark, source, as_of=as_of).aged)


def customer_ar_summary(
    spark: SparkSession, source: str, as_of: dt.date | None = None
) -> DataFrame:
    """Summarize billing, open and overdue AR, credit balance and payment behavior per customer."""
    books = Books(spark, source, as_of=as_of)
    return receivables.customer_summary(books.aged, books.ledger("customers"))


def financial_kpis(
    spark: SparkSession, source: str, as_of: dt.date | None = None
) -> DataFrame:
    """Compute the nineteen financial KPIs without saving the intermediate tables."""
    books = Books(spark, source, as_of=as_of)
    payments_df, expenses_df = books.ledgers("payments", "expenses")
    return kpis.financial_kpis(
        books.aged, payments_df, expenses_df, books.budget_variance
    )


def month_end_ar_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the aging summary at every month end, using only postings up to that date."""
    books = Books(spark, source)
    postings = books.ledgers("payments", "adjustments")
    return receivables.month_end_history(books.trusted, *postings, as_of=books.cutoff)


def monthly_collection_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute invoiced revenue, cash collected and the collection rate per calendar month."""
    invoices_df, payments_df = Books(spark, source).ledgers("invoices", "payments")
    return receivables.monthly_collection_rate(invoices_df, payments_df)
