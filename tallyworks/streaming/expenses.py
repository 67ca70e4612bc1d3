"""Streaming jobs for budget monitoring and expense anomaly detection."""

from functools import partial

from pyspark.sql import DataFrame

from tallyworks import schemas
from tallyworks.concurrency import run_together
from tallyworks.operators import anomalies, peers
from tallyworks.operators.budgets import (
    JOIN_KEYS,
    compare_with_budget,
    aggregate_monthly_spend,
)
from tallyworks.operators.frames import empty
from tallyworks.streaming.runtime import StreamJob
from tallyworks.streaming.tables import OPENING_BATCH

VARIANCE_SCHEMA = schemas.table(
    schemas.BUDGETS,
    schemas.table(expense_count=schemas.LONG),
    schemas.select_fields(
        schemas.BUDGET_VARIANCE, "actual_expense", "variance_amount", "budget_status"
    ),
)
ALERTS_SCHEMA = schemas.table(
    schemas.select_fields(schemas.EXPENSES, "expense_id", "expense_date", "amount"),
    schemas.PEER_RATIOS,
    review_reason=schemas.STRING,
)


def monitor_budgets(job: StreamJob, budgets: DataFrame) -> DataFrame:
    """Compare incoming expenses with monthly budgets and return one variance row per budget."""
    variance_table = job.keyed_table("budget_variance", VARIANCE_SCHEMA, JOIN_KEYS)
    empty_spend = aggregate_monthly_spend(empty(job.spark, schemas.EXPENSES))
    variance_table.upsert(compare_with_budget(budgets, empty_spend), OPENING_BATCH)

    def process_batch(batch_id: int, spend: DataFrame) -> None:
        variance_table.upsert(compare_with_budget(budgets, spend, "inner"), batch_id)

    job.run(process_batch, spend=aggregate_monthly_spend(job.ledger("expenses")))
    return variance_table.read()


def screen_expenses(job: StreamJob, past_expenses: DataFrame) -> DataFrame:
    """Flag incoming expenses far above their peer-group medians and return all alerts.

    Peer medians are computed from ``past_expenses`` on the first run and saved. Expenses without
    a positive amount are written to an exception table.
    """
    alerts_table = job.append_table("expense_alerts", ALERTS_SCHEMA)
    unscored_table = job.append_table("unscored_expenses", schemas.EXPENSES)
    is_scorable = anomalies.is_scorable()
    peer_stats = job.standing(
        "peer_statistics",
        lambda: peers.peer_statistics(past_expenses.filter(is_scorable)),
    )

    def process_batch(batch_id: int, expenses: DataFrame) -> None:
        run_together(
            job.spark,
            partial(
                alerts_table.append,
                anomalies.find_ratio_alerts(expenses, peer_stats),
                batch_id,
            ),
            partial(unscored_table.append, expenses.filter(~is_scorable), batch_id),
        )

    job.run(process_batch, expenses=job.ledger("expenses"))
    return alerts_table.read()
