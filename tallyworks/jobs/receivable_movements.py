"""Build the receivables roll-forward and forecast collections on open invoices."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import collection_curve, roll_forward
from tallyworks.sources.curated import CuratedLayer
from tallyworks.sources.scratch import materialize, scratch_scope
from tallyworks.sources.store import TableStore

INPUTS = ("invoices_clean", "payments_clean", "adjustments_clean")
RECONCILIATION_TABLE = "invoice_reconciliation"

ROLL_FORWARD_TABLE = "receivables_roll_forward"
RATES_TABLE = "collection_rates"
SCHEDULE_TABLE = "expected_collections"
WEEKLY_TOTALS_TABLE = "expected_collections_by_week"


@scratch_scope()
def roll_forward_receivables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Build a monthly receivables roll-forward of billings, adjustments and payments per customer.

    Fails without overwriting the existing table if the balances do not match the reconciliation.
    """
    layer = CuratedLayer(spark, output_dir)
    layer.require(*INPUTS, RECONCILIATION_TABLE)
    monthly_balances = materialize(
        roll_forward.roll_forward(*(layer[name] for name in INPUTS))
    )
    roll_forward.require_matching_balances(
        monthly_balances, layer[RECONCILIATION_TABLE]
    )
    return TableStore(spark, output_dir).write(ROLL_FORWARD_TABLE, monthly_balances)


@scratch_scope()
def forecast_open_receivables(
    spark: SparkSession, output_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    """Forecast collections for each open invoice over the next eight weeks.

    Uses point-in-time balances at ``as_of``, which defaults to the latest invoice date. Writes the
    collection rates by age, the collection schedule and its weekly totals.
    """
    layer = CuratedLayer(spark, output_dir)
    store = TableStore(spark, output_dir)
    layer.require(*INPUTS)
    invoices, payments, adjustments = (layer[name] for name in INPUTS)
    as_of = as_of or invoices.agg(F.max("invoice_date")).first()[0]
    observed = collection_curve.compute_observed_balances(
        invoices, payments, adjustments, as_of
    )
    balances = materialize(observed)
    rates = store.write(
        RATES_TABLE, collection_curve.collection_rates(balances, payments, as_of)
    )
    schedule = store.write(
        SCHEDULE_TABLE,
        collection_curve.build_collection_schedule(balances, rates, as_of),
    )
    store.write(WEEKLY_TOTALS_TABLE, collection_curve.aggregate_weekly_totals(schedule))
    return schedule
