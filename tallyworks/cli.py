"""Command-line interface: one subcommand per job, plus ``query NAME`` for raw ledger queries.

Options are generated from each function's signature, which keeps the two in sync.
"""

import argparse
import datetime as dt
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from tallyworks import plans
from tallyworks.errors import MissingInputError
from tallyworks.jobs import (
    analytics,
    cash_forecast,
    collection_strategy,
    csv_exchange,
    curate,
    expense_anomalies,
    increments,
    late_payment,
    ledgers_to_kpis,
    receivable_movements,
    refresh,
    star_export,
    validate,
    warehouse,
)
from tallyworks.session import get_session
from tallyworks.sources import scratch
from tallyworks.streaming import launch

JOBS: dict[str, Callable] = {
    "refresh": refresh.refresh,
    "ledgers-to-kpis": ledgers_to_kpis.run_ledgers_to_kpis,
    "validate": validate.validate_ledgers,
    "curate": curate.curate_ledgers,
    "analytics": analytics.build_financial_analytics,
    "roll-forward": receivable_movements.roll_forward_receivables,
    "forecast-open": receivable_movements.forecast_open_receivables,
    "train": late_payment.train_late_payment_model,
    "score-open": late_payment.score_open_invoices,
    "strategy": collection_strategy.evaluate_collection_strategy,
    "anomalies": expense_anomalies.detect_expense_anomalies,
    "audit-anomalies": expense_anomalies.audit_anomaly_scores,
    "forecast": cash_forecast.forecast_cash_flow,
    "forecast-departments": cash_forecast.forecast_department_expenses,
    "export-star": star_export.export_star_schema,
    "list-risk": star_export.list_risk_exports,
    "merge": increments.merge_increment,
    "release": increments.release_quarantine,
    "compact": increments.compact_curated_layer,
    "load-csv": csv_exchange.load_ledger_csv,
    "export-ledgers": csv_exchange.export_ledger_csv,
    "export-saved": csv_exchange.export_saved_csv,
    "warehouse-reconcile": warehouse.reconcile_in_warehouse,
    "warehouse-aging": warehouse.age_in_warehouse,
    "warehouse-kpis": warehouse.total_in_warehouse,
    "stream": launch.run_stream,
}


def _parse_names(text: str) -> list[str]:
    return [name for name in text.split(",") if name]


def _parse_filters(text: str) -> dict[str, list[str]]:
    pairs = (part.split("=", 1) for part in _parse_names(text))
    return {attribute: values.split("|") for attribute, values in pairs}


# Maps each parameter name to its type converter and help text.
OPTIONS: dict[str, tuple[Callable, str]] = {
    "raw_dir": (str, "folder of the raw ledgers, or catalog:SCHEMA for named tables"),
    "source": (str, "folder of the raw ledgers, or catalog:SCHEMA for named tables"),
    "output_dir": (
        str,
        "folder in which the jobs save their outputs and find each other's",
    ),
    "saved_dir": (
        str,
        "output folder of earlier jobs, to use their fitted models and star schema",
    ),
    "export_dir": (str, "folder that receives the copy"),
    "increment_dir": (str, "folder of the new rows, laid out like the raw ledgers"),
    "landing_dir": (
        str,
        "folder with one sub-folder of arriving Parquet files per ledger",
    ),
    "file_format": (str, " or ".join(star_export.STORES_BY_FORMAT)),
    "splittable": (
        bool,
        "whether no field holds a line break, so that tasks can share a file",
    ),
    "as_of": (dt.date.fromisoformat, "report date, as YYYY-MM-DD"),
    "only": (str, f"run just this stage: {', '.join(refresh.STAGES)}"),
    "stop_after": (str, "the last stage to run"),
    "train_fraction": (float, "share of the invoice dates to train on"),
    "partitions": (
        int,
        "tasks that fit the regression; by default the shuffle partitions",
    ),
    "forest_rows": (int, "about how many train rows the forest is fitted on at most"),
    "minimum_recall": (float, "share of late invoices that screening must catch"),
    "priority_threshold": (float, "probability from which an invoice gets priority"),
    "contact_cost": (float, "cost of contacting one customer"),
    "miss_cost_rate": (float, "share of its value that a missed late invoice costs"),
    "review_fraction": (float, "share of expenses to send to review"),
    "method": (
        str,
        "forecast by gradient_boosting or rolling_4_baseline, not the better one",
    ),
    "horizon": (int, "weeks to forecast"),
    "coverage": (float, "share of outcomes that the bounds should hold"),
    "first_month": (dt.date.fromisoformat, "a day in the first month to plan"),
    "last_month": (dt.date.fromisoformat, "a day in the last month to plan"),
    "planning_factor": (float, "proposed budget over baseline"),
    "measures": (_parse_names, "comma-separated measures"),
    "by": (_parse_names, "comma-separated attributes to group by"),
    "filters": (
        _parse_filters,
        "attribute values to keep, such as 'year=2025,region=North|South'",
    ),
    "include_closed": (bool, "whether closed invoices are shown"),
    "stream": (str, f"one of {', '.join(launch.STREAMS)}"),
    "files_per_batch": (int, "most files of a ledger that one batch reads"),
    "interval": (str, "keep running, with a batch this often, such as '1 minute'"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyworks", description="Finance analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Answer one question from the raw ledgers."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in plans.all_queries().items():
        command = _add_command(query_subparsers, name, function)
        command.add_argument(
            "--save-to", help="new folder for the whole result, as Parquet"
        )
    return parser


@scratch.scratch_scope()
def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    function = args.pop("function")
    num_rows = args.pop("show")
    output_path = args.pop("save_to", None)
    scratch.set_local_scratch_root(args.pop("scratch_dir"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    spark = get_session()
    try:
        result = function(spark, **args)
    except (MissingInputError, ValueError) as error:
        print(f"tallyworks: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    if result is not None and num_rows:
        result.show(num_rows, truncate=False)
    return 0


def _add_command(subparsers, name: str, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.set_defaults(function=function)
    _session, *parameters = inspect.signature(function).parameters.values()
    for parameter in parameters:
        parse, help_text = OPTIONS[parameter.name]
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if parse is bool
            else {"type": parse}
        )
        command.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            help=help_text,
            **kwargs,
        )
    command.add_argument(
        "--scratch-dir",
        default="spark-scratch",
        help=f"folder for intermediate tables on one machine without {scratch.CHECKPOINT_SETTING}",
    )
    command.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    return command
