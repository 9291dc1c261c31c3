"""Command-line interface with one subcommand per schedulable job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lendgauge.bank.ingest import summarize_load
from lendgauge.bank.records import all_extract_records, all_parquet_records
from lendgauge.errors import LendgaugeError, QualityError
from lendgauge.plans import (
    experiments,
    lineage,
    prescreening,
    release,
    reports,
    rescoring,
    retail,
    stages,
)
from lendgauge.plans import refresh as deliveries
from lendgauge.plans.publication import Publication
from lendgauge.plans.run import STAGES, run_scorecard
from lendgauge.plans.stages import ScoringRun
from lendgauge.plans.warehouse import Warehouse
from lendgauge.queries.catalogue import QUERIES
from lendgauge.retail.tables import (
    ACCOUNTS,
    CUSTOMERS,
    PAYMENTS,
    TRANSACTIONS,
    filter_posted_between,
    retail_tables,
)
from lendgauge.scorecard.challengers import ForestModel, LogisticModel
from lendgauge.scorecard.settings import DEFAULT_FIT_SETTINGS, FitSettings
from lendgauge.session import build_session
from lendgauge.sources.scratch import CHECKPOINT_SETTING
from lendgauge.streaming.ledger import AccountMonths, LedgerIngest, WarningSpells
from lendgauge.streaming.loans import LoanDecisions, LoanStatuses
from lendgauge.streaming.runtime import StreamOptions, read_inbox

MAX_DISPLAY_ROWS = 50
LEDGER_STREAMS = {
    "transactions": LedgerIngest,
    "account-months": AccountMonths,
    "warning-spells": WarningSpells,
}

log = logging.getLogger("lendgauge")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand. Return exit code 1 if the job rejects its input or fails a quality gate."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark_conf = (
        {CHECKPOINT_SETTING: args.checkpoint_dir} if args.checkpoint_dir else {}
    )
    try:
        args.command(spark or build_session(args.master, spark_conf), args)
    except LendgaugeError as error:
        log.error("%s", error)
        return 1
    return 0


def load(spark: SparkSession, args: Namespace) -> None:
    """Reload the source layer from the raw Parquet tables, which, unlike text extracts, include arrival times."""
    _show(
        summarize_load(stages.load_tables(_warehouse(spark, args), args.data).tables())
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Load the extracts, build features, fit, score and publish, stopping if a feature or model quality gate fails."""
    warehouse = _warehouse(spark, args)
    outcome = run_scorecard(warehouse, args.extracts, args.reload, args.stop_after)
    if "score" in outcome.results:
        Publication(warehouse).replace()
    _show(outcome.table(spark))
    outcome.raise_if_failed()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest a delivery, run the scorecard pipeline, and publish if the feature and model quality gates pass."""
    records = (all_parquet_records if args.parquet else all_extract_records)(
        spark, args.delivery
    )
    outcome = deliveries.refresh(_warehouse(spark, args), args.delivery_no, records)
    _show(deliveries.refresh_table(spark, [outcome]))
    if outcome.failed_stage:
        raise QualityError(
            f"Delivery {outcome.delivery_no} failed the gate of stage '{outcome.failed_stage}'"
        )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the latest scores, with their features and ledger, under stable names for downstream consumers."""
    Publication(_open_warehouse_after_run(spark, args)).replace()


def history(spark: SparkSession, args: Namespace) -> None:
    """Show the latest stored versions with their delivery, inputs and quality gate result."""
    _show(
        lineage.version_history(_warehouse(spark, args)).orderBy(
            "version_no", "dataset", ascending=False
        )
    )


def statement(spark: SparkSession, args: Namespace) -> None:
    """Show an account's published transactions between two dates."""
    transactions = Publication(_warehouse(spark, args)).statement(
        args.account_id, args.first_day, args.last_day
    )
    _show(transactions.orderBy("trans_date", "trans_id"))


def refit(spark: SparkSession, args: Namespace) -> None:
    """Fit a new version of the model on the stored features. If it passes its checks, release it and score with it."""
    warehouse = _warehouse(spark, args)
    fit_result = release.refit(warehouse, FitSettings(min_strength=args.min_strength))
    if fit_result.failed_checks:
        raise QualityError(
            f"Version {fit_result.version.number} was not released: {', '.join(fit_result.failed_checks)}"
        )
    log.info("Version %d is in force", ScoringRun.perform(warehouse).model.number)
    if (publication := Publication(warehouse)).exists():
        publication.replace()


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Rescore loans with late-arriving transactions, and show those whose decision changes."""
    _show(rescoring.rescore(_warehouse(spark, args)).filter("decision_changed"))


def rolling_refit(spark: SparkSession, args: Namespace) -> None:
    """Backtest on each year's loans after fitting on the stored features of all earlier loans. No model is released."""
    warehouse = _warehouse(spark, args)
    features = lineage.get_usable_features(warehouse).table(stages.FEATURE_TABLE)
    _show(experiments.rolling_refit(warehouse, features, args.years))


def prescreen(spark: SparkSession, args: Namespace) -> None:
    """Score every stored account as a hypothetical loan applicant, and show those selected for an offer."""
    warehouse = _warehouse(spark, args)
    prescreened_df = prescreening.prescreen_accounts(
        warehouse, stages.source_tables(warehouse), args.as_of, args.payment
    )
    _show(prescreened_df.filter("selected"))


def report(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard metrics, loan drill-downs and CSV exports for the latest run."""
    _show(
        reports.publish_all(_open_warehouse_after_run(spark, args)).table(
            reports.HEADLINE_TABLE
        )
    )


def explain(spark: SparkSession, args: Namespace) -> None:
    """Show the published drill-down for the given loans."""
    for df in reports.look_up_loans(_warehouse(spark, args), args.loan_ids).values():
        _show(df)


def challenge(spark: SparkSession, args: Namespace) -> None:
    """Train both challenger models on the latest run's features and compare them with its scorecard."""
    warehouse = _open_warehouse_after_run(spark, args)
    latest_run = ScoringRun.reportable(warehouse)
    features = latest_run.features
    scorecard = latest_run.scorecard
    for version in (
        experiments.store_logistic(
            warehouse, LogisticModel.fit(features, scorecard), features
        ),
        experiments.store_forest(
            warehouse,
            ForestModel.fit(features, DEFAULT_FIT_SETTINGS.metrics),
            features,
            scorecard,
        ),
    ):
        log.info("Stored %s", version.folder)
        _show(version.table(experiments.COMPARISON_TABLE))


def score_customers(spark: SparkSession, args: Namespace) -> None:
    """Overwrite and explain retail customer scores, compare them with the legacy scores, and scan for offers."""
    warehouse = _warehouse(spark, args)
    tables = retail_tables(spark, args.data)
    retail.scan_offers(
        warehouse, retail.score_customers(warehouse, tables, args.as_of), tables
    )
    retail.explain_customers(warehouse, tables, args.as_of)
    _show(
        retail.validate_customer_scores(warehouse, tables[CUSTOMERS]).table(
            retail.DISTRIBUTION_TABLE
        )
    )


def consolidate_customers(spark: SparkSession, args: Namespace) -> None:
    """Merge duplicate retail customer records, and show those whose credit decision changes as a result."""
    version = retail.consolidate_customers(
        _warehouse(spark, args), retail_tables(spark, args.data), args.as_of
    )
    _show(version.table(retail.CHANGE_TABLE).filter("decision_changed"))


def explain_customers(spark: SparkSession, args: Namespace) -> None:
    """Show the published score explanations for the given retail customers."""
    _show(retail.look_up_customers(_warehouse(spark, args), args.customer_ids))


def score_history(spark: SparkSession, args: Namespace) -> None:
    """Add point-in-time retail scores for one date to the score history."""
    retail.extend_score_history(
        _warehouse(spark, args), retail_tables(spark, args.data), [args.as_of]
    )


def update_loans(spark: SparkSession, args: Namespace) -> None:
    """Update the balance and servicing status of all retail loans, or only the given ones."""
    loans = retail.update_loans(
        _warehouse(spark, args), retail_tables(spark, args.data), args.as_of, args.loans
    )
    _show(loans.groupBy("servicing_status").count())


def apply_postings(spark: SparkSession, args: Namespace) -> None:
    """Merge the retail transactions posted in one period into the monthly activity table."""
    tables = retail_tables(spark, args.data)
    postings = filter_posted_between(
        tables[TRANSACTIONS], args.posted_from, args.posted_before
    )
    retail.apply_postings(
        _warehouse(spark, args), postings, tables[ACCOUNTS], args.load_no
    )


def stream_ledger(spark: SparkSession, args: Namespace) -> None:
    """Update one of the ledger tables from a stream of raw transactions."""
    job = LEDGER_STREAMS[args.table](_warehouse(spark, args))
    job.start(
        read_inbox(spark, args.inbox, "raw_ledger"), _build_stream_options(args)
    ).awaitTermination()


def stream_loans(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of loans with the active model, using the stored source layer."""
    job = LoanDecisions(_warehouse(spark, args))
    job.start(
        read_inbox(spark, args.inbox, "raw_loans"), _build_stream_options(args)
    ).awaitTermination()


def stream_payments(spark: SparkSession, args: Namespace) -> None:
    """Update retail loan balances and statuses from a stream of payment records."""
    job = LoanStatuses(
        _warehouse(spark, args), retail_tables(spark, args.data), args.as_of
    )
    job.start(
        read_inbox(spark, args.inbox, PAYMENTS), _build_stream_options(args)
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query directly against the Parquet input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


_ARGUMENTS = {
    "--warehouse": {
        "required": True,
        "help": "folder on shared storage in which the jobs keep their results",
    },
    "--extracts": {
        "help": "folder with the bank's eight text extracts; needed unless a source layer is loaded"
    },
    "--data": {"required": True, "help": "folder with the Parquet input tables"},
    "--inbox": {
        "required": True,
        "help": "folder into which Parquet files keep arriving",
    },
    "--as-of": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the business date, as YYYY-MM-DD",
    },
    "--reload": {
        "action": "store_true",
        "help": "read the extracts even if a source layer is already loaded",
    },
    "--stop-after": {
        "choices": STAGES,
        "help": "end after this stage; a later run continues from there",
    },
    "--min-strength": {
        "type": Fraction,
        "default": DEFAULT_FIT_SETTINGS.min_strength,
        "help": "least Gini of a kept metric",
    },
    "--payment": {
        "required": True,
        "type": Decimal,
        "help": "the monthly payment of the loan on offer",
    },
    "--delivery-no": {
        "required": True,
        "type": int,
        "help": "number of this delivery; the same number resumes it",
    },
    "--parquet": {
        "action": "store_true",
        "help": "the delivery is the raw Parquet tables rather than text extracts",
    },
    "--loans": {
        "nargs": "+",
        "type": int,
        "metavar": "loan_id",
        "help": "update only these loans",
    },
    "--load-no": {
        "required": True,
        "type": int,
        "help": "number of this load; each number takes effect once",
    },
    "--posted-from": {
        "type": date.fromisoformat,
        "help": "first UTC posting date of the load",
    },
    "--posted-before": {
        "type": date.fromisoformat,
        "help": "first UTC posting date after the load",
    },
    "--every": {
        "help": "keep running with a batch at this interval, such as '1 minute'; else stop when caught up"
    },
    "--state-partitions": {
        "type": int,
        "help": "tasks that share the state, fixed at the first start",
    },
    "--horizon": {
        "help": "how far out of arrival order rows can come, such as '30 days'; else all ids are kept"
    },
    "--output": {
        "help": "new folder to write the result to as Parquet; else its first rows are shown"
    },
    "delivery": {"help": "folder with the delivered files"},
    "account_id": {"type": int},
    "first_day": {"type": date.fromisoformat},
    "last_day": {"type": date.fromisoformat},
    "loan_ids": {"nargs": "+", "type": int, "metavar": "loan_id"},
    "customer_ids": {"nargs": "+", "type": int, "metavar": "customer_id"},
    "years": {"nargs": "+", "type": int, "metavar": "year"},
    "table": {"choices": LEDGER_STREAMS},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
}

_COMMANDS: dict[Callable[[SparkSession, Namespace], None], list[str]] = {
    load: ["--warehouse", "--data"],
    run: ["--warehouse", "--extracts", "--reload", "--stop-after"],
    refresh: ["delivery", "--warehouse", "--delivery-no", "--parquet"],
    publish: ["--warehouse"],
    history: ["--warehouse"],
    statement: ["--warehouse", "account_id", "first_day", "last_day"],
    refit: ["--warehouse", "--min-strength"],
    rescore: ["--warehouse"],
    rolling_refit: ["--warehouse", "years"],
    prescreen: ["--warehouse", "--as-of", "--payment"],
    report: ["--warehouse"],
    explain: ["--warehouse", "loan_ids"],
    challenge: ["--warehouse"],
    score_customers: ["--warehouse", "--data", "--as-of"],
    consolidate_customers: ["--warehouse", "--data", "--as-of"],
    explain_customers: ["--warehouse", "customer_ids"],
    score_history: ["--warehouse", "--data", "--as-of"],
    update_loans: ["--warehouse", "--data", "--as-of", "--loans"],
    apply_postings: [
        "--warehouse",
        "--data",
        "--load-no",
        "--posted-from",
        "--posted-before",
    ],
    stream_ledger: [
        "table",
        "--warehouse",
        "--inbox",
        "--every",
        "--state-partitions",
        "--horizon",
    ],
    stream_loans: ["--warehouse", "--inbox", "--every", "--state-partitions"],
    stream_payments: [
        "--warehouse",
        "--inbox",
        "--data",
        "--as-of",
        "--every",
        "--state-partitions",
    ],
    query: ["name", "--data", "--output"],
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "lendgauge",
        description="Build, apply and check explainable credit scorecards on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default the one given to spark-submit"
    )
    parser.add_argument(
        "--checkpoint-dir",
        help=f"shared folder for intermediate tables; else {CHECKPOINT_SETTING}",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse)


def _open_warehouse_after_run(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse and warn if the latest run failed checks, since output is stored even when a gate fails."""
    warehouse = _warehouse(spark, args)
    if failed_checks := stages.failed_checks(warehouse):
        log.warning("The latest run failed these checks: %s", ", ".join(failed_checks))
    return warehouse


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(
        args.every, args.state_partitions, getattr(args, "horizon", None)
    )


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
