"""Publish results for downstream consumers as plain Parquet at stable paths: `<warehouse>/published/<table>`.

All tables come from one delivery and one scoring run, and the next publication replaces them together. Consumers need
neither this library nor a catalog. Loan tables are range-clustered by `loan_id`, and the ledger is partitioned by year
and bucketed by account, so that a lookup scans little data.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lendgauge.bank.stored_ledger import (
    BOOKING_ORDER,
    YEAR,
    year_partition_filter,
    n_ledger_buckets,
    read_ledger,
)
from lendgauge.concurrency import map_concurrently, run_concurrently
from lendgauge.functions.columns import column_mapping
from lendgauge.functions.literals import literal
from lendgauge.plans import lineage, stages
from lendgauge.plans.lineage import (
    CHECK_TABLE,
    DELIVERY,
    FAILED,
    FEATURES,
    MODEL,
    SCORES,
    SOURCE,
)
from lendgauge.plans.stages import (
    FEATURE_TABLE,
    GRADE_SUMMARY_TABLE,
    POINTS_TABLE,
    SCORE_TABLE,
    ScoringRun,
)
from lendgauge.plans.warehouse import Warehouse
from lendgauge.sources.layout import (
    BucketedTable,
    create_task_per_file_session,
    cluster_by_range,
)
from lendgauge.sources.store import Version

PUBLISHED = "published"
LOAN_TABLES = (FEATURE_TABLE, POINTS_TABLE, SCORE_TABLE)
# `ORIGIN` holds one provenance row: the delivery and versions the other tables came from, and the score gate result.
LEDGER = "ledger"
SCORE_CHECKS = "score_checks"
ORIGIN = "publication"


class Publication:
    """The published tables of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._folder = warehouse.folder(PUBLISHED)

    def replace(self) -> None:
        """Publish the latest scoring run with its features and ledger, unless it is already published.

        The run must be `reportable`, so its features and model have passed their gates. A failed score gate does not
        block the run, and is published with it. The ledger is copied only for a new source layer, without a shuffle.
        """
        self.finish()
        run = ScoringRun.reportable(self._warehouse)
        previous = self.origin()
        if previous and previous[SCORES] == run.output.name:
            return
        source_version = run.source_layer(self._warehouse)
        score_gate = self._score_gate(run)
        tables = {
            name: cluster_by_range(df, "loan_id")
            for name, df in run.tables().items()
            if name in LOAN_TABLES
        }
        tables |= {
            SCORE_CHECKS: score_gate.table(CHECK_TABLE),
            ORIGIN: _build_provenance_row(run, source_version, score_gate),
        }
        with self._folder.change() as staging_dir:

            def copy_ledger_if_changed() -> None:
                if not previous or previous[SOURCE] != source_version.name:
                    self._copy_ledger(source_version, staging_dir)

            def write_table(name: str) -> None:
                tables[name].write.parquet(f"{staging_dir}/{name}")

            run_concurrently(
                self._spark,
                copy_ledger_if_changed,
                lambda: map_concurrently(self._spark, write_table, tables),
            )

    def finish(self) -> None:
        """Complete a publication whose job failed mid-commit. For use by the warehouse's writer."""
        self._folder.finish()

    def exists(self) -> bool:
        """Whether anything has been published."""
        self._folder.require_whole()
        return self._folder.files.exists(self.path(ORIGIN))

    def path(self, table: str) -> str:
        """Return a table's path, which is stable across publications."""
        return f"{self._folder.location}/{table}"

    def table(self, name: str) -> DataFrame:
        """Read a published table as an external consumer would."""
        return self._folder.table(name)

    def origin(self) -> Row | None:
        """Return the provenance row from the `ORIGIN` table, or None before the first publication."""
        return self.table(ORIGIN).first() if self.exists() else None

    def loans(self, loan_ids: Iterable[int]) -> dict[str, DataFrame]:
        """Return the features, points and scores of the given loans."""
        loan_filter = F.col("loan_id").isin(list(loan_ids))
        return {name: self.table(name).filter(loan_filter) for name in LOAN_TABLES}

    def statement(self, account_id: int, start_date: date, end_date: date) -> DataFrame:
        """Return an account's ledger rows in an inclusive date range, scanning only one bucket per year in range."""
        schema = self.table(LEDGER).schema
        origin = self.origin()
        ledger_df = self._ledger_at(
            self._folder.location, origin.n_ledger_buckets, origin[SOURCE]
        ).read(schema)
        date_filter = F.col("trans_date").between(start_date, end_date) & F.expr(
            year_partition_filter(start_date, end_date + timedelta(days=1))
        )
        return ledger_df.filter((F.col("account_id") == account_id) & date_filter).drop(
            YEAR
        )

    def _score_gate(self, run: ScoringRun) -> Version:
        if lineage.latest_gate(self._warehouse, SCORES, run.output) is None:
            stages.gate_scores(self._warehouse, run)
        return lineage.latest_gate(self._warehouse, SCORES, run.output)

    def _copy_ledger(self, source_version: Version, target_dir: str) -> None:
        """Copy the ledger with one task per file, since a task sorts all its input and the load caps rows per file.

        By default Spark would pack files by compressed size, giving one task the rows of many buckets.
        """
        session = create_task_per_file_session(self._spark)
        session.catalog.setCurrentCatalog(self._spark.catalog.currentCatalog())
        session.catalog.setCurrentDatabase(self._spark.catalog.currentDatabase())
        target_table = replace(
            self._ledger_at(
                target_dir, n_ledger_buckets(source_version), source_version.name
            ),
            spark=session,
        )
        target_table.write(read_ledger(replace(source_version, spark=session)).rows)
        target_table.forget()

    def _ledger_at(
        self, base_dir: str, n_buckets: int, source_name: str
    ) -> BucketedTable:
        return BucketedTable(
            self._spark,
            f"{base_dir}/{LEDGER}",
            n_buckets,
            [YEAR],
            BOOKING_ORDER,
            edition=source_name,
        )


def _build_provenance_row(
    run: ScoringRun, source_version: Version, score_gate: Version
) -> DataFrame:
    versions = {
        name: literal(run.output.notes[name]) for name in (SOURCE, FEATURES, MODEL)
    }
    provenance_cols = column_mapping(
        delivery_no=f"int({literal(source_version.notes[DELIVERY])})",
        **versions,
        **{SCORES: literal(run.output.name)},
        passed_score_gate=literal(not score_gate.notes[FAILED]),
        n_ledger_buckets=literal(n_ledger_buckets(source_version)),
    )
    return score_gate.table(GRADE_SUMMARY_TABLE).withColumns(provenance_cols)
