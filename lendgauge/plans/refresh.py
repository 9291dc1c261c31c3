"""Ingest each delivery of bank data into a warehouse, and publish results only if the feature and model gates pass."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from lendgauge.bank.stored_ledger import LEDGER_TABLE
from lendgauge.functions.literals import create_literal_df
from lendgauge.plans import stages
from lendgauge.plans.lineage import DELIVERY, SOURCE
from lendgauge.plans.publication import Publication
from lendgauge.plans.run import DEFAULT_RUN, RunSettings, run_scorecard
from lendgauge.plans.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh. Fields from `published_no` onward describe the publication after it, if any.

    Attributes:
        n_trans, n_features: the delivery's counts of loaded transactions and feature rows.
        failed_stage: the stage whose quality gate failed, if any.
        published_no: the published delivery number, which is an earlier one if this delivery was blocked.
    """

    delivery_no: int
    n_trans: int
    n_features: int
    failed_stage: str | None
    published_no: int | None = None
    n_scored: int | None = None
    n_approved: int | None = None
    train_bad_rate_by_grade: str | None = None


def refresh(
    warehouse: Warehouse,
    delivery_no: int,
    raw_tables: Mapping[str, DataFrame],
    settings: RunSettings = DEFAULT_RUN,
) -> RefreshResult:
    """Replace the source layer with all eight `raw_tables`, run the scorecard on it, and publish the results.

    A feature or model gate failure is reported in the result rather than raised, and leaves the previous
    publication unchanged. Calling this again with the current delivery number resumes where it stopped, so give a
    corrected delivery a new number.
    """
    publication = Publication(warehouse)
    publication.finish()
    if not warehouse.dataset(SOURCE).current_if({DELIVERY: delivery_no}):
        stages.load_records(warehouse, raw_tables, delivery_no)
    results = run_scorecard(warehouse, None, settings=settings).results
    if "score" in results:
        publication.replace()

    failed_stage = next(
        (stage for stage, result in results.items() if result.problem), None
    )
    n_trans = stages.source_tables(warehouse)[LEDGER_TABLE].count()
    return RefreshResult(
        delivery_no,
        n_trans,
        results["features"].n_rows,
        failed_stage,
        *_get_published_metrics(publication),
    )


def refresh_table(spark: SparkSession, results: Iterable[RefreshResult]) -> DataFrame:
    """Return a DataFrame with one row per `RefreshResult`."""
    schema = """
        delivery_no int, n_trans bigint, n_features bigint, failed_stage string, published_no int, n_scored bigint,
        n_approved bigint, train_bad_rate_by_grade string"""
    return create_literal_df(spark, map(asdict, results), schema)


def _get_published_metrics(publication: Publication) -> tuple:
    if not (origin := publication.origin()):
        return ()
    [counts] = (
        publication.table(stages.SCORE_TABLE)
        .selectExpr("count(*)", "count_if(approved)")
        .collect()
    )
    return origin.delivery_no, *counts, origin.train_bad_rate_by_grade
