"""Track each version's lineage and quality gate results, so that no job builds on stale or invalid data.

A version's metadata records its upstream versions, back to the source layer and its delivery number. Gate results
are stored with the name of the version that was validated, and apply only to that version.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame

from lendgauge.errors import QualityError, StaleOutputError
from lendgauge.functions.literals import create_literal_df
from lendgauge.operators.totals import observe_aggregates
from lendgauge.plans.warehouse import Warehouse
from lendgauge.sources.store import VersionedDataset, Version

# The datasets of the learned scorecard, in dependency order.
SOURCE = "source"
FEATURES = "features"
MODEL = "model"
SCORES = "scores"
CHECK_TABLE = "checks"
# Metadata keys: the delivery number, whether a version's gate must run before it is used, and the failed checks.
DELIVERY = "delivery"
NEEDS_GATE = "needs_gate"
FAILED = "failed"


def build_lineage_notes(dataset: str, version: Version | None) -> dict[str, Any]:
    """Return the lineage metadata for outputs built from this version: its name and its own upstream lineage."""
    if version is None:
        return {}
    upstream = {
        key: version.notes[key]
        for key in (DELIVERY, SOURCE, FEATURES)
        if key in version.notes
    }
    return upstream | {dataset: version.name}


def gate_history(warehouse: Warehouse, dataset: str) -> VersionedDataset:
    """Return the history of a dataset's quality gate runs."""
    return warehouse.dataset(f"checks/{dataset}")


@contextmanager
def gate_record(
    warehouse: Warehouse,
    dataset: str,
    version: Version,
    checks: DataFrame,
    beside: Mapping[str, DataFrame] | None = None,
) -> Iterator[Version]:
    """Run a version's `checks`, and commit the results with any extra tables in `beside` when the block exits.

    The yielded record lists the failed checks in `notes[FAILED]`.
    """
    checks, observation = observe_aggregates(
        checks, failed="collect_list(if(ok, null, check_name))"
    )
    with gate_history(warehouse, dataset).draft(
        notes={dataset: version.name}
    ) as record:
        record.write({CHECK_TABLE: checks, **(beside or {})})
        record.notes[FAILED] = observation.get["failed"]
        yield record


def latest_gate(warehouse: Warehouse, dataset: str, version: Version) -> Version | None:
    """Return the latest gate record for this exact version, or None if its gate has not run."""
    records = gate_history(warehouse, dataset).newest_first()
    return next(
        (record for record in records if record.notes.get(dataset) == version.name),
        None,
    )


def require_usable_features(warehouse: Warehouse, features: Version) -> Version:
    """Validate that downstream jobs may use this features version, and return it.

    Raises:
        StaleOutputError: if another source layer has been loaded since it was built.
        QualityError: if it failed its quality gate, or a required gate has not run yet.
    """
    source = warehouse.dataset(SOURCE)
    if source.exists() and features.notes.get(SOURCE) != source.current().name:
        raise StaleOutputError(
            f"Features version {features.number} predates the source layer; run the scorecard again"
        )
    record = latest_gate(warehouse, FEATURES, features)
    if record is None and features.notes.get(NEEDS_GATE):
        raise QualityError(
            f"Features version {features.number} has not been through its gate; run the scorecard again"
        )
    if record and record.notes[FAILED]:
        raise QualityError(
            f"Features version {features.number} failed its gate: {', '.join(record.notes[FAILED])}"
        )
    return features


def get_usable_features(warehouse: Warehouse) -> Version:
    """Return the current features version, validated by `require_usable_features`."""
    return require_usable_features(warehouse, warehouse.dataset(FEATURES).current())


def version_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per stored version, with its delivery number, upstream version numbers and gate result."""

    def iter_version_rows(dataset: str) -> Iterator[dict]:
        failures_by_version = {}
        for record in gate_history(warehouse, dataset).newest_first():
            failures_by_version.setdefault(record.notes[dataset], record.notes[FAILED])
        for version in warehouse.dataset(dataset).newest_first():
            failed_checks = failures_by_version.get(version.name)
            inputs = {
                name: version.notes[name]
                for name in (SOURCE, FEATURES, MODEL)
                if name in version.notes
            }
            yield {
                "dataset": dataset,
                "version_no": version.number,
                "delivery_no": version.notes.get(DELIVERY),
                **{
                    f"{name}_no": warehouse.dataset(name).version(version_name).number
                    for name, version_name in inputs.items()
                },
                "passed": None if failed_checks is None else not failed_checks,
                "failed_checks": failed_checks,
            }

    schema = """
        dataset string, version_no int, delivery_no int, source_no int, features_no int, model_no int, passed boolean,
        failed_checks array<string>"""
    rows = [
        row
        for dataset in (SOURCE, FEATURES, MODEL, SCORES)
        for row in iter_version_rows(dataset)
    ]
    return create_literal_df(warehouse.spark, rows, schema)
