"""Merge duplicate customer records so that each person is scored on their combined data.

`person_mapping` is the result of `audits.duplicate_customers`: each `customer_id` with its `person_id` and `n_records`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendgauge.functions.arithmetic import to_big_integer
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.literals import is_in, literal
from lendgauge.operators.shaping import union_by_name
from lendgauge.operators.skew import salted_join
from lendgauge.retail.lending import OFFER_GRADES
from lendgauge.retail.tables import ACCOUNTS, APPLICATIONS, CUSTOMERS, RetailTables

HISTORY_COLUMNS = ("incomes", "prior_scores")


def merged_tables(
    tables: RetailTables, person_mapping: DataFrame
) -> dict[str, DataFrame]:
    """Deduplicate customers to one row per person and remap accounts and applications to their `person_id`."""
    id_mapping = person_mapping.filter("n_records > 1").select(
        "customer_id", "person_id"
    )
    return {
        CUSTOMERS: _merge_customer_records(tables[CUSTOMERS], id_mapping),
        ACCOUNTS: _remap_customer_ids(tables[ACCOUNTS], id_mapping, "account_id"),
        APPLICATIONS: _remap_customer_ids(
            tables[APPLICATIONS], id_mapping, "application_id"
        ),
    }


def _merge_customer_records(customers: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Merge duplicates into the `person_id` record, keeping the earliest start date and concatenating histories."""

    def concat_history(column: str) -> str:
        non_empty_history = (
            f"if(size({column}) > 0, struct(customer_id, {column}), null)"
        )
        return f"flatten(sort_array(collect_list({non_empty_history})).{column})"

    merge_exprs = {"customer_since_date": "min(customer_since_date)"} | {
        column: concat_history(column) for column in HISTORY_COLUMNS
    }
    persons = customers.join(id_mapping, "customer_id").groupBy("person_id")
    persons = persons.agg(
        *aliased_columns(**{f"pooled_{name}": sql for name, sql in merge_exprs.items()})
    )
    return (
        customers.join(
            id_mapping.filter("customer_id != person_id"), "customer_id", "left_anti"
        )
        .join(
            persons.withColumnRenamed("person_id", "customer_id"), "customer_id", "left"
        )
        .withColumns(
            column_mapping(
                **{name: f"coalesce(pooled_{name}, {name})" for name in merge_exprs}
            )
        )
        .select(customers.columns)
    )


def _remap_customer_ids(df: DataFrame, id_mapping: DataFrame, key: str) -> DataFrame:
    """Replace `customer_id` with its `person_id`. Rows of unknown or non-duplicated customers are unchanged."""
    joined = salted_join(df, id_mapping, ["customer_id"], key, "left")
    return joined.withColumns(
        column_mapping(customer_id="coalesce(person_id, customer_id)")
    ).select(df.columns)


def check_merge(before: RetailTables, after: RetailTables) -> DataFrame:
    """Reconcile row counts and checksums before and after the merge for each `item` type present.

    The checksum covers every field except `customer_id`, so a duplicated row cannot mask a missing one.
    """

    def hash_rows(tables: RetailTables, is_after: bool) -> DataFrame:
        items = {
            name: tables[name].drop("customer_id") for name in (ACCOUNTS, APPLICATIONS)
        }
        items |= {
            column: tables[CUSTOMERS].selectExpr(f"explode({column})")
            for column in HISTORY_COLUMNS
        }
        return union_by_name(
            df.selectExpr(
                f"{literal(item)} as item",
                f"{literal(is_after)} as is_after",
                "xxhash64(*) as hash",
            )
            for item, df in items.items()
        )

    aggs = aliased_columns(
        n_before="count_if(not is_after)",
        n_after="count_if(is_after)",
        gap=f"sum(if(is_after, 1, -1) * {to_big_integer('hash')})",
    )
    totals = (
        union_by_name([hash_rows(before, False), hash_rows(after, True)])
        .groupBy("item")
        .agg(*aggs)
    )
    return totals.selectExpr(
        "item", "n_before", "n_after", "n_before = n_after and gap = 0 as ok"
    )


def decision_changes(
    person_mapping: DataFrame,
    merged: Mapping[str, DataFrame],
    record_scores: DataFrame,
    person_scores: DataFrame,
) -> DataFrame:
    """Compare each original record's score with the merged person's score and flag changed approval decisions."""
    combined = union_by_name(
        [
            merged[CUSTOMERS].select("customer_id", "customer_since_date"),
            merged[ACCOUNTS].selectExpr("customer_id", "true as is_account"),
            merged[APPLICATIONS].selectExpr("customer_id", "false as is_account"),
        ]
    )
    aggs = aliased_columns(
        person_since="min(customer_since_date)",
        n_accounts="count_if(is_account)",
        n_applications="count_if(not is_account)",
    )

    def prefix_scores(scores: DataFrame, prefix: str) -> DataFrame:
        return scores.selectExpr(
            "customer_id",
            f"score_value as {prefix}_score",
            f"risk_grade as {prefix}_grade",
        )

    persons = (
        combined.groupBy("customer_id")
        .agg(*aggs)
        .join(prefix_scores(person_scores, "person"), "customer_id", "left")
    )
    records = person_mapping.join(
        prefix_scores(record_scores, "record"), "customer_id", "left"
    )
    persons = persons.withColumnRenamed("customer_id", "person_id")
    return salted_join(
        records, persons, ["person_id"], "customer_id", keys_from=person_mapping
    ).selectExpr(
        *"customer_id person_id person_since n_accounts n_applications".split(),
        *"record_score record_grade person_score person_grade".split(),
        f"{is_in('record_grade', OFFER_GRADES)} != {is_in('person_grade', OFFER_GRADES)} as decision_changed",
    )
