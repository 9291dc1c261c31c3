"""Parse, recode and validate raw records. A record is rejected when a required field cannot be parsed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from lendgauge.bank.layouts import LAYOUTS, Layout
from lendgauge.functions.arithmetic import MONEY_TYPE, count_sum, money_sum
from lendgauge.functions.columns import column_mapping, aliased_columns
from lendgauge.functions.literals import literal
from lendgauge.operators.shaping import select_with_barrier, union_by_name


def parse_records(
    records: DataFrame, table: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse records into typed columns, passing `carry` through and adding `reject_reason` (null if valid)."""
    layout = LAYOUTS[table]
    null_checks = (
        f"when {f.name} is null then '{f.source} is missing or unreadable'"
        for f in layout.fields
        if f.required
    )
    return _parse_fields(records, layout, carry).selectExpr(
        "*", f"case {' '.join(null_checks)} end as reject_reason"
    )


def parse_valid_records(
    records: DataFrame, table: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse records into typed columns, passing `carry` through and dropping invalid records."""
    layout = LAYOUTS[table]
    is_complete = " and ".join(
        f"{field.name} is not null" for field in layout.fields if field.required
    )
    return (
        _parse_fields(records, layout, carry)
        .filter(is_complete)
        .selectExpr(*layout.columns, *carry)
    )


def build_typed_table(records: DataFrame, table: str) -> DataFrame:
    """Build the typed table from the valid records, deduplicating re-sent ones."""
    valid_rows = parse_valid_records(records, table)
    return valid_rows.distinct() if LAYOUTS[table].has_resent_copies else valid_rows


def validate_records(
    records: DataFrame, table: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Run `parse_records`, adding a `quarantined` flag and, for rejects, the raw fields as JSON in `raw_record`."""
    raw_record = f"struct({', '.join(LAYOUTS[table].raw_types)}) as raw_record"
    return parse_records(records, table, [raw_record, *carry]).withColumns(
        column_mapping(
            quarantined="reject_reason is not null",
            raw_record="nvl2(reject_reason, to_json(raw_record), null)",
        )
    )


def validate_and_deduplicate(records: DataFrame, table: str) -> DataFrame:
    """Deduplicate re-sent records, recording `n_copies` and the earliest arrival time, then run `validate_records`."""
    layout = LAYOUTS[table]
    arrival_columns = get_arrival_columns(records)
    if layout.has_resent_copies:
        dedup_aggs = aliased_columns(
            n_copies="count(*)", **{name: f"min({name})" for name in arrival_columns}
        )
        counted_records = records.groupBy(*layout.raw_types).agg(*dedup_aggs)
    else:
        counted_records = records.selectExpr("*", "1L as n_copies")
    return validate_records(counted_records, table, ["n_copies", *arrival_columns])


def get_arrival_columns(df: DataFrame) -> list[str]:
    """Return `["received_at"]` if that column exists, else `[]`. The Parquet ledger has it; text extracts do not."""
    return [name for name in df.columns if name == "received_at"]


def get_loaded_rows(
    validated_rows: DataFrame, table: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the typed and `carry` columns of the rows that passed validation."""
    return validated_rows.filter("not quarantined").selectExpr(
        *LAYOUTS[table].columns, *carry
    )


def get_quarantined_rows(validated_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rejected records of all tables as `table_name`, `reject_reason` and `raw_record`."""
    return union_by_name(
        df.filter("quarantined").selectExpr(
            f"{literal(table)} as table_name", "reject_reason", "raw_record"
        )
        for table, df in validated_tables.items()
    )


def quarantine_summary(validated_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rejected records per table and reason."""
    return (
        get_quarantined_rows(validated_tables)
        .groupBy("table_name", "reject_reason")
        .agg(*aliased_columns(n_records="count(*)"))
    )


def summarize_load(validated_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count read, duplicate, rejected and loaded records per table, with the loaded amount as a control total."""

    def summarize_table(table: str, df: DataFrame) -> DataFrame:
        amount = "amount" if "amount" in df.columns else f"cast(null as {MONEY_TYPE})"
        return df.selectExpr(
            f"{literal(table)} as table_name",
            f"{count_sum('n_copies')} as n_read",
            f"{count_sum('n_copies - 1')} as n_repeated",
            "count_if(quarantined) as n_rejected",
            "count_if(not quarantined) as n_loaded",
            f"sum({amount}) filter (where not quarantined) as amount_total",
        )

    return union_by_name(
        summarize_table(table, df) for table, df in validated_tables.items()
    )


def with_standing_orders(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the count and total amount of each account's standing orders."""
    order_aggs = {
        "n_standing_orders": "count(*)",
        "standing_order_total": money_sum("amount"),
    }
    totals = orders.groupBy("account_id").agg(*aliased_columns(**order_aggs))
    return accounts.join(totals, "account_id", "left").fillna(0, list(order_aggs))


def with_cards(dispositions: DataFrame, cards: DataFrame) -> DataFrame:
    """Add the number of cards issued under each disposition and the earliest issue date."""
    card_stats = cards.groupBy("disp_id").agg(
        *aliased_columns(n_cards="count(*)", first_card_date="min(issued_date)")
    )
    return dispositions.join(card_stats, "disp_id", "left").fillna(0, "n_cards")


def _parse_fields(
    records: DataFrame, layout: Layout, carry: Sequence[str]
) -> DataFrame:
    """Parse required fields once per record, and the others only if they are used downstream."""
    required_exprs = {
        field.name: field.expression
        for field in layout.fields
        if field.required and field.read
    }
    other_exprs = [
        f"{field.expression} as {field.name}"
        for field in layout.fields
        if field.name not in required_exprs
    ]
    return select_with_barrier(records, [*other_exprs, *carry], **required_exprs)
