from datetime import date

from lendgauge.queries.ingestion import recurring_transfers
from tests.builders import with_ids, write_tables


def test_recurring_transfers_report_streaks_gaps_medians_and_standing_orders(
    spark, tmp_path
):
    def make_transfers(
        dates_and_amounts: str, operation="PREVOD NA UCET", bank=None, partner="77"
    ) -> list[dict]:
        common_fields = {
            "operation": operation,
            "bank": bank,
            "partner_account": partner,
        }
        return [
            {"trans_date": item[:6], "amount": item[7:], **common_fields}
            for item in dates_and_amounts.split()
        ]

    q1_payments = "970101:1 970201:1 970301:1"
    ledger = with_ids(
        "trans_id",
        make_transfers("961130:10 961201:5 961231:15.01 970101:30 970601:90")
        + make_transfers(q1_payments, bank="AB")
        + make_transfers(q1_payments, operation="PREVOD Z UCTU")
        + make_transfers("970101:1 970201:1 970401:1 970501:1", partner="78")
        + make_transfers(q1_payments, partner="0")
        + make_transfers(q1_payments, operation="VKLAD"),
    )
    orders = [
        {"order_id": order_id, "account_to": "77", "amount": "1"} for order_id in (1, 2)
    ]
    input_dir = write_tables(
        tmp_path,
        raw_ledger=ledger + ledger[:2],
        raw_accounts=[{"standing_orders": orders}],
    )
    assert sorted(recurring_transfers(spark, input_dir).collect()) == [
        (
            1,
            1,
            "transfer_out",
            date(1996, 11, 30),
            date(1997, 6, 1),
            4,
            4,
            3,
            25.005,
            True,
        ),
        (6, 1, "transfer_out", date(1997, 1, 1), date(1997, 3, 1), 3, 0, 3, 1, False),
        (9, 1, "transfer_in", date(1997, 1, 1), date(1997, 3, 1), 3, 0, 3, 1, False),
    ]
