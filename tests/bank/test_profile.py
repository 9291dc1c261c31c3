from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from lendgauge.bank.tables import read_typed_tables
from lendgauge.queries import ingestion
from tests.builders import collect_by_key


def test_approx_ledger_profile_is_close_to_exact_values(spark, odd_dir):
    rows_by_month = defaultdict(list)
    for row in read_typed_tables(spark, odd_dir)["trans"].collect():
        rows_by_month[row.trans_date.replace(day=1)].append(row)
    profile = collect_by_key(
        ingestion.approx_ledger_profile(spark, odd_dir), "month_start"
    )

    assert profile.keys() == rows_by_month.keys()
    for month, rows in rows_by_month.items():
        senders = {
            (r.bank, r.partner_account)
            for r in rows
            if r.operation == "transfer_in" and r.partner_account
        }
        amounts = sorted(row.amount for row in rows)
        estimate = profile[month]
        assert estimate.n_transactions == len(rows)
        assert estimate.n_accounts == pytest.approx(
            len({row.account_id for row in rows}), rel=0.03
        )
        assert estimate.n_senders == pytest.approx(len(senders), rel=0.03)
        for quantile, amount in (
            (0.5, estimate.amount_p50),
            (0.95, estimate.amount_p95),
        ):
            assert amount in amounts
            assert (
                bisect_left(amounts, amount)
                <= quantile * len(rows)
                <= bisect_right(amounts, amount) + 1
            )
