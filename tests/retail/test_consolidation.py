from datetime import date

import pytest

from lendgauge.errors import QualityError
from lendgauge.functions.literals import create_literal_df
from lendgauge.plans import retail as jobs
from lendgauge.queries.retail import AS_OF
from lendgauge.retail import consolidation, scorecard
from lendgauge.retail.tables import ACCOUNTS, APPLICATIONS, CUSTOMERS, retail_tables
from tests.builders import collect_by_key, with_ids, write_tables


@pytest.fixture
def tables(spark, tmp_path):
    def make_row(name: str, year: int, *income_ids: int) -> dict:
        incomes = [{"income_id": income_id} for income_id in income_ids] or None
        return {
            "full_name": name,
            "national_id": name[0],
            "customer_since_date": date(year, 1, 1),
            "incomes": incomes,
        }

    rows = [
        make_row("Ann", 2020, 9, 8),
        make_row("Anne", 2010),
        make_row("Anna", 2015, 8, 1),
        make_row("Bo", 2001),
    ]
    accounts = [{"customer_id": customer_id} for customer_id in (3, 1, 4, 99)]
    tables_dir = write_tables(
        tmp_path / "tables",
        retail_customers=with_ids("customer_id", rows)[::-1],
        retail_accounts=with_ids("account_id", accounts),
        loan_applications=with_ids("application_id", accounts[:1]),
    )
    return retail_tables(spark, tables_dir)


def test_surviving_record_keeps_name_and_inherits_data_from_duplicates(spark, tables):
    links = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]
    person_mapping = create_literal_df(
        spark, links, "customer_id bigint, person_id bigint, n_records bigint"
    )
    merged = consolidation.merged_tables(tables, person_mapping)
    ann, bo = (
        row
        for _, row in sorted(collect_by_key(merged[CUSTOMERS], "customer_id").items())
    )
    assert (ann.full_name, ann.customer_since_date.year) == ("Ann", 2010)
    assert [income.income_id for income in ann.incomes] == [9, 8, 8, 1]
    assert bo == tables[CUSTOMERS].filter("customer_id = 4").first()
    assert dict(merged[ACCOUNTS].select("account_id", "customer_id").collect()) == {
        1: 1,
        2: 1,
        3: 4,
        4: 99,
    }
    checks = sorted(consolidation.check_merge(tables, merged).collect())
    assert checks == [
        ("incomes", 4, 4, True),
        (APPLICATIONS, 1, 1, True),
        (ACCOUNTS, 4, 4, True),
    ]


def test_merge_with_missing_and_duplicate_accounts_is_not_stored(
    warehouse, tables, monkeypatch
):
    accounts = (
        tables[ACCOUNTS]
        .filter("account_id != 1")
        .union(tables[ACCOUNTS].filter("account_id = 2"))
    )
    invalid_tables = {
        CUSTOMERS: tables[CUSTOMERS],
        APPLICATIONS: tables[APPLICATIONS],
        ACCOUNTS: accounts,
    }
    monkeypatch.setattr(consolidation, "merged_tables", lambda *_: invalid_tables)
    monkeypatch.setattr(scorecard, "customer_scorecard", lambda *_: None)
    with pytest.raises(QualityError, match=f"some {ACCOUNTS}$"):
        jobs.consolidate_customers(warehouse, tables, AS_OF)
    assert not warehouse.dataset(jobs.CONSOLIDATED).exists()
