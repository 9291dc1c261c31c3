"""Random input tables with realistic edge cases: malformed values, ties, orphaned keys, duplicates and hot keys.

All data, including names and national ids, is synthetic, and the text corruption is intentional.
"""

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from tests.builders import with_ids, utc, write_tables

N_ACCOUNTS = 150
N_CUSTOMERS = 120
MALFORMED_VALUES = [
    None,
    "",
    " ",
    "?",
    "1 250,50",
    "+5",
    "1e3",
    "12.",
    "3.141",
    "99999999999",
    "970229",
    "9706",
    "97061 ",
    "vydaj",
]


class _RandomDataGenerator(Random):
    def dirty(self, value: object) -> str | None:
        draw = self.random()
        if draw < 0.01:
            return self.choice(MALFORMED_VALUES)
        return f"\t {value}\xa0" if draw < 0.05 else str(value)

    def holey(self, **entry: object) -> dict | None:
        """Return an array element, occasionally replacing one field or the whole element with null."""
        draw = self.random()
        return (
            None
            if draw < 0.02
            else entry | {self.choice(list(entry)): None} if draw < 0.08 else entry
        )

    def some(self, factory, max_length: int) -> list | None:
        return (
            None
            if self.random() < 0.05
            else [factory() for _ in range(self.randint(0, max_length))]
        )

    def key(self, n_keys: int) -> int:
        """Return a skewed foreign key: 1 a third of the time, and occasionally a key that does not exist."""
        return 1 if self.random() < 1 / 3 else self.randint(1, n_keys + 2)

    def day(self, start: date, n_days: int, step: int = 1) -> date:
        return start + timedelta(self.randrange(0, n_days, step))

    def money(self, low: int, high: int, step: int = 1) -> Decimal:
        return Decimal(self.randrange(low * 100, high * 100, step)).scaleb(-2)


def write_edge_case_tables(output_dir: str, seed: int = 7) -> str:
    rng = _RandomDataGenerator(seed)
    return write_tables(
        output_dir,
        **_generate_bank_tables(rng),
        raw_ledger=_generate_ledger_rows(rng),
        **_generate_retail_tables(rng),
        **_generate_lending_tables(rng),
    )


def _is_risky_account(account_id: int) -> bool:
    return account_id % 4 == 0


def _generate_bank_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_district() -> dict:
        rates = {
            column: rng.choice(["?", "", "1.5", "2.25", "4", "1000.5"])
            for column in ("a12", "a13")
        }
        return {
            "a2": 'Stráž; "old"',
            "a4": rng.dirty(50_000),
            "a11": rng.dirty("9000.5"),
            **rates,
        }

    def make_order() -> dict | None:
        return rng.holey(
            order_id=rng.randint(1, 400),
            bank_to="AB",
            amount=rng.dirty(rng.money(1, 900)),
        )

    def make_account() -> dict:
        return {
            "district_id": rng.key(6),
            "frequency": rng.dirty(
                rng.choice(["POPLATEK MESICNE", "POPLATEK TYDNE", "other"])
            ),
            "open_date": rng.dirty(f"{rng.day(date(1995, 1, 1), 500):%y%m%d}"),
            "standing_orders": rng.some(make_order, 3),
        }

    def make_card() -> dict | None:
        issued = rng.dirty(f"{rng.day(date(1996, 1, 1), 900):%y%m%d} 00:00:00")
        return rng.holey(
            card_id=rng.randint(1, 300), card_type=rng.dirty("gold"), issued=issued
        )

    def make_holder(account_id: int, role: str) -> dict:
        birth_date = rng.choice([date(1972, 2, 29), rng.day(date(1935, 1, 1), 16_000)])
        return {
            "account_id": account_id,
            "client_id": rng.key(400),
            "disp_type": rng.dirty(role),
            "birth_number": rng.dirty(
                f"{birth_date:%y}{birth_date.month + rng.choice([0, 50]):02d}{birth_date:%d}"
            ),
            "district_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6] * 4 + [99]),
            "cards": rng.some(make_card, 2),
        }

    def make_loan() -> dict:
        account_id = rng.key(N_ACCOUNTS)
        is_default = rng.random() < (0.6 if _is_risky_account(account_id) else 0.1)
        return {
            "account_id": account_id,
            "loan_date": rng.dirty(f"{rng.day(date(1996, 1, 1), 1000, 25):%y%m%d}"),
            "amount": rng.dirty(rng.money(-10, 9000)),
            "duration": rng.dirty(rng.choice([12, 24, 60])),
            "payments": rng.dirty(rng.money(0, 500, 2500)),
            "status": rng.dirty(rng.choice("BD" if is_default else "AC")),
        }

    other_account_ids = range(2, N_ACCOUNTS + 1)
    holders = [make_holder(account_id, "OWNER") for account_id in other_account_ids]
    holders += [
        make_holder(rng.key(N_ACCOUNTS), rng.choice(["DISPONENT", "OWNER"]))
        for _ in range(70)
    ]
    return {
        "raw_districts": with_ids(
            "a1", [*(make_district() for _ in range(6)), {"a3": " "}]
        ),
        "raw_accounts": with_ids(
            "account_id", [{}, *(make_account() for _ in other_account_ids)]
        ),
        "raw_holders": with_ids("disp_id", [{}, *holders]),
        "raw_loans": with_ids("loan_id", [make_loan() for _ in range(300)]),
    }


def _generate_ledger_rows(rng: _RandomDataGenerator) -> list[dict]:
    def make_row(trans_id: int) -> dict:
        account_id = rng.key(N_ACCOUNTS)
        trans_date = rng.day(date(1995, 1, 1), 1400, 5)
        received_date = trans_date + timedelta(
            rng.choice([-2, 0, 0, 0, 0, 1, 30, 180, 400])
        )
        return {
            "trans_id": trans_id,
            "account_id": account_id,
            "trans_date": rng.dirty(f"{trans_date:%y%m%d}"),
            "trans_type": rng.dirty(
                rng.choice(["PRIJEM", "PRIJEM", "VYDAJ", "VYBER", "credit"])
            ),
            "operation": rng.dirty(
                rng.choice(["PREVOD Z UCTU", "PREVOD Z UCTU", "VKLAD", ""])
            ),
            "amount": rng.dirty(rng.money(-5, 300, 250)),
            "balance": rng.dirty(
                rng.money(-400 if _is_risky_account(account_id) else -20, 900, 1000)
            ),
            "k_symbol": rng.dirty(
                rng.choice(
                    ["UROK", "SIPO", " ", 'a;"b"\\ é€\r\n'] * 8 + ["SANKC. UROK"]
                )
            ),
            "bank": rng.choice([None, "AB", " AB", "1"]),
            "partner_account": rng.choice([None, "0", "1", "11", "2"]),
            "received_at": utc(
                received_date.year,
                received_date.month,
                received_date.day,
                rng.choice([0, 23]),
            ),
        }

    rows = [make_row(trans_id) for trans_id in rng.sample(range(1 << 40), 4000)]
    return rows + rng.sample(rows, 100) + [rows[0]] * 500


def _generate_retail_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_income() -> dict | None:
        return rng.holey(
            income_id=rng.randint(1, 3),
            income_type=rng.choice(["salary", "Salary", "rental"]),
            monthly_income=rng.money(-500, 4000, 50_000),
            effective_date=rng.day(date(2026, 6, 1), 180, 45),
        )

    def make_prior_score() -> dict | None:
        return rng.holey(
            score_id=rng.randint(1, 3),
            score_value=rng.randrange(250, 900, 50),
            risk_grade=rng.choice("ABCDEx"),
            score_date=rng.day(date(2025, 1, 1), 600, 150),
        )

    def make_customer() -> dict:
        return {
            "full_name": rng.choice(
                ["Žofie Test", " žofie\t TEST ", "", f"Person {rng.randint(1, 9)}"]
            ),
            "date_of_birth": rng.choice(
                [date(1984, 2, 29), rng.day(date(1950, 10, 3), 20_000, 400)]
            ),
            "national_id": rng.choice(["ab-{}", "AB {}", "{}", "x{}é", "-"]).format(
                rng.key(60)
            ),
            "customer_since_date": rng.day(date(2025, 1, 1), 640),
            "incomes": rng.some(make_income, 6),
            "prior_scores": rng.some(make_prior_score, 4),
        }

    def make_snapshot() -> dict | None:
        return rng.holey(
            snapshot_date=rng.day(date(2026, 7, 1), 91, 7),
            closing_balance=rng.money(0, 30, 1000),
        )

    def make_account() -> dict:
        return {
            "customer_id": rng.key(N_CUSTOMERS),
            "account_type": rng.choice(["savings", "current", "Current"]),
            "open_date": rng.day(date(2020, 1, 31), 2500, 30),
            "status": rng.choice(["active", "active", "dormant", "ACTIVE"]),
            "snapshots": rng.some(make_snapshot, 6),
        }

    def make_transaction() -> dict:
        transaction_date = rng.choice(
            [rng.day(date(2026, 4, 1), 185, 6)] * 9 + [rng.day(date(2010, 1, 1), 6000)]
        )
        posted_date = transaction_date + timedelta(rng.choice([0, 0, 1, 40]))
        return {
            "account_id": rng.key(350),
            "transaction_date": transaction_date,
            "amount": rng.money(-100, 200, 5000),
            "category": rng.choice(
                ["income"] * 90
                + ["food", "Food "] * 60
                + ["Income", "fod", "", "pénz\n🙂 note"]
            ),
            "posted_at": utc(
                posted_date.year,
                posted_date.month,
                posted_date.day,
                rng.choice([0, 23]),
            ),
        }

    return {
        "retail_customers": with_ids(
            "customer_id", [make_customer() for _ in range(N_CUSTOMERS)]
        ),
        "retail_accounts": with_ids("account_id", [make_account() for _ in range(350)]),
        "retail_transactions": with_ids(
            "transaction_id", [make_transaction() for _ in range(2500)]
        ),
    }


def _generate_lending_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def make_product(tenor: int, min_amount: int, max_amount: int) -> dict:
        amounts = {"min_amount": Decimal(min_amount), "max_amount": Decimal(max_amount)}
        return {
            "product_name": "Loan",
            "interest_rate": Decimal(5),
            "tenor_months": tenor,
            **amounts,
        }

    def make_application() -> dict:
        application_date = rng.day(date(2025, 1, 1), 660, 15)
        amount = rng.money(100, 3000, 10_001)
        return {
            "customer_id": rng.key(N_CUSTOMERS),
            "product_id": rng.key(5),
            "application_date": application_date,
            "requested_amount": amount,
            "status": rng.choice(
                ["approved", "approved", "rejected", "pending", "Approved"]
            ),
            "principal_amount": rng.choice([amount] * 5 + [None]),
            "disbursement_date": rng.choice([application_date] * 5 + [None]),
            "collateral": rng.some(
                lambda: rng.holey(
                    collateral_type="car", estimated_value=rng.money(0, 900)
                ),
                2,
            ),
        }

    def make_payment() -> dict:
        return {
            "application_id": rng.key(200),
            "due_date": rng.day(date(2026, 2, 5), 300, 30),
            "amount_due": Decimal(300),
            "amount_paid": rng.money(0, 600),
            "status": rng.choice(["on_time"] * 12 + ["late", "missed", "Missed"]),
        }

    def make_credit_sample_line() -> dict:
        fields = [
            f"A{rng.randint(1, 3)}" for _ in range(rng.choice([21] * 8 + [20, 23]))
        ]
        for position, max_value in ((1, 40), (4, 8000), (12, 70), (20, 2)):
            fields[min(position, len(fields) - 1)] = (
                rng.dirty(rng.randint(1, max_value)) or ""
            )
        text = rng.choice([" ", "  ", "\t"]).join(fields)
        return {"raw_line": rng.choice([text] * 9 + [f" {text}\r", "", None])}

    terms = [
        (12, 500, 2000),
        (6, 1000, 1000),
        (12, 100, 900),
        (0, 900, 100),
        (24, 0, 5000),
    ]
    return {
        "loan_products": with_ids(
            "product_id", [make_product(*term) for term in terms]
        ),
        "loan_applications": with_ids(
            "application_id", [make_application() for _ in range(200)]
        ),
        "loan_payments": with_ids("payment_id", [make_payment() for _ in range(1200)]),
        "credit_sample": with_ids(
            "line_id", [make_credit_sample_line() for _ in range(300)]
        ),
    }
