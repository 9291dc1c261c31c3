"""Schemas of the bank's eight source tables: each column's source field, its parser and whether it is required."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from lendgauge.functions.fields import (
    birth_date,
    decimal_number,
    gender,
    label,
    short_date,
    text,
    whole_number,
)
from lendgauge.functions.literals import is_in

# Maps a raw field name to the SQL expression that parses it.
FieldParser = Callable[[str], str]

# The bank's Czech codes and their English labels.
FREQUENCIES = {
    "POPLATEK MESICNE": "monthly",
    "POPLATEK TYDNE": "weekly",
    "POPLATEK PO OBRATU": "after_transaction",
}
DIRECTIONS = {
    "PRIJEM": "credit",
    "VYDAJ": "withdrawal",
    "VYBER": "withdrawal",
}
OPERATIONS = {
    "VKLAD": "cash_deposit",
    "PREVOD Z UCTU": "transfer_in",
    "VYBER": "cash_withdrawal",
    "VYBER KARTOU": "card_withdrawal",
    "PREVOD NA UCET": "transfer_out",
}
PURPOSES = {
    "POJISTNE": "insurance",
    "SLUZBY": "statement_fee",
    "UROK": "interest",
    "SANKC. UROK": "penalty_interest",
    "SIPO": "household",
    "DUCHOD": "pension",
    "UVER": "loan_payment",
}

OWNER = "OWNER"
DISPOSITION_TYPES = (OWNER, "DISPONENT")
# A: repaid. B: closed unpaid. C: active. D: active and in arrears.
LOAN_STATUSES = ("A", "B", "C", "D")
DEFAULT_STATUSES = ("B", "D")
FINISHED_STATUSES = ("A", "B")


@dataclass(frozen=True)
class Field:
    """A typed column and its raw source field. If `read` is None, the field is an id and is copied unchanged."""

    name: str
    source: str
    read: FieldParser | None
    required: bool

    @property
    def expression(self) -> str:
        """The SQL expression that parses this field from a raw record."""
        return self.read(self.source) if self.read else self.source


@dataclass(frozen=True)
class Layout:
    """The schema of one source table.

    Attributes:
        aliases: alternative header names used in the bank's extracts.
        has_resent_copies: whether a record may arrive more than once and must be deduplicated.
    """

    fields: tuple[Field, ...]
    file_name: str
    aliases: Mapping[str, str] = field(default_factory=dict)
    has_resent_copies: bool = False

    @property
    def columns(self) -> list[str]:
        """The typed column names."""
        return [spec.name for spec in self.fields]

    @property
    def expressions(self) -> dict[str, str]:
        """The SQL expression that parses each typed column, keyed by column name."""
        return {spec.name: spec.expression for spec in self.fields}

    @property
    def raw_types(self) -> dict[str, str]:
        """The raw field names and their SQL types."""
        return {
            spec.source: "string" if spec.read else "bigint" for spec in self.fields
        }


def _id_field(name: str, source: str | None = None) -> Field:
    return Field(name, source or name, None, required=True)


def _required_field(name: str, parser: FieldParser, source: str | None = None) -> Field:
    return Field(name, source or name, parser, required=True)


def _optional_field(name: str, parser: FieldParser, source: str | None = None) -> Field:
    return Field(name, source or name, parser, required=False)


def _is_default(status: str) -> str:
    return is_in(text(status), DEFAULT_STATUSES)


LAYOUTS = {
    "district": Layout(
        file_name="district.asc",
        fields=(
            _id_field("district_id", "a1"),
            _required_field("district_name", text, "a2"),
            _required_field("region_name", text, "a3"),
            _optional_field("inhabitants", whole_number, "a4"),
            _optional_field("avg_salary", partial(decimal_number, precision=10), "a11"),
            _optional_field(
                "unemployment_95", partial(decimal_number, precision=5), "a12"
            ),
            _optional_field(
                "unemployment_96", partial(decimal_number, precision=5), "a13"
            ),
            _optional_field("entrepreneurs_per_1000", whole_number, "a14"),
            _optional_field("crimes_95", whole_number, "a15"),
            _optional_field("crimes_96", whole_number, "a16"),
        ),
    ),
    "account": Layout(
        file_name="account.asc",
        aliases={"date": "open_date"},
        fields=(
            _id_field("account_id"),
            _id_field("district_id"),
            _required_field("frequency", partial(label, labels=FREQUENCIES)),
            _required_field("open_date", short_date),
        ),
    ),
    "client": Layout(
        file_name="client.asc",
        fields=(
            _id_field("client_id"),
            _required_field("birth_date", birth_date, "birth_number"),
            _optional_field("gender", gender, "birth_number"),
            _id_field("district_id"),
        ),
    ),
    "disposition": Layout(
        file_name="disp.asc",
        aliases={"type": "disp_type"},
        fields=(
            _id_field("disp_id"),
            _id_field("client_id"),
            _id_field("account_id"),
            _required_field("disp_type", text),
        ),
    ),
    "card": Layout(
        file_name="card.asc",
        aliases={"type": "card_type"},
        fields=(
            _id_field("card_id"),
            _id_field("disp_id"),
            _required_field("card_type", text),
            _required_field("issued_date", short_date, "issued"),
        ),
    ),
    "loan": Layout(
        file_name="loan.asc",
        aliases={"date": "loan_date"},
        fields=(
            _id_field("loan_id"),
            _id_field("account_id"),
            _required_field("loan_date", short_date),
            _required_field("amount", decimal_number),
            _required_field("duration_months", whole_number, "duration"),
            _required_field("monthly_payment", decimal_number, "payments"),
            _required_field("status", text),
            _optional_field("is_bad", _is_default, "status"),
        ),
    ),
    "standing_order": Layout(
        file_name="order.asc",
        fields=(
            _id_field("order_id"),
            _id_field("account_id"),
            _optional_field("bank_to", text),
            _optional_field("account_to", text),
            _required_field("amount", decimal_number),
            _optional_field("k_symbol", text),
        ),
    ),
    "trans": Layout(
        file_name="trans.asc",
        aliases={
            "date": "trans_date",
            "type": "trans_type",
            "account": "partner_account",
        },
        has_resent_copies=True,
        fields=(
            _id_field("trans_id"),
            _id_field("account_id"),
            _required_field("trans_date", short_date),
            _required_field("trans_type", partial(label, labels=DIRECTIONS)),
            _optional_field("operation", partial(label, labels=OPERATIONS)),
            _required_field("amount", decimal_number),
            _required_field("balance", decimal_number),
            _optional_field("k_symbol", partial(label, labels=PURPOSES)),
            _optional_field("bank", text),
            _optional_field("partner_account", partial(text, placeholder="0")),
        ),
    ),
}
