"""SQL expressions that classify typed transactions, shared by the feature, audit and streaming jobs."""

from lendgauge.functions.dates import utc_date

TRANSFERS = ("transfer_in", "transfer_out")
MONEY_IN = "if(trans_type = 'credit', amount, null)"
MONEY_OUT = "if(trans_type = 'withdrawal', amount, null)"
# String key for the sender of an incoming transfer; null for other rows. A null bank is treated as a distinct bank.
SENDER = """
    if(operation = 'transfer_in', concat(length(partner_account), ':', partner_account, coalesce(bank, '')), null)"""
RECEIVED_ON = utc_date("received_at")


def is_penalty(k_symbol: str = "k_symbol") -> str:
    """Return a null-safe predicate for transactions that charge penalty interest."""
    return f"{k_symbol} <=> 'penalty_interest'"


def is_overdrawn(balance: str = "balance") -> str:
    """Return a predicate for transactions that leave a negative balance."""
    return f"{balance} < 0"
