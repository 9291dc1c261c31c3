"""Build, apply and validate explainable credit scorecards on Spark."""

__version__ = "0.1.0"
