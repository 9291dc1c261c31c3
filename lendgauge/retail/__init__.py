"""Retail banking: a rule-based customer scorecard, loan servicing, lending decisions and data quality audits."""
