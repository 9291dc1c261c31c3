"""Exceptions that jobs report to the operator."""


class LendgaugeError(Exception):
    """Base class for all exceptions that the library raises intentionally."""


class ExtractError(LendgaugeError):
    """An extract file is missing or lacks a declared field."""


class NotPublishedError(LendgaugeError):
    """A job requires tables that no upstream job has published."""


class NoUsableMetricError(LendgaugeError):
    """No candidate metric has enough discriminatory power on the training set to build a scorecard."""


class QualityError(LendgaugeError):
    """Output failed a quality check and must not be used."""


class StaleOutputError(LendgaugeError):
    """Stored output was built from a source layer that has since been replaced."""


class IncompleteCommitError(LendgaugeError):
    """A table cannot be read because a commit is only partially applied."""
