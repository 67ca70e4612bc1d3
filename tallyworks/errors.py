"""Exceptions that fail a job."""


class MissingInputError(FileNotFoundError):
    """A ledger, saved table or model that a job needs is absent or half-written."""


class IntegrityError(ValueError):
    """A duplicate key or orphaned foreign key would make a join produce incorrect results."""


class InsufficientHistoryError(ValueError):
    """There is not enough history to train and evaluate a model."""
