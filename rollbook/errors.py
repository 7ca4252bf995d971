"""Rollbook exception types."""


class RollbookError(Exception):
    """Base exception that lets callers distinguish a rejected job from an unexpected failure."""


class ConfigError(RollbookError):
    """A feed, rule, metric, privacy policy or job setting is invalid."""


class RequestError(RollbookError):
    """The requested run, source, metric or dimension is unknown or not allowed."""


class StoreError(RollbookError):
    """A table is missing, a write does not fit its table, or another writer came first."""
