"""Exceptions that abort a job."""


class TillmartError(Exception):
    """Base class of the errors raised by this library."""


class FeedError(TillmartError):
    """A feed is missing or does not match its expected format."""


class IntegrityError(TillmartError):
    """A job dropped or duplicated rows or monetary amounts. No policy can waive this error."""


class QualityGateError(TillmartError):
    """A step found rule violations or failed checks that were not waived, which blocks publishing."""
