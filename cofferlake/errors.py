"""Errors that stop a job before it publishes anything."""


class QualityError(RuntimeError):
    """Raised when a blocking data quality check fails."""


class PrivacyError(RuntimeError):
    """Raised when personal data would be written to a prohibited location."""
