"""Exceptions and warnings raised by jobs."""

import warnings


class GrainhouseError(Exception):
    """Base class for expected job failures that are reported to the operator."""


class MissingInputError(GrainhouseError):
    """A required extract, table or set of labels is missing."""


class SchemaError(GrainhouseError):
    """An extract does not match its declared schema."""


class LeakageError(GrainhouseError):
    """A column that leaks the target was requested as a model feature."""


class DataQualityError(GrainhouseError):
    """An enforced data quality rule was violated."""


class PublishBlockedError(DataQualityError):
    """A job depends on a mart that was blocked by the publish gate."""


class DataQualityWarning(UserWarning):
    """A data quality rule was violated, but the job continued and returned its results."""


def report_quality_issue(message: str, strict: bool) -> None:
    """Raise :class:`DataQualityError` if ``strict``, otherwise emit a :class:`DataQualityWarning`."""
    if strict:
        raise DataQualityError(message)
    warnings.warn(message, DataQualityWarning, stacklevel=3)
