"""Classify write failures and retry only the transient ones."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

from py4j.protocol import Py4JJavaError

T = TypeVar("T")

_LOG = logging.getLogger(__name__)

# JVM exception classes; subclasses also match. The permanent ones extend IOException too.
_TRANSIENT_EXCEPTIONS = {"IOException", "TimeoutException", "FetchFailedException"}
_PERMANENT_EXCEPTIONS = {
    "AccessControlException",
    "AccessDeniedException",
    "FileAlreadyExistsException",
    "FileNotFoundException",
    "ParentNotDirectoryException",
    "QuotaExceededException",
    "UnsupportedFileSystemException",
}
# Spark reports lost executors and shuffle files in the error message, with no chained cause.
_TRANSIENT_MESSAGES = (
    "ExecutorLostFailure",
    "FetchFailedException",
    "indeterminate output",
)


def _iter_causes(error: Py4JJavaError) -> Iterator:
    cause = error.java_exception
    while cause is not None:
        yield cause
        cause = cause.getCause()


def _iter_class_hierarchy(cause) -> Iterator[str]:
    java_class = cause.getClass()
    while java_class is not None:
        yield java_class.getSimpleName()
        java_class = java_class.getSuperclass()


def is_transient(error: BaseException) -> bool:
    """Check for a storage, network or executor failure, as opposed to a data or request error."""
    if not isinstance(error, Py4JJavaError):
        return isinstance(error, (ConnectionError, TimeoutError))
    class_names = {
        name for cause in _iter_causes(error) for name in _iter_class_hierarchy(cause)
    }
    if class_names & _PERMANENT_EXCEPTIONS:
        return False
    message = error.java_exception.getMessage() or ""
    return bool(class_names & _TRANSIENT_EXCEPTIONS) or any(
        pattern in message for pattern in _TRANSIENT_MESSAGES
    )


@dataclass(frozen=True)
class RetryPolicy:
    """Retries an action on transient failures with exponential backoff.

    Spark already retries individual tasks. This handles outages that outlast those retries.
    """

    max_retries: int = 10
    first_wait_seconds: float = 1.0
    max_wait_seconds: float = 60.0

    def run(self, action: Callable[[], T]) -> T:
        for attempt in range(self.max_retries):
            try:
                return action()
            except Exception as error:
                if not is_transient(error):
                    raise
                wait_seconds = min(
                    self.first_wait_seconds * 2**attempt, self.max_wait_seconds
                )
                _LOG.warning(
                    "Retry %d follows in %.0f s: %s", attempt + 1, wait_seconds, error
                )
                time.sleep(wait_seconds)
        return action()
