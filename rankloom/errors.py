"""Exceptions that callers can catch and handle."""


class MalformedLineError(ValueError):
    """Raised when a strict-mode read encounters an invalid line."""


class NotEnoughLabelsError(ValueError):
    """Raised when the graph has too few true ranks to learn weights from."""


class StateMismatchError(ValueError):
    """Raised when saved state comes from a run with different settings or a different graph."""


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent run publishes to the same store first."""
