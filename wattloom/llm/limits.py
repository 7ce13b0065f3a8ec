"""Warnings for training that stops early at an iteration or size limit."""

import warnings


class LimitReachedWarning(RuntimeWarning):
    """The model is usable, but more iterations or terms would change it. Use a warning filter to make this an error."""


def warn_limit_reached(message: str) -> None:
    """Emit a ``LimitReachedWarning``."""
    warnings.warn(message, LimitReachedWarning, stacklevel=2)
