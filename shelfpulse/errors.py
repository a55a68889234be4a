"""Exceptions that callers can handle."""

from __future__ import annotations

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when an input is invalid."""


class UnsupportedFormatError(InputError):
    """Raised when a file extension does not match a supported format."""


class MissingColumnsError(InputError):
    """Raised when a dataset is missing required columns."""

    def __init__(self, dataset: str, missing: Iterable[str], present: Iterable[str]):
        self.dataset = dataset
        self.missing = sorted(missing)
        super().__init__(
            f"{dataset} lacks the columns {', '.join(self.missing)}; "
            f"it has {', '.join(present) or 'none'}"
        )


class NoSuccessfulLookupError(InputError):
    """Raised when no tax ID has a usable registry page."""
