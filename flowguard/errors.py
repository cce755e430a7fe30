"""Errors that stop a job before it writes anything."""

from collections.abc import Iterable


class FlowGuardError(Exception):
    """Base class for all errors explicitly raised by the library."""


class MissingInputError(FlowGuardError):
    """Raised when a required file, table or model does not exist."""


class MissingColumnsError(FlowGuardError):
    """Raised when an input lacks required columns; ``columns`` lists all the missing ones."""

    def __init__(self, input_name: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(
            f"{input_name} lacks required columns: {', '.join(self.columns)}"
        )
