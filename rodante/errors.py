"""Exception types that callers may want to handle separately."""

from collections.abc import Iterable


class MissingColumnsError(ValueError):
    """A source is missing required columns."""

    def __init__(self, columns: Iterable[str], reason: str = ""):
        self.columns = sorted(columns)
        super().__init__(
            f"the source lacks required columns: {', '.join(self.columns)}{reason and '; '}{reason}"
        )


class DamagedSourceError(ValueError):
    """A CSV file cannot be fully loaded. `record_no` is 1-based, with 0 for the header.

    For a malformed record, `in_earlier_files` is the number of records in the preceding source files.
    """

    def __init__(
        self, fault: str, file: str, record_no: int, in_earlier_files: int = 0
    ):
        self.fault = fault
        self.file = file
        self.record_no = record_no
        self.in_earlier_files = in_earlier_files
        super().__init__(f"{fault.replace('_', ' ')} in record {record_no} of {file}")


class LoadConflictError(ValueError):
    """A load conflicts with earlier loads into the same target."""


class TargetBusyError(RuntimeError):
    """Another run is writing to the same target."""


class NothingStoredError(LookupError):
    """A table or star schema was read before its first load completed."""


def require_columns(present: Iterable[str], required: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing any required columns that are not present."""
    missing = set(required) - set(present)
    if missing:
        raise MissingColumnsError(missing)
