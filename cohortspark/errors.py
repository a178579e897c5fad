"""Exceptions that callers can handle."""


class TrialDataError(Exception):
    """Base class for this package's exceptions."""


class MissingColumnsError(TrialDataError, ValueError):
    """A sample sheet is missing required columns."""


class SheetValidationError(TrialDataError, ValueError):
    """A sheet is malformed, or rows failed validation during a strict load."""


class MissingInputError(TrialDataError, FileNotFoundError):
    """An input folder or a stored table does not exist."""


class ConcurrentModificationError(TrialDataError, RuntimeError):
    """Another job committed to the same store first."""


class OutputInUseError(TrialDataError, FileExistsError):
    """An output path contains data that this package did not write."""


class NotConvergedError(TrialDataError, ArithmeticError):
    """A model did not converge within the iteration limit. This does not imply that no estimate exists."""
