"""User-facing exceptions for missing or invalid input."""


class InputError(Exception):
    """Base class for errors caused by input that cannot be processed."""


class MissingInputError(InputError):
    """A required file or table is missing or empty."""


class MissingColumnError(InputError):
    """A table is missing a required column."""


class DamagedInputError(InputError):
    """A file is malformed and cannot be read without losing or misaligning values."""
