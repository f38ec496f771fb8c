"""User-actionable errors. The CLI prints them without a traceback."""


class ZonecastError(Exception):
    """Base error raised when a job cannot proceed with the given inputs."""


class MissingInputError(ZonecastError):
    """Raised when required files, tables, rows or a model are missing."""


class MissingColumnError(ZonecastError):
    """Raised when an input file is missing a required column."""
