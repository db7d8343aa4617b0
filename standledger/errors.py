"""Exceptions for problems that the user can fix."""


class InputError(ValueError):
    """A run is missing a table or column, or contains values of the wrong type."""


class CatalogueError(ValueError):
    """An indicator catalogue cannot be read or fails validation."""


class StoreError(RuntimeError):
    """Stored tables are missing, incomplete or were modified by another job."""
