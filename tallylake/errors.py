"""Exceptions that a scheduler or an operator may need to handle separately."""


class DataCheckError(RuntimeError):
    """Stored data violates a constraint that the jobs rely on, such as key uniqueness."""


class ConcurrentWriteError(RuntimeError):
    """Another job modified the same table first. Nothing was committed; retry the job."""
