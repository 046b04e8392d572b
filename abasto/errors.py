"""Exceptions that jobs raise to their callers."""


class AbastoError(Exception):
    """Base class for this library's exceptions."""


class InputError(AbastoError):
    """A required table, column, model or database is missing or invalid."""


class NoTrainingDataError(AbastoError):
    """No product has enough history to train a model."""


class ModelMismatchError(AbastoError):
    """A serialized model's predictions differ from those of the fitted model."""


class ConcurrentWriteError(AbastoError):
    """Another job published to the same output while this one was writing."""


class ConfigurationError(AbastoError):
    """The Spark session is missing a setting that jobs need to run safely."""
