"""Non-retryable errors that require operator intervention."""


class TillwatchError(Exception):
    """Base class for errors that the CLI reports without a traceback."""


class MissingInputError(TillwatchError):
    """A table, topic or model was not found at the specified location."""


class UnsafeOutputError(TillwatchError):
    """Writing to this location would destroy or hide data that the job does not own."""


class UntrainableError(TillwatchError):
    """The training data is empty or contains only one class, so no model can be trained."""


class FailedFitError(TillwatchError):
    """The model failed to converge or does not fit its training data, so it must not be used."""
