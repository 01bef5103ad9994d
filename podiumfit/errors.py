"""Errors raised when the input or the session cannot support the requested work."""


class PodiumfitError(ValueError):
    """Base class of every error that the library raises on purpose."""


class ConfigurationError(PodiumfitError):
    """An argument or a session setting is missing or out of range."""


class MissingInputError(PodiumfitError):
    """A table, a column or a saved model that the job needs is absent."""


class EmptyDataError(PodiumfitError):
    """A training set, validation set, test set or fold holds no usable rows."""


class FitError(PodiumfitError):
    """The data does not determine the model, or the solver did not reach its optimum."""
