"""Custom exceptions raised by Pedalhouse jobs."""


class PedalhouseError(Exception):
    """Base class for all Pedalhouse exceptions."""


class SharedFolderError(PedalhouseError):
    """The session has no shared directory configured that all executors can access."""


class NoExportsError(PedalhouseError):
    """A directory contains no export files, or none that yield rows."""


class FractionalValueError(PedalhouseError):
    """A strict load encountered a fractional bike ID or duration."""


class NoUsableSnapshotError(PedalhouseError):
    """None of the saved station feed responses can be loaded."""


class StagingError(PedalhouseError):
    """A staging directory is missing or incomplete."""


class TableLayoutError(PedalhouseError):
    """The table layout does not support the requested write."""


class WarehouseWriteError(PedalhouseError):
    """A SQL database cannot accept the rows, or the rows written do not match those sent."""


class ModelBuildError(PedalhouseError):
    """A model layer failed to build."""


class ConvergenceError(PedalhouseError):
    """An iterative algorithm did not converge."""
