"""Fault injection helpers that simulate a job crash just before or after a commit."""

from contextlib import contextmanager
from unittest import mock

from podiumfit.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def _crash_at_marker(within: str, create: bool):
    create_marker = files.create_marker

    def mock_create_marker(spark, path):
        should_crash = "/_commits/" in path and within in path
        if create or not should_crash:
            create_marker(spark, path)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with mock.patch.object(files, "create_marker", mock_create_marker):
        yield


def crash_before_commit(within: str = ""):
    """Simulate a crash just before creating a commit marker whose path contains ``within``.

    All of the commit's files have been written but are not yet visible.
    """
    return _crash_at_marker(within, create=False)


def crash_after_commit(within: str = ""):
    """Simulate a crash just after creating a commit marker whose path contains ``within``.

    The commit is visible, but no post-commit step has run.
    """
    return _crash_at_marker(within, create=True)
