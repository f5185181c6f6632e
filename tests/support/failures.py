"""Helpers for injecting commit failures and inspecting the files a job wrote."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from stockflow.sources.files import Location


@contextmanager
def stopped_at_commit(number, recorded=False):
    """Fail a job at its nth commit, after the data files are written.

    If ``recorded`` is true, the commit is recorded before the failure is raised.
    """
    original_rename = Location.rename
    commit_paths = []

    def rename_or_fail(source, target):
        is_commit = "/_commits/" in target.path
        commit_paths.extend([target.path] * is_commit)
        should_fail = is_commit and len(commit_paths) == number
        if recorded or not should_fail:
            original_rename(source, target)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with patch.object(Location, "rename", rename_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_file_mtimes(directory):
    """Return the modification time of every file under the directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
