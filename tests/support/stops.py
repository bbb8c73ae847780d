"""Fault injection that fails a job after it writes a table's files but before it commits them."""

from contextlib import contextmanager

import pytest

from cartwarden.sources import filesystem


@contextmanager
def stop_before_commit(table, skip=0):
    """Allow ``skip`` commits to the directory named ``table``, then fail the next and expect the block to raise."""
    commit_attempts = []
    create_marker = filesystem.create_marker

    def failing_create_marker(spark, path, text=""):
        if f"/{table}/_commits/" in path:
            commit_attempts.append(path)
            if len(commit_attempts) > skip:
                raise RuntimeError("stopped on purpose")
        create_marker(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(filesystem, "create_marker", failing_create_marker)
        yield
