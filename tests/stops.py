"""Fault injection that fails a job after data is written but before it is committed."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

from tradeledger.sources.commits import CommitLog


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def fail_at_commit(number: int):
    """Fail commit ``number`` (1-based) and all later commits. Earlier commits proceed normally."""
    original_add, attempts = CommitLog.add, count(1)

    def add_or_fail(commit_log: CommitLog, record: dict) -> None:
        if next(attempts) >= number:
            raise Stopped
        original_add(commit_log, record)

    with mock.patch.object(CommitLog, "add", add_or_fail):
        yield
