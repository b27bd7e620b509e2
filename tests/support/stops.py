"""Inject crashes after a job writes data but before it commits."""

from collections.abc import Callable
from threading import Lock
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from lendlake.sources import files


class SimulatedCrash(Exception):
    pass


def run_with_crashes(job: Callable, commits_per_run: int = 1):
    """Retry the job until it succeeds, crashing any run that would exceed ``commits_per_run``."""
    original_rename, lock = files.rename_if_absent, Lock()
    remaining_commits = 0

    def rename_or_crash(*args) -> bool:
        nonlocal remaining_commits
        with lock:
            remaining_commits -= 1
            if remaining_commits < 0:
                raise SimulatedCrash("stopped by the test")
        return original_rename(*args)

    with patch.object(files, "rename_if_absent", rename_or_crash):
        for crash_count in range(50):
            remaining_commits = commits_per_run
            try:
                result = job()
            except (SimulatedCrash, StreamingQueryException) as error:
                if "stopped by the test" not in str(error):
                    raise
            else:
                assert crash_count > 0, "the job finished before it could be stopped"
                return result
    raise AssertionError("the job makes no progress between stops")
