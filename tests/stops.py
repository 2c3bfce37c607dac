"""Fault injection helpers that simulate a cluster failure between a job's writes."""

from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.errors import StreamingQueryException

from hailyard.sources.files import Folder


class Stopped(Exception):
    pass


def crash_after_writes(max_writes):
    """Return a context manager that crashes writes beyond `max_writes`, leaving data files but no commit marker."""
    original_touch = Folder.touch
    write_counter = count()

    def touch_or_crash(folder, name):
        if next(write_counter) >= max_writes:
            raise Stopped
        original_touch(folder, name)

    return patch.object(Folder, "touch", touch_or_crash)


def run_with_crashes(job, writes_per_attempt=1):
    """Retry the job until it succeeds, letting each attempt commit at most `writes_per_attempt` writes."""
    for attempt in range(40):
        try:
            with crash_after_writes(writes_per_attempt):
                result = job()
        except Stopped:
            continue
        except StreamingQueryException as exc:
            if Stopped.__name__ not in str(exc):
                raise
            continue
        assert attempt > 0, "The job was never stopped"
        return result
    raise AssertionError("The job makes no progress")


def table_names(warehouse):
    return sorted(
        path.name
        for path in Path(warehouse.folder.path).iterdir()
        if not path.name.startswith("_")
    )
