"""Fault injection helpers for interrupting a job and checking which files it touched."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping(target: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Raise ``Stop`` on the first call to ``target.name``, or as soon as ``after_calls`` calls have completed."""
    original, results = getattr(target, name), []

    def inject_fault(*args, **kwargs):
        if len(results) < after_calls:
            results.append(original(*args, **kwargs))
        if len(results) >= after_calls:
            raise Stop(name)
        return results[-1]

    with mock.patch.object(target, name, inject_fault):
        yield


def list_files(directory: str | Path) -> set[Path]:
    """List all files under the directory recursively. Spark never reuses a data file name."""
    return {path for path in Path(directory).rglob("*") if path.is_file()}
