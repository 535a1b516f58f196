"""Fault injection: fail a job after it writes data files but before it commits them to the table."""

import threading
from contextlib import contextmanager

from hemoline.runtime.files import create_text
from hemoline.sources import store

_FAILURE_MESSAGE = "made-up stop"

_lock = threading.Lock()
_failed_tables = {}


def inject_failure_at_each_commit(job, folder):
    """Retry ``job`` until it succeeds, injecting commit failures for each table in ``folder``.

    Each table fails once on its initial commit and once on a later commit, if the job makes them.
    """
    with _intercept_commits(folder) as injected_failures:
        while True:
            try:
                result = job()
            except Exception as error:
                if _FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert injected_failures, "the job wrote nothing"
                return result


@contextmanager
def _intercept_commits(folder):
    with _lock:
        _failed_tables[folder] = set()
        store.create_text = _commit_or_fail
    try:
        yield _failed_tables[folder]
    finally:
        with _lock:
            del _failed_tables[folder]
            if not _failed_tables:
                store.create_text = create_text


def _commit_or_fail(spark, path, text):
    table, version_file = path.rsplit("/", 1)
    # Treat a table's initial commit and its later commits as separate failure points.
    failure_point = (table, int(version_file.removesuffix(".json")) == 1)
    with _lock:
        for folder, injected_failures in _failed_tables.items():
            if table.startswith(folder) and failure_point not in injected_failures:
                injected_failures.add(failure_point)
                raise RuntimeError(_FAILURE_MESSAGE)
    create_text(spark, path, text)
