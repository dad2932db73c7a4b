"""A lease-based lock on shared storage, so only one run at a time writes to a set of tables."""

import logging
import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from hearthbook.sources.folders import Folder

LEASE_SECONDS = 120.0

_log = logging.getLogger(__name__)


class RunInProgressError(RuntimeError):
    """Raised when another run holds the lock."""


@contextmanager
def run_lock(
    folder: Folder, wait_seconds: float = 0, lease_seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Acquire and hold the lock, waiting at most ``wait_seconds`` for it.

    Each run writes its own lock file and then checks for others. If two runs race, at least one
    sees the other and backs off. This needs no atomic rename, so it also works on object stores.
    The holder renews its lease periodically; a crashed run's lock file is ignored once it expires.
    """
    claim = uuid4().hex
    deadline = time.monotonic() + wait_seconds
    while not _try_acquire(folder, claim, lease_seconds):
        if time.monotonic() >= deadline:
            raise RunInProgressError(f"Another run holds {folder.path}.")
        time.sleep(random.uniform(0.2, 1.0))

    finished = threading.Event()
    heartbeat_thread = threading.Thread(
        target=_renew_lease,
        args=(folder, claim, lease_seconds / 4, finished),
        daemon=True,
    )
    heartbeat_thread.start()
    try:
        yield
    finally:
        finished.set()
        heartbeat_thread.join()
        _release(folder, claim)


def _try_acquire(folder: Folder, claim: str, lease_seconds: float) -> bool:
    folder.touch(claim)
    lock_mtimes = folder.listing()
    # Measure lease age with the storage system's clock to avoid clock skew between runs.
    now = lock_mtimes.pop(claim)
    is_contended = any(
        now - renewed_at < lease_seconds for renewed_at in lock_mtimes.values()
    )
    if is_contended:
        _release(folder, claim)
    return not is_contended


def _renew_lease(
    folder: Folder, claim: str, interval: float, finished: threading.Event
) -> None:
    while not finished.wait(interval):
        try:
            folder.touch(claim)
        except Exception:
            _log.exception(
                "Could not renew the lock in %s; will try again.", folder.path
            )


def _release(folder: Folder, claim: str) -> None:
    """Delete only this run's lock file."""
    fs, path = folder.child(claim).hadoop()
    fs.delete(path, False)
