"""Lease-based locking that allows one load at a time. The holder periodically renews a short-lived lease.

A killed load stops renewing, so the next load takes over automatically within one lease term. A holder that is
still running after its lease expires is fenced off: once another writer has committed, all of its commits fail.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from threading import Event, Thread

from starloom.sources.store import ConcurrentWriteError, TableStore

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


class LoadInProgressError(RuntimeError):
    """Raised when another load holds the warehouse lease."""


@dataclass(frozen=True)
class LeaseSettings:
    """Lease timing: ``renewal`` is the renewal interval and ``term`` is the time to live after the last renewal."""

    term: timedelta = timedelta(minutes=2)
    renewal: timedelta = timedelta(seconds=20)


def _get_active_lease(store: TableStore) -> dict | None:
    store.refresh()
    lease = store.note("lease")
    return (
        lease
        if lease and datetime.fromisoformat(lease["until"]) > datetime.now(UTC)
        else None
    )


def _load_in_progress_error(store: TableStore, lease: dict) -> LoadInProgressError:
    return LoadInProgressError(f"application {lease['holder']} holds {store.root}")


def require_no_active_load(store: TableStore) -> None:
    """Refresh the store to its latest commit and raise ``LoadInProgressError`` if a lease is still active."""
    if lease := _get_active_lease(store):
        raise _load_in_progress_error(store, lease)


def _wait_for_lease_expiry(store: TableStore) -> None:
    """Poll until the lease expires or is released. Raise if it is renewed, since its holder is then still running."""
    initial_lease = lease = _get_active_lease(store)
    while lease:
        if lease != initial_lease:
            raise _load_in_progress_error(store, lease)
        time.sleep(_POLL_SECONDS)
        lease = _get_active_lease(store)


@contextmanager
def load_lease(
    store: TableStore, settings: LeaseSettings = LeaseSettings()
) -> Iterator[None]:
    """Acquire the store's lease and renew it until the block exits, or raise ``LoadInProgressError``."""
    holder = store.spark.sparkContext.applicationId
    stop_event = Event()

    def write_lease() -> None:
        store.commit(
            notes={
                "lease": {
                    "holder": holder,
                    "until": (datetime.now(UTC) + settings.term).isoformat(),
                }
            }
        )

    def renew_until_stopped() -> None:
        while not stop_event.wait(settings.renewal.total_seconds()):
            try:
                write_lease()
            except ConcurrentWriteError:
                return
            except Exception:
                logger.warning(
                    "the lease on %s could not be renewed this time",
                    store.root,
                    exc_info=True,
                )

    _wait_for_lease_expiry(store)
    try:
        write_lease()
    except ConcurrentWriteError as error:
        raise LoadInProgressError(
            f"another load has just taken {store.root}"
        ) from error
    renewal_thread = Thread(
        target=renew_until_stopped, name="lease-renewal", daemon=True
    )
    renewal_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        renewal_thread.join()
        with suppress(ConcurrentWriteError):
            store.commit(notes={"lease": None})


def revoke_lease(store: TableStore) -> None:
    """Revoke the lease of a hung load. Any further commits from that load will fail."""
    store.refresh()
    store.commit(notes={"lease": None})
