"""An exclusive, file-based write lease on a store.

A writer creates its own lease file in the store's ``_writers`` directory, then checks for others. If any is
unexpired, acquisition fails. The holder renews its file with a heartbeat, so a killed job's lease expires
automatically. Expiry is based only on the file system's clock.
"""

import logging
import threading
from collections.abc import Callable

from py4j.protocol import Py4JJavaError

from tillwatch.storage.files import Location, TemporaryFile

log = logging.getLogger(__name__)

RENEWAL_S, LAPSE_S = 10, 90


class StoreInUseError(RuntimeError):
    """Another job is writing to the store."""


class Lease:
    """A write lease, acquired on construction and held until :meth:`release` or the end of a ``with`` block."""

    _held: set["Lease"] = set()

    def __init__(self, lease_dir: Location):
        for lease in list(self._held):
            lease._release_if_abandoned()
        self._file = TemporaryFile(lease_dir.spark, lease_dir.path, "writer")
        self._is_needed: Callable[[], bool] = lambda: True
        self._released = threading.Event()
        self._lock = threading.Lock()

        mtimes = lease_dir.modification_times()
        now = mtimes.pop(self._file.name)
        if any(now - mtime < LAPSE_S for mtime in mtimes.values()):
            self._file.remove()
            raise StoreInUseError(
                f"another job holds a lease in {lease_dir.path}; stop it, or if it was killed wait {LAPSE_S} seconds"
            )
        self._held.add(self)
        threading.Thread(
            target=self._keep_fresh, name="store-lease", daemon=True
        ).start()

    def __enter__(self) -> "Lease":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release()

    def hold_while(self, is_needed: Callable[[], bool]) -> None:
        """Release the lease once ``is_needed`` returns false, e.g. after a stream terminates."""
        self._is_needed = is_needed

    def release(self) -> None:
        with self._lock:
            if not self._released.is_set():
                self._released.set()
                self._held.discard(self)
                self._file.remove()

    def _release_if_abandoned(self) -> None:
        if not self._is_needed():
            self.release()

    def _keep_fresh(self) -> None:
        while not self._released.wait(RENEWAL_S):
            try:
                self._release_if_abandoned()
                with self._lock:
                    if not self._released.is_set():
                        self._file.touch()
            except Py4JJavaError as error:
                log.warning(
                    "could not renew the lease %s: %s",
                    self._file.path,
                    error.java_exception,
                )
