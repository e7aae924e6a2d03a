"""File-based leases that enforce a single writer per target across processes and machines."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rodante.errors import TargetBusyError
from rodante.sources.files import Location

LEASE_SECONDS = 120


@contextmanager
def exclusive_lease(
    spark: SparkSession, target: str, seconds: float = LEASE_SECONDS
) -> Iterator[None]:
    """Acquire an exclusive write lease on `target`, or raise `TargetBusyError`.

    Each run writes its own lease file before checking for others, so two runs that start
    together may both fail but never both proceed. A heartbeat thread renews the lease until it is
    released. A lease left by a crashed run expires after `seconds`.
    """
    lease_dir = Location(spark, f"{target}/_leases")
    lease_id = uuid.uuid4().hex
    lease_file = lease_dir / lease_id
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(seconds / 5):
            lease_file.write_text(spark.sparkContext.applicationId)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    lease_file.write_text(spark.sparkContext.applicationId)
    heartbeat_thread.start()
    try:
        renewal_times = lease_dir.children()
        now = renewal_times.pop(lease_id)
        if any(now - renewed_at < seconds for renewed_at in renewal_times.values()):
            raise TargetBusyError(f"another run is writing to {target}")
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lease_file.remove_file()
