"""A commit log of a job's completed work, stored alongside its tables."""

import json
import threading
import uuid
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rodante.operators.sizing import Measured
from rodante.sources.files import Location

State = dict[str, Any]


class Journal:
    """A log of versioned JSON files, each a full snapshot of the job's state. The latest version is current.

    Entries are written to a temporary file and then renamed, so readers never see a partial state.
    Entries are immutable. A writer that loses the race for the next version gets FileExistsError.
    """

    def __init__(self, spark: SparkSession, target: str):
        self._folder = Location(spark, f"{target}/_journal")
        self._length = 0
        self._state: State = {}
        # A streaming query commits from its own thread while the caller reads.
        self._lock = threading.Lock()

    def _entry(self, version: int) -> Location:
        return self._folder / f"{version:09d}.json"

    def state(self) -> State:
        """Return the latest state, or an empty dict if nothing has been committed."""
        with self._lock:
            # Versions are contiguous, so exponential search finds the latest without listing the directory.
            version, step = self._length, 1
            while step:
                if self._entry(version + step).exists():
                    version, step = version + step, step * 2
                else:
                    step //= 2
            if version != self._length:
                self._length, self._state = version, json.loads(
                    self._entry(version).read_bytes()
                )
            return self._state

    def record(self, state: State) -> None:
        """Commit `state` as the version after the one last read or written."""
        temp_file = self._folder / f"draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(state))
        with self._lock:
            temp_file.rename_to(self._entry(self._length + 1))
            self._length, self._state = self._length + 1, state


def alternate_slot(slot: str | None) -> str:
    """Return the other blue/green slot, so one directory can be rewritten while the other is read."""
    return "green" if slot == "blue" else "blue"


def get_table_metadata(table: Measured) -> State:
    """Return the schema and size statistics that a journal stores to reopen a table without scanning it."""
    return {
        "schema": table.frame.schema.jsonValue(),
        "rows": table.row_count,
        "bytes": table.column_bytes,
    }


def read_table_from_metadata(
    spark: SparkSession, metadata: State, *paths: str
) -> Measured:
    """Read a Parquet table using the schema and statistics from `get_table_metadata`."""
    df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
        *paths, recursiveFileLookup=True
    )
    return Measured(df, metadata["rows"], metadata["bytes"])
