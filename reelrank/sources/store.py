"""Versioned snapshots with a commit log, so refreshes are safe to replay.

Parquet tables cannot be updated in place, so every run writes the next version of
each table to its own folder (``<root>/<table>/batch=<id>``) and only then adds a
commit (``<root>/_commits/<number>``).  A run that stops before its commit leaves
nothing visible, and a committed batch id is never applied again.

Commits are numbered without gaps and each states the newest version of every
table.  So the newest one is found by a search over numbers and tells the whole
state, however many runs came before.  A number is given once: of two runs that
commit at the same time, the second fails and leaves the state as it was.

Tables that grow with every run, such as histories, are kept in parts.  Sixteen
parts of one size become one, so a table has few parts and each row is rewritten
a few times at most.

The folder must be shared storage on a cluster (see :mod:`reelrank.session`).
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources import files

#: Parts of one size that are merged into one.
MERGED_PARTS = 16
LEASE_SECONDS = 6 * 3600


class StoreBusyError(RuntimeError):
    """Another run holds the store, or has changed it in the meantime."""


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seen = 0
        self._written: dict[str, dict] = {}
        self._expected: int | None = None

    def table_path(self, table: str, batch_id: str) -> str:
        return f"{self.root}/{table}/batch={batch_id}"

    # -- commit log ------------------------------------------------------------

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}.json"

    def _read_commit(self, number: int) -> dict:
        return json.loads(files.read_bytes(self.spark, self._commit_path(number)) or b"{}")

    def newest(self) -> tuple[int, dict]:
        """Number and content of the newest commit; 0 and an empty one if there is none."""
        there = lambda n: files.exists(self.spark, self._commit_path(n))
        low, step = self._seen, 1
        while there(low + step):
            low, step = low + step, 2 * step
        while step > 1:
            step //= 2
            if there(low + step):
                low += step
        self._seen = low
        return low, self._read_commit(low) if low else {}

    def committed_ids(self) -> list[str]:
        """Committed batch ids, oldest first; reads every commit."""
        return [self._read_commit(n)["batch_id"] for n in range(1, self.newest()[0] + 1)]

    def is_committed(self, batch_id: str) -> bool:
        stated = files.read_bytes(self.spark, f"{self.root}/_batches/{batch_id}")
        return stated is not None and self._read_commit(int(stated)).get("batch_id") == batch_id

    def commit(self, batch_id: str, **info) -> None:
        """Make everything written under ``batch_id`` the newest state."""
        number, before = self.newest()
        if self._expected not in (None, number):
            raise StoreBusyError(f"the lease on {self.root} has run out and another run has committed")
        written = self._written.pop(batch_id, {"tables": {}, "parts": {}})
        state = {
            "batch_id": batch_id,
            "committed_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime()),
            "info": info,
            "tables": before.get("tables", {}) | written["tables"],
            "parts": before.get("parts", {}) | written["parts"],
        }
        # The id first points to a number that is not there yet, which counts as not committed.
        files.write_bytes(self.spark, f"{self.root}/_batches/{batch_id}", str(number + 1).encode(), overwrite=True)
        if not files.write_if_absent(self.spark, self._commit_path(number + 1), json.dumps(state, default=str).encode()):
            raise StoreBusyError(f"another run has committed to {self.root} in the meantime")
        if self._expected is not None:
            self._expected = number + 1

    # -- one run at a time -------------------------------------------------------

    @contextmanager
    def lease(self, seconds: float = LEASE_SECONDS, wait: float = 0) -> Iterator[None]:
        """Hold the store alone, or raise :class:`StoreBusyError` after ``wait`` seconds.

        A lease is a numbered file that only one run can create.  It ends with the
        run, or ``seconds`` after its start if the run died; then another run may
        take the next number, and once it has committed, the old one cannot.
        """
        until = time.time() + wait
        while not (own := self._take_lease(seconds)):
            if time.time() >= until:
                raise StoreBusyError(f"another run holds {self.root}")
            time.sleep(min(5, max(0.1, until - time.time())))
        self._expected = self.newest()[0]
        try:
            yield
        finally:
            self._expected = None
            files.remove_own(self.spark, own)

    def _take_lease(self, seconds: float) -> str | None:
        """Path of a new lease, or None if another run holds one."""
        number = 1  # earlier numbers belong to runs that died
        while stated := files.read_bytes(self.spark, path := f"{self.root}/_lease/{number}"):
            if json.loads(stated)["until"] > time.time():
                return None
            number += 1
        stated = json.dumps({"until": time.time() + seconds}).encode()
        return path if files.write_if_absent(self.spark, path, stated) else None

    # -- tables --------------------------------------------------------------

    def _note(self, kind: str, table: str, batch_id: str, value) -> None:
        self._written.setdefault(batch_id, {"tables": {}, "parts": {}})[kind][table] = value

    def write(self, table: str, batch_id: str, df: DataFrame) -> DataFrame:
        """Write one version of a table and return it read back from storage.

        Reading back cuts the lineage: later steps start from the stored rows,
        not from a recomputation of everything before.
        """
        path = self.table_path(table, batch_id)
        df.write.mode("overwrite").parquet(path)
        self._note("tables", table, batch_id, batch_id)
        return self.spark.read.parquet(path)

    def write_each(self, table: str, batch_ids: list[str], df: DataFrame) -> None:
        """Write the next versions of a table in one job; column ``batch`` tells the version of each row."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{self.root}/{table}")
        for batch_id in batch_ids:
            self._note("tables", table, batch_id, batch_id)

    def append(self, table: str, batch_id: str, df: DataFrame) -> None:
        """Add rows to a table that keeps those of all earlier batches."""
        parts = [tuple(x) for x in self.newest()[1].get("parts", {}).get(table, [])]
        level, merged = 0, [df]
        while len(parts) >= MERGED_PARTS - 1 and all(x[0] == level for x in parts[1 - MERGED_PARTS :]):
            merged += [self.read(table, x[1]) for x in parts[1 - MERGED_PARTS :]]
            parts, level = parts[: 1 - MERGED_PARTS], level + 1
        reduce(DataFrame.unionByName, merged).write.mode("overwrite").parquet(self.table_path(table, batch_id))
        self._note("parts", table, batch_id, [*parts, (level, batch_id)])

    def appended(self, table: str) -> DataFrame | None:
        """All committed rows of a table that grows by :meth:`append`, or None if there are none."""
        parts = self.newest()[1].get("parts", {}).get(table)
        return self.spark.read.parquet(*[self.table_path(table, x[1]) for x in parts]) if parts else None

    def read(self, table: str, batch_id: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(table, batch_id))

    def latest(self, table: str) -> DataFrame | None:
        """The newest committed version of a table, or None if there is none."""
        batch_id = self.newest()[1].get("tables", {}).get(table)
        return None if batch_id is None else self.read(table, batch_id)


def write_report_csv(df: DataFrame, path: str, columns: list[str], order: list[str]) -> None:
    """Overwrite one leaderboard as a single CSV file with a header, rows in order.

    The board holds at most k rows, so one output partition is a fixed bound.
    """
    (
        df.select(*columns, *[c for c in order if c not in columns])
        .coalesce(1)
        .sortWithinPartitions(*order)
        .select(*columns)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )
