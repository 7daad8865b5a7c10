"""Atomic commits for incrementally loaded data that cannot simply be rebuilt.

Overwriting a Parquet folder deletes before it writes, so a failure in between loses the table.
Instead, each change writes new folders and then adds a small commit record listing the active ones.
Readers use the latest commit, so they see either the old snapshot or the new one, never a mix.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from pathlib import PurePosixPath
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from citytrips.functions.times import month_number
from citytrips.runtime import create_literal_df
from citytrips.schemas import require_schema
from citytrips.sources import files

# Once a month has this many folders in one tier, they are compacted into one in the next tier.
FOLDERS_PER_MERGE = 8


class Version(NamedTuple):
    """A commit record in a ``CommitLog``. Version 0 represents an empty log."""

    number: int
    state: dict


class Batch(NamedTuple):
    """An idempotency key for a write. Batches from the same source must arrive in order."""

    source: str
    number: int = 0


class CommitLog:
    """A single-writer log of numbered JSON commit records under ``<path>/_commits``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = f"{path}/_commits"

    def _numbers(self) -> list[int]:
        names = files.list_names(self.spark, self.folder)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def latest(self) -> Version:
        """Return the latest committed version."""
        if not (version_number := max(self._numbers(), default=0)):
            return Version(0, {})
        text = files.read_text(
            self.spark, f"{self.folder}/{_record_name(version_number)}"
        )
        return Version(version_number, json.loads(text))

    def commit(self, base: Version, **changes) -> Version:
        """Commit the next version after ``base``. Raise ``FileExistsError`` on a write conflict."""
        if max(self._numbers(), default=0) > base.number:
            raise FileExistsError(
                f"{self.folder} was written by another job in the meantime"
            )
        version = Version(base.number + 1, base.state | changes)
        path = f"{self.folder}/{_record_name(version.number)}"
        files.create_text(self.spark, path, json.dumps(version.state))
        return version


def _record_name(version_number: int) -> str:
    return f"{version_number:012d}.json"


def new_folder_name(tier: int = 0) -> str:
    """Generate a unique folder name for data that has been compacted ``tier`` times."""
    return f"data-{tier}-{uuid.uuid4().hex}"


def _parse_tier(entry: str) -> int:
    return int(entry.split("-")[1])


def month_of(entry: str) -> int:
    """Parse the month partition value from a folder or file path, or return 0 if it has none."""
    return int(entry.partition("month=")[2].partition("/")[0] or 0)


class Store:
    """A group of tables that share a ``CommitLog`` and can be updated in one transaction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._log = CommitLog(spark, path)
        self._version = self._log.latest()
        self._state = self._version.state
        self._in_transaction = False
        self._lock = Lock()
        # Maps each path written by this instance to the last version that references it.
        self._made: dict[str, int] = {}

    def section(self, name: str) -> dict:
        """Return a state section: per-table ``folders``, ``applied`` batches or writer ``notes``."""
        return self._state.get(name, {})

    def update(self, created_paths: Collection[str] = (), **sections: dict) -> None:
        """Merge entries into the state sections. Raise on commit if there is a write conflict."""
        with self._lock:
            self._made |= dict.fromkeys(created_paths, self._version.number)
            self._state = self._state | {
                name: self.section(name) | updates for name, updates in sections.items()
            }
            if not self._in_transaction:
                self._commit()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically, or roll them back on error."""
        self._in_transaction = True
        try:
            yield
            self._commit()
        finally:
            self._in_transaction, self._state = False, self._version.state

    def _commit(self) -> None:
        pending_state, self._state = self._state, self._version.state
        if pending_state == self._state:
            return
        self._version = self._log.commit(self._version, **pending_state)
        self._state, version_number = pending_state, self._version.number
        tables = self.section("folders").items()
        active_paths = [
            PurePosixPath(name, entry) for name, entries in tables for entry in entries
        ]
        referenced_paths = {
            str(path) for entry in active_paths for path in (entry, *entry.parents)
        }
        self._made |= dict.fromkeys(
            referenced_paths & self._made.keys(), version_number
        )
        self._made[f"_commits/{_record_name(version_number)}"] = version_number

    def expire(self, keep: int = 0) -> None:
        """Delete paths not referenced by the latest version or the ``keep`` versions before it.

        Only paths written by this instance are deleted, never those from earlier runs.
        """
        for path in [
            p
            for p, last_version in self._made.items()
            if last_version < self._version.number - keep
        ]:
            files.remove(self.spark, f"{self.path}/{path}")
            del self._made[path]


class VersionedTable:
    """A table of Parquet folders tracked in a ``Store``.

    If ``by_month_of`` names a timestamp column, the table is partitioned by its month. When only
    some files in a folder are active, those files are tracked instead of the folder.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        by_month_of: str | None = None,
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.by_month_of = by_month_of
        self.spark = store.spark
        self.path = f"{store.path}/{name}"
        self._staged: list[str] = []

    @property
    def exists(self) -> bool:
        """Whether the table has ever been committed, even if empty."""
        return self.name in self.store.section("folders")

    def folders(self, months: Collection[int] | None = None) -> list[str]:
        """List active folders for the given months (default: all). Month 0 holds null timestamps."""
        active_folders = self.store.section("folders").get(self.name, [])
        return [
            folder
            for folder in active_folders
            if months is None or month_of(folder) in months
        ]

    def has_applied(self, batch: Batch) -> bool:
        """Return whether ``batch`` has already been applied."""
        return self.store.section("applied").get(batch.source, -1) >= batch.number

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the given months (default: all), unaffected by later commits."""
        return self.read_folders(self.folders(months), self.schema)

    def read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        """Read folders written by ``stage``, or individual files within them."""
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def stage(self, df: DataFrame, tier: int = 0) -> list[str]:
        """Write ``df`` to new folders that are not visible to readers until ``commit``.

        Extra columns after the declared schema are also written. There is no shuffle: every task
        writes its own rows for each month, so a skewed month stays distributed across all tasks.
        """
        require_schema(df.schema[: len(self.schema)], self.schema, self.path)
        folder = new_folder_name(tier)
        target_path, staged_folders = f"{self.path}/{folder}", [folder]
        if self.by_month_of is None:
            df.write.parquet(target_path)
        else:
            with_month_df = df.withColumn(
                "month", coalesce(month_number(self.by_month_of), lit(0))
            )
            with_month_df.write.partitionBy("month").parquet(target_path)
            names = files.list_names(self.spark, target_path)
            staged_folders = [
                f"{folder}/{name}" for name in names if name.startswith("month=")
            ]
        self._staged.extend(
            f"{self.name}/{entry}" for entry in (*staged_folders, folder)
        )
        return staged_folders

    def commit(
        self,
        add: list[str],
        drop: Collection[str] = (),
        batch: Batch | None = None,
        **notes,
    ) -> None:
        """Atomically add and drop folders, recording ``notes`` as commit metadata."""
        dropped, created_paths, self._staged = set(drop), self._staged, []
        folders = [folder for folder in self.folders() if folder not in dropped] + add
        applied = {batch.source: batch.number} if batch else {}
        self.store.update(
            created_paths, folders={self.name: folders}, applied=applied, notes=notes
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, skipping the write if ``batch`` has already been applied."""
        if batch is None or not self.has_applied(batch):
            self.commit(self.stage(df), batch=batch)

    def replace(
        self, df: DataFrame, months: Collection[int] | None = None
    ) -> DataFrame:
        """Overwrite the given months (default: all) with ``df`` and return the written rows.

        ``df`` may safely be derived from this table.
        """
        staged_folders = self.stage(df)
        self.commit(staged_folders, drop=self.folders(months))
        return self.read_folders(staged_folders, df.schema)

    def merge_small_folders(self) -> None:
        """Run tiered compaction.

        Keeps each month's folder count and write amplification logarithmic in its number of appends.
        """
        for tier in range(max(map(_parse_tier, self.folders()), default=0) + 1):
            tier_folders = [
                folder for folder in self.folders() if _parse_tier(folder) == tier
            ]
            folders_per_month = Counter(map(month_of, tier_folders))
            if to_compact := [
                folder
                for folder in tier_folders
                if folders_per_month[month_of(folder)] >= FOLDERS_PER_MERGE
            ]:
                self.commit(
                    self.stage(self.read_folders(to_compact, self.schema), tier + 1),
                    drop=to_compact,
                )
