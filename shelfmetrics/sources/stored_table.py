"""A keyed, merge-on-read Parquet table. Updates only add folders, so they cannot rewrite or corrupt existing data."""

import itertools
import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfmetrics.operators.joins import join_null_safe, union_all
from shelfmetrics.session import create_local_df
from shelfmetrics.sources.files import Folder, Location

COMMITS_PER_SNAPSHOT = 32

# Snapshot metadata listing the buckets inherited unchanged, each with the earlier snapshot that stores it.
_INHERITED_FILE = "_inherited.json"

# Partitions, identified by (commit, bucket) pairs.
_Parts = list[tuple[int, int]]


def _list_partition_numbers(folder: Folder) -> list[int]:
    return sorted(int(name.partition("=")[2]) for name in folder.names())


class StoredTable:
    """A table read by merging the latest ``snapshots/commit=N`` folder with later ``changes/commit=N`` folders.

    The cost of an update is proportional to its size. It is staged and then published by an atomic rename,
    so readers never see a partial update and concurrent writers do not overwrite each other.

    The rows of a commit replace all earlier rows with the same ``key``; without a key, they are
    appended. Rows matching the SQL condition ``deleted_if`` are tombstones that only delete their key.

    ``bucket_by`` is a SQL expression that maps the key to an integer bucket ID of moderate cardinality.
    Each bucket has its own folders, so reads and compaction can skip unrelated buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: str,
        key: Sequence[str] = (),
        deleted_if: str | None = None,
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.key = list(key)
        self.deleted_if = deleted_if
        self.bucket_by = bucket_by

    @property
    def columns(self) -> list[str]:
        """The column names."""
        return StructType.fromDDL(self.schema).names

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the commit numbers of the latest snapshot, if any, and of the changes after it."""
        snapshot = _list_partition_numbers(self.folder / "snapshots")[-1:]
        return snapshot, [
            commit
            for commit in _list_partition_numbers(self.folder / "changes")
            if commit > max(snapshot, default=-1)
        ]

    def _parts(self, kind: str, commits: list[int]) -> _Parts:
        """List the partitions of the given commits. An unbucketed commit is a single partition with bucket 0."""
        partitions = []
        for commit in commits:
            folder = self.folder / kind / f"commit={commit}"
            partitions += [
                (commit, bucket)
                for bucket in (
                    _list_partition_numbers(folder) if self.bucket_by else [0]
                )
            ]
            if kind == "snapshots" and (folder / _INHERITED_FILE).exists():
                partitions += map(tuple, json.loads(folder.read_text(_INHERITED_FILE)))
        return partitions

    def _scan(self, kind: str, partitions: _Parts) -> DataFrame:
        base_path = self.folder / kind
        reader = self.spark.read.schema(f"{self.schema}, commit bigint").option(
            "basePath", str(base_path)
        )
        path_template = "commit={}/bucket={}" if self.bucket_by else "commit={}"
        paths = (
            str(base_path / path_template.format(*partition))
            for partition in partitions
        )
        return reader.parquet(*paths).select(*self.columns, "commit")

    def _overlaid(self, partitions_by_kind: Mapping[str, _Parts]) -> DataFrame:
        scans = {
            kind: self._scan(kind, partitions)
            for kind, partitions in partitions_by_kind.items()
            if partitions
        }
        if not scans:
            return create_local_df(self.spark, [], self.schema)
        df = union_all(list(scans.values()))
        if (
            self.key
            and partitions_by_kind["changes"]
            and len(
                {
                    commit
                    for partitions in partitions_by_kind.values()
                    for commit, _ in partitions
                }
            )
            > 1
        ):
            latest_commits = (
                scans["changes"].groupBy(self.key).agg(F.max("commit").alias("newest"))
            )
            df = join_null_safe(df, latest_commits, self.key, "left").where(
                "newest IS NULL OR commit = newest"
            )
        if self.deleted_if:
            df = df.where(f"({self.deleted_if}) IS NOT TRUE")
        return df.drop("commit", "newest")

    def _publish(
        self,
        df: DataFrame,
        kind: str,
        commits: Iterable[int],
        inherited: _Parts | None = None,
    ) -> None:
        """Commit ``df`` under the first unused number in ``commits``. Nothing is published if all are taken."""
        (self.folder / kind).create()
        df = df.to(StructType.fromDDL(self.schema))
        if self.bucket_by:
            bucketed_df = df.withColumn("bucket", expr(self.bucket_by))
            writer = bucketed_df.hint("rebalance", "bucket").write.partitionBy("bucket")
        else:
            writer = df.write
        with self.folder.staging() as staging_dir:
            writer.parquet(str(staging_dir / "rows"))
            if inherited:
                (staging_dir / "rows").write_text(
                    _INHERITED_FILE, json.dumps(inherited)
                )
            for commit in commits:
                with suppress(FileExistsError):
                    (staging_dir / "rows").move_to(
                        self.folder / kind / f"commit={commit}"
                    )
                    return

    def last_commit(self) -> int:
        """Return the latest commit number, or -1 for a new table."""
        snapshot, changes = self._current()
        return max(snapshot + changes, default=-1)

    def buckets_of(self, keys_df: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the given keys map to."""
        return {
            bucket
            for (bucket,) in keys_df.selectExpr(self.bucket_by or "0")
            .distinct()
            .collect()
        }

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally only from ``buckets``. Later commits do not affect the result."""
        partitions_by_kind = {
            kind: [
                partition
                for partition in self._parts(kind, commits)
                if buckets is None or partition[1] in buckets
            ]
            for kind, commits in zip(
                ("snapshots", "changes"), self._current(), strict=True
            )
        }
        return self._overlaid(partitions_by_kind)

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Insert or replace rows by key. Replaying an already applied ``commit`` number is a no-op."""
        snapshot, changes = self._current()
        next_commit = max(snapshot + changes, default=-1) + 1
        if commit is not None and commit < next_commit:
            return
        if len(changes) >= COMMITS_PER_SNAPSHOT:
            self.compact()
        self._publish(
            df, "changes", itertools.count(next_commit) if commit is None else [commit]
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table contents with ``df``."""
        self._publish(df, "snapshots", itertools.count(self.last_commit() + 1))

    def compact(self) -> None:
        """Merge the changes into a new snapshot to keep reads cheap.

        Only changed buckets are rewritten. A table without a key is append-only, so just their newest partitions
        are merged. This keeps both the partitions per bucket and the rewrites per row logarithmic.
        """
        snapshot, changes = self._current()
        if not changes:
            return
        change_partitions = self._parts("changes", changes)
        partitions_to_merge = []
        inherited = []
        buckets_to_merge = {bucket for _, bucket in change_partitions}
        snapshot_partitions = sorted(self._parts("snapshots", snapshot), reverse=True)
        for index, (commit, bucket) in enumerate(snapshot_partitions):
            previous_commit = next(
                (
                    older_commit
                    for older_commit, other_bucket in snapshot_partitions[index + 1 :]
                    if other_bucket == bucket
                ),
                -1,
            )
            if bucket in buckets_to_merge and (
                self.key or commit - previous_commit <= changes[-1] - commit
            ):
                partitions_to_merge.append((commit, bucket))
            else:
                inherited.append((commit, bucket))
                buckets_to_merge.discard(bucket)
        self._publish(
            self._overlaid(
                {"snapshots": partitions_to_merge, "changes": change_partitions}
            ),
            "snapshots",
            changes[-1:],
            inherited,
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need. Deletion is left to the site's retention policy."""
        snapshot, changes = self._current()
        referenced_snapshots = {
            *snapshot,
            *(commit for commit, _ in self._parts("snapshots", snapshot)),
        }
        return [
            f"{self.folder}/{kind}/commit={commit}"
            for kind, live_commits in (
                ("snapshots", referenced_snapshots),
                ("changes", changes),
            )
            for commit in _list_partition_numbers(self.folder / kind)
            if commit not in live_commits and commit <= max(snapshot, default=-1)
        ]
