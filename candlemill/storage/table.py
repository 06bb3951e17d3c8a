"""A partitioned Parquet table whose writes replace only the affected partitions."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Container, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from candlemill.functions.formulas import derive, comma_separated
from candlemill.operators.keyed import conform_to_schema
from candlemill.operators.skew import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    fits_broadcast,
    repartition_by_ticker,
    get_shuffle_partitions,
    estimate_partition_count,
)
from candlemill.session import preferring
from candlemill.storage import versions
from candlemill.storage.files import Folder
from candlemill.storage.scratch import (
    HIGH_COMPRESSION_CODEC,
    CONCURRENT_WRITER_SETTINGS,
    materialise,
    tidying_up,
    write_and_reload,
    write_parquet,
)

# A layout is a SQL expression for a row's partition ID. `{tasks}` is set from the data size at the first write.
# The partition count is always bounded, either by the number of shuffle tasks or by the number of months.
PARTITION_BY_TICKER = "pmod(hash(ticker), {tasks})"
UNPARTITIONED = "0"

_MANIFEST_FILE = "_contents.json"
# Commit subdirectories that hold partitions: the commit's own rows, and existing rows carried over separately.
_ROWS, _CARRIED = "rows", "carried"


def partition_by_month(column: str) -> str:
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


def months(first: date, last: date = date.max) -> range:
    """Return the range of `partition_by_month` IDs covering `first` to `last`, inclusive."""
    return range(first.year * 100 + first.month, last.year * 100 + last.month + 1)


class CommitManifest(NamedTuple):
    """A commit's data directories and their partition IDs. A linked table has no layout and one directory."""

    layout: str | None
    folders: dict[str, int | None]

    @classmethod
    def of(cls, table_folder: Folder, version: int | None = None) -> CommitManifest:
        for commit in versions.iter_committed_versions(table_folder):
            if version is None or commit.number <= version:
                return cls(*json.loads(commit.folder.read_text(_MANIFEST_FILE)))
        return cls(None, {})

    def within(self, partitions: Container[int] | None) -> list[str]:
        return [
            path
            for path, partition_id in self.folders.items()
            if None in (partition_id, partitions) or partition_id in partitions
        ]


class Table:
    """A versioned table, read with its declared schema. Columns added after a row was written read as null.

    A table without a key is append-only: its data is rewritten only by compaction.
    """

    def __init__(
        self, folder: Folder, schema: StructType, key: Sequence[str], layout: str
    ):
        self.spark = folder.spark
        self.folder = folder
        self.name = folder.path.rpartition("/")[2]
        self.schema = schema
        self.key = list(key)
        self._layout = layout

    def version(self) -> int:
        """Return the latest committed version number, or 0 if the table has never been written."""
        return next(
            (
                version.number
                for version in versions.iter_committed_versions(self.folder)
            ),
            0,
        )

    def read(
        self, version: int | None = None, partitions: Container[int] | None = None
    ) -> DataFrame:
        """Read a snapshot at `version` (default: latest) covering at least `partitions`. Later writes are not visible."""
        return self._scan(CommitManifest.of(self.folder, version).within(partitions))

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that `rows` would be written to."""
        layout = CommitManifest.of(self.folder).layout
        return self.read(
            partitions=_collect_partition_ids(rows, layout) if layout else None
        )

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files removed since `version` and the rows of the files added since then."""
        old_paths, new_paths = (
            CommitManifest.of(self.folder, number).folders.keys()
            for number in (version, None)
        )
        return self._scan(old_paths - new_paths), self._scan(new_paths - old_paths)

    def upsert(
        self,
        rows: DataFrame,
        delete: DataFrame | None = None,
        materialised: bool = False,
    ) -> DataFrame:
        """Upsert `rows`, which must have unique keys, and remove any other keys in `delete`, in one commit.

        The first upsert into a linked table copies it into partitions. Returns `rows` as stored, read back from
        a copy in the commit directory unless they are already `materialised`.
        """
        if not self.key:
            return self._append(rows)
        manifest = CommitManifest.of(self.folder)
        with versions.commit(self.folder, "upsert") as folder:
            batch = conform_to_schema(rows, self.schema)
            if not materialised:
                batch = write_and_reload(
                    batch, folder / "batch", HIGH_COMPRESSION_CODEC
                )
            layout = manifest.layout or self._layout.format(
                tasks=estimate_partition_count(batch, self.read())
            )
            changes = (
                batch
                if delete is None
                else batch.select(*self.key).union(delete.select(*self.key))
            )
            if affected_partitions := _collect_partition_ids(changes, layout):
                if replaced_paths := set(manifest.within(affected_partitions)):
                    added_folders = self._merge(
                        self._scan(replaced_paths), batch, delete, layout, folder
                    )
                else:
                    added_folders = self._write(batch, layout, folder)
                retained_folders = {
                    path: partition_id
                    for path, partition_id in manifest.folders.items()
                    if path not in replaced_paths
                }
                manifest = CommitManifest(layout, retained_folders | added_folders)
            folder.write_text(_MANIFEST_FILE, json.dumps(manifest))
        return batch

    def aligned_tasks(self, min_tasks: int) -> int:
        """Round `min_tasks` up so that, after repartitioning by ticker, each task writes to one table partition."""
        layout_match = re.fullmatch(
            r"pmod\(hash\(ticker\), (\d+)\)",
            CommitManifest.of(self.folder).layout or "",
        )
        num_partitions = int(layout_match[1]) if layout_match else 1
        return math.ceil(min_tasks / num_partitions) * num_partitions

    @tidying_up()
    def upsert_spread(
        self, rows: DataFrame, keys: DataFrame, spread_over: int
    ) -> DataFrame:
        """Upsert large rows into a `PARTITION_BY_TICKER` table, writing them once and without a shuffle.

        `rows` must already be partitioned by ticker into `spread_over` tasks, as given by `aligned_tasks`.
        `keys` must be cheap to read and contain the keys of `rows` plus any keys to delete.
        """
        manifest, added_folders = CommitManifest.of(self.folder), {}
        layout = manifest.layout or self._layout.format(tasks=spread_over)
        tickers = materialise(keys.select("ticker").distinct())
        with versions.commit(self.folder, "upsert") as folder:
            if affected_partitions := _collect_partition_ids(tickers, layout):
                replaced_paths = set(manifest.within(affected_partitions))
                retained_folders = {
                    path: partition_id
                    for path, partition_id in manifest.folders.items()
                    if path not in replaced_paths
                }
                added_folders = self._write(
                    conform_to_schema(rows, self.schema), layout, folder, shuffle=False
                )
                if replaced_paths:
                    other_ticker_rows, unmatched_rows = self._outside(
                        self._scan(replaced_paths), keys, tickers
                    )
                    if not (
                        manifest.layout and fits_broadcast(tickers, MAX_BROADCAST_BYTES)
                    ):
                        other_ticker_rows = repartition_by_ticker(
                            other_ticker_rows, spread_over
                        ).sortWithinPartitions(*self.key)
                    retained_rows = other_ticker_rows.unionByName(
                        repartition_by_ticker(
                            unmatched_rows, spread_over
                        ).sortWithinPartitions(*self.key)
                    )
                    retained_folders |= self._write(
                        retained_rows, layout, folder, shuffle=False, into=_CARRIED
                    )
                manifest = CommitManifest(layout, retained_folders | added_folders)
            folder.write_text(_MANIFEST_FILE, json.dumps(manifest))
        return self._scan(added_folders)

    def replace(self, rows: DataFrame, spread_over: int | None = None) -> DataFrame:
        """Overwrite the table with `rows` and return them as stored.

        For a `PARTITION_BY_TICKER` table, rows already partitioned by ticker into `spread_over` tasks skip the shuffle.
        """
        layout = self._layout.format(
            tasks=spread_over or estimate_partition_count(rows)
        )
        with versions.commit(self.folder, "full") as folder:
            folders = self._write(
                conform_to_schema(rows, self.schema),
                layout,
                folder,
                shuffle=not spread_over,
            )
            folder.write_text(
                _MANIFEST_FILE, json.dumps(CommitManifest(layout, folders))
            )
        return self._scan(folders)

    def link(self, location: str) -> None:
        """Point the table at the external Parquet data in `location`, without copying or ever modifying it."""
        target = Folder(self.spark, location)
        if not target.exists():
            raise FileNotFoundError(f"no table at {location}")
        with versions.commit(self.folder, "link") as folder:
            folder.write_text(
                _MANIFEST_FILE, json.dumps(CommitManifest(None, {target.uri(): None}))
            )

    def compact(self) -> None:
        """Rewrite the table with partition and file counts suited to its current size."""
        if self.version():
            self.replace(self.read())

    def _append(self, rows: DataFrame) -> DataFrame:
        manifest = CommitManifest.of(self.folder)
        layout = manifest.layout or self._layout.format(
            tasks=estimate_partition_count(rows)
        )
        with versions.commit(self.folder, "append") as folder:
            added_folders = self._write(
                conform_to_schema(rows, self.schema),
                layout,
                folder,
                shuffle=layout != UNPARTITIONED,
            )
            folder.write_text(
                _MANIFEST_FILE,
                json.dumps(CommitManifest(layout, manifest.folders | added_folders)),
            )
        return self._scan(added_folders)

    def _merge(
        self,
        existing: DataFrame,
        batch: DataFrame,
        delete: DataFrame | None,
        layout: str,
        folder: Folder,
    ) -> dict[str, int]:
        """Write `batch` together with the `existing` rows whose key is in neither `batch` nor `delete`.

        When the key determines the partition, the shuffle that partitions the output also co-locates each key's rows.
        """
        if (
            not set(re.findall(r"\w+", layout))
            .intersection(self.schema.names)
            .issubset(self.key)
        ):
            return self._write(
                batch.unionByName(existing.join(batch, self.key, "left_anti")),
                layout,
                folder,
            )
        combined = derive(batch, _is_old="false").unionByName(
            derive(existing, _is_old="true")
        )
        if delete is not None:
            combined = combined.unionByName(
                conform_to_schema(delete.select(*self.key), self.schema),
                allowMissingColumns=True,
            )
        sort_columns = ["part", *self.key]
        partitioned = derive(combined, part=layout).repartitionByRange(
            estimate_partition_count(batch, existing), *sort_columns
        )
        flagged = derive(
            partitioned,
            _untouched=f"every(_is_old IS TRUE) OVER (PARTITION BY {comma_separated(sort_columns)})",
        )
        has_null_key = " OR ".join(f"{name} IS NULL" for name in self.key)
        merged = flagged.filter(
            f"NOT _is_old OR _is_old AND (_untouched OR {has_null_key})"
        )
        return _write_partitions(
            merged.select(*self.schema.names, "part").sortWithinPartitions(
                *sort_columns
            ),
            folder,
        )

    def _outside(
        self, rows: DataFrame, keys: DataFrame, tickers: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Anti-join `rows` with `keys`, returning the rows of other tickers and the unmatched rows of `tickers`.

        Partially replaced tickers are found from key columns alone, so fully replaced tickers' data is never shuffled.
        """
        existing_keys = rows.select(*self.key).join(
            broadcast_if_small(tickers), "ticker", "left_semi"
        )
        partial_tickers = materialise(
            existing_keys.join(keys, self.key, "left_anti").select("ticker").distinct()
        )
        candidate_rows, removed_keys = (
            df.join(broadcast_if_small(partial_tickers), "ticker", "left_semi")
            for df in (rows, keys)
        )
        return rows.join(
            broadcast_if_small(tickers), "ticker", "left_anti"
        ), candidate_rows.join(removed_keys, self.key, "left_anti")

    def _write(
        self,
        rows: DataFrame,
        layout: str,
        folder: Folder,
        shuffle: bool = True,
        into: str = _ROWS,
    ) -> dict[str, int]:
        """Write `rows` clustered by key within each partition, so Parquet statistics enable data skipping.

        If `shuffle` is false, the existing Spark partitioning and row order are preserved.
        """
        partitioned = rows.selectExpr(*self.schema.names, f"{layout} AS part")
        sort_columns = ["part", *self.key]
        if shuffle:
            shuffled = (
                partitioned.repartitionByRange(
                    estimate_partition_count(rows), *sort_columns
                )
                if self.key
                else partitioned.hint("rebalance", "part")
            )
            partitioned = shuffled.sortWithinPartitions(*sort_columns)
        with preferring(
            rows.sparkSession, {} if shuffle else CONCURRENT_WRITER_SETTINGS
        ):
            return _write_partitions(partitioned, folder, into)

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [
            path if ":" in path else (self.folder / path).path
            for path in sorted(folders)
        ]
        if not paths:
            return conform_to_schema(self.spark.range(0), self.schema).filter("false")
        # Cap listing parallelism: given many directories, Spark defaults to one task per directory.
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_shuffle_partitions(
                self.spark
            )
        }
        with preferring(self.spark, listing_settings):
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )


def unused_paths(folder: Folder, pinned_versions: Sequence[int] = ()) -> list[str]:
    """List a table's directories that are referenced by neither the latest version nor `pinned_versions`.

    The latest commit and any later versions are excluded, as a job may still be reading or writing them.
    """
    latest_version = next(
        (version.number for version in versions.iter_committed_versions(folder)), 0
    )
    referenced_paths = {
        (folder / path).path
        for version in (latest_version, *pinned_versions)
        for path in CommitManifest.of(folder, version).folders
    }
    unreferenced_paths = []
    for version in versions.list_all_versions(folder):
        if version.number >= latest_version:
            continue
        data_folders = (version.folder / _ROWS, version.folder / _CARRIED)
        partition_paths = [
            (parent / name).path
            for parent in data_folders
            for name in parent.names()
            if name.startswith("part=")
        ]
        if version.number in pinned_versions or not referenced_paths.isdisjoint(
            partition_paths
        ):
            batch_paths = (
                [batch_folder.path]
                if (batch_folder := version.folder / "batch").exists()
                else []
            )
            unreferenced_paths += [
                path
                for path in (*batch_paths, *partition_paths)
                if path not in referenced_paths
            ]
        else:
            unreferenced_paths.append(version.folder.path)
    return unreferenced_paths


def _write_partitions(
    df: DataFrame, commit_folder: Folder, into: str = _ROWS
) -> dict[str, int]:
    write_parquet(df, commit_folder / into, "part", codec=HIGH_COMPRESSION_CODEC)
    partition_names = (
        name for name in (commit_folder / into).names() if name.startswith("part=")
    )
    return {
        f"{commit_folder.path.rpartition('/')[2]}/{into}/{name}": int(
            name.removeprefix("part=")
        )
        for name in partition_names
    }


def _collect_partition_ids(rows: DataFrame, layout: str) -> set[int]:
    return set(rows.selectExpr(f"collect_set({layout})").first()[0])
