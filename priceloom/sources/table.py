"""File-based tables with atomic writes.

Overwriting files in place loses data if a job fails between deleting and writing. Instead, each
write is a plain Spark write to a new versioned folder, committed once its `_SUCCESS` marker exists:

    listings/commit=00000001-append/snapshot_date=2026-01-05/part-....parquet
    listings/commit=00000001-append/_SUCCESS
    listings/commit=00000002-patch/snapshot_date=2026-01-05/part-....parquet

Stored files are never moved or deleted, so a refresh does not affect concurrent readers. A
compaction's folder name identifies the commits it supersedes, so readers can skip them. A table
supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from priceloom.functions.documents import KEEP_NULLS_OPTIONS
from priceloom.sources.folders import Folder

# Readers split and skip Parquet by row group, and a default-sized one holds millions of records.
SMALL_ROW_GROUPS = {"parquet.block.row.count.limit": "65536"}

_APPEND = "append"
_REPLACE = "replace"
_PATCH = "patch"
_MERGE = "merge"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_WRITE_OPTIONS = _SUCCESS_MARKER_OPTIONS | SMALL_ROW_GROUPS | KEEP_NULLS_OPTIONS


class Commit(NamedTuple):
    """A single write. `basis` is the upstream table version it was computed from, or 0.

    A merge commit supersedes its own table's earlier commits with a version above `basis`.
    """

    version: int
    kind: str
    basis: int = 0

    @classmethod
    def named(cls, name: str) -> Commit:
        """Parse a commit from its folder name."""
        version, kind, *basis = name.removeprefix("commit=").split("-")
        return cls(int(version), kind, *map(int, basis))

    @property
    def name(self) -> str:
        """The name of the commit's folder."""
        return f"commit={self.version:08d}-{self.kind}" + (
            f"-{self.basis}" if self.basis else ""
        )


@dataclass(frozen=True)
class WriteResult:
    """The output of a single write."""

    table: Table
    folder: Folder
    schema: StructType

    def read(self) -> DataFrame:
        """Read back only the rows stored by this write."""
        return self.table.scan([self.folder], self.schema)

    def count(self) -> int:
        """Return the number of rows written. For Parquet, this comes from the file footers."""
        return self.read().count()


@dataclass(frozen=True)
class Table:
    """A table stored in a folder. If `schema` is set, it reads as empty before the first write.

    `current` is a merge-on-read function for tables whose appends update earlier rows. Each write
    then stores only its own rows, and `compact` persists the merged result.
    """

    folder: Folder
    schema: StructType | None = None
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    current: Callable[[DataFrame], DataFrame] | None = None

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the current rows. If `partitions` is given, others are pruned before file listing."""
        if self.partition_by:
            live = self._live_partitions()
            selected = (
                live if partitions is None else {str(value) for value in partitions}
            )
            folders = [
                folder for value in sorted(selected) for folder in live.get(value, ())
            ]
        else:
            folders = [self.folder / commit.name for commit in self.commits()]
        df = self.scan(folders, self.schema)
        return self.current(df).select(*df.columns) if self.current else df

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows to the table."""
        return self._write(df, _APPEND)

    def insert_absent(
        self, df: DataFrame, key_cols: Sequence[str], partitions: Collection[object]
    ) -> WriteResult:
        """Insert the rows whose key is not already in the table.

        `df` must be unique on `key_cols` and fall within `partitions`. Only those partitions are
        scanned, so the cost scales with the batch rather than the full history.
        """
        return self.append(df.join(self.read(partitions), list(key_cols), "left_anti"))

    def replace(self, df: DataFrame, basis: int = 0) -> WriteResult:
        """Overwrite the whole table with `df`, which may be derived from this table."""
        return self._write(df, _REPLACE, basis)

    def replace_partitions(self, df: DataFrame) -> WriteResult:
        """Atomically overwrite the partitions present in `df`."""
        return self._write(df, _PATCH)

    def compact(self) -> int:
        """Compact recent small commits into one and return the number of rows rewritten.

        For a partitioned table, this covers all appends since the last compaction, plus earlier
        compactions that span no more partitions than are already being rewritten. This keeps the
        number of commits low.
        """
        contents = self._contents()
        if not self.partition_by:
            needs_compaction = len(contents) > 1
            return (
                self.replace(self.read().hint("rebalance")).count()
                if needs_compaction
                else 0
            )

        retained, to_rewrite = list(contents), set()
        appends = [commit for commit in retained[1:] if commit.kind == _APPEND]
        if not appends:
            return 0
        while len(retained) > 1 and (
            retained[-1] >= appends[0] or len(contents[retained[-1]]) <= len(to_rewrite)
        ):
            to_rewrite.update(contents[retained.pop()])
        return self._write(self.read(to_rewrite), _MERGE, retained[-1].version).count()

    def commits(self) -> list[Commit]:
        """Return the completed commits not superseded by a replace or merge, oldest first."""
        return list(self._contents())

    def latest(self) -> Commit:
        """Return the latest completed commit, or a version 0 placeholder if there is none."""
        return max(self.commits(), default=Commit(0, _REPLACE))

    def next_version(self) -> int:
        """Return the version for the next write. Versions of aborted writes are not reused."""
        return max((commit.version for commit in self._begun()), default=0) + 1

    def changed_since(self, version: int) -> list[str]:
        """Return the values of the live partitions written after `version`."""
        changed = (
            parts
            for commit, parts in self._contents().items()
            if commit.version > version
        )
        return sorted({value for parts in changed for value in parts})

    def superseded(self) -> list[Folder]:
        """Return the folders of superseded or aborted writes, which the table owner may delete."""
        live, latest = self._contents(), self.latest()
        obsolete = [
            commit for commit in self._begun() if commit < latest and commit not in live
        ]
        unused = [self.folder / commit.name for commit in obsolete]
        if not self.partition_by:
            return unused
        live_paths = {
            part.path for parts in self._live_partitions().values() for part in parts
        }
        for commit in live:
            parts = list(live[commit].values())
            replaced = [part for part in parts if part.path not in live_paths]
            # Keep the first and last commits even if they have no live rows: the first supersedes
            # older commits and the last records the current version.
            is_removable = replaced == parts and commit not in (min(live), latest)
            unused += [self.folder / commit.name] if is_removable else replaced
        return unused

    def scan(self, folders: Sequence[Folder], schema: StructType | None) -> DataFrame:
        """Read the rows stored in the given folders of this table."""
        spark = self.folder.spark
        if folders:
            paths = [folder.path for folder in folders]
            df = spark.read.load(
                paths, self.file_format, schema, basePath=self.folder.path
            )
            return df.select(*schema.names) if schema else df.drop("commit")
        if not schema:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return spark.range(0).select().to(schema).limit(0)

    def _write(self, df: DataFrame, kind: str, basis: int = 0) -> WriteResult:
        target = self.folder / Commit(self.next_version(), kind, basis).name
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.schema:
            df = df.select(*self.schema.names).to(self.schema)
        if partition_cols:
            # Rebalancing coalesces small partitions into few files and splits large ones across tasks.
            df = df.hint("rebalance", *partition_cols)
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = df.write.format(self.file_format).options(**_WRITE_OPTIONS)
        writer.partitionBy(*partition_cols).save(target.path)
        return WriteResult(self, target, df.schema)

    def _begun(self) -> list[Commit]:
        return sorted(Commit.named(name) for name in self.folder.names("commit=*"))

    def _contents(self) -> dict[Commit, dict[str, Folder]]:
        """Map each live commit to its partition folders, which are fetched in a single listing."""
        candidates, max_version = [], float("inf")
        for commit in reversed(self._begun()):
            if commit.version <= max_version:
                candidates.append(commit)
                supersedes_earlier = commit.kind in (_REPLACE, _MERGE)
                if (
                    supersedes_earlier
                    and (self.folder / commit.name / "_SUCCESS").exists()
                ):
                    max_version = commit.basis if commit.kind == _MERGE else 0
        if not candidates:
            return {}

        names = ",".join(commit.name for commit in candidates)
        entries = self.folder.entries(f"{{{names}}}/{{_SUCCESS,*=*}}")
        contents = {
            Commit.named(name): {} for name, entry in entries if entry == "_SUCCESS"
        }
        for name, entry in entries:
            if entry != "_SUCCESS" and (commit := Commit.named(name)) in contents:
                contents[commit][entry.partition("=")[2]] = self.folder / name / entry
        return contents

    def _live_partitions(self) -> dict[str, list[Folder]]:
        live: dict[str, list[Folder]] = {}
        for commit, parts in self._contents().items():
            for value, folder in parts.items():
                retained = live.get(value, []) if commit.kind == _APPEND else []
                live[value] = [*retained, folder]
        return live


@dataclass(frozen=True, kw_only=True)
class ExtractTable(Table):
    """A table of extracted records, filtered to the extraction that `report` lists for each run."""

    report: Table

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the records from the latest extraction of each run."""
        df = super().read(partitions)
        latest_df = df.join(self.report.read(), ["run_id", "extraction"], "left_semi")
        return latest_df.select(*df.columns)

    def superseded(self) -> list[Folder]:
        """Return superseded folders, including extractions whose runs were all re-extracted."""
        live_versions = self.report.read().agg(F.collect_set("extraction")).first()[0]
        appends = (commit for commit in self.commits()[:-1] if commit.kind == _APPEND)
        unused = [
            self.folder / commit.name
            for commit in appends
            if commit.version not in live_versions
        ]
        return super().superseded() + unused
