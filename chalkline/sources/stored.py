"""Incrementally updated Parquet tables.

Each write is a commit in its own directory and becomes visible once Spark writes the success
marker. An interrupted write therefore leaves the table unchanged, and the cost of an update is
proportional to its size. Each commit has a label that acts as an idempotency key, so replaying a
batch is safe. Files are never overwritten or deleted. Concurrent writers are not supported.

Small commits are compacted into one. An older commit is included only once the newer ones together
reach its size, so write amplification stays logarithmic however long a stream runs.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from chalkline.sources import folders
from chalkline.sources.scratch import materialize

# Compact the newest commits when the number of active commits exceeds this threshold.
MAX_UPDATES = 16
# Bucket IDs are persisted, so this must not change while a bucketed table is in use.
N_BUCKETS = 32

# Kind prefix for compacted commits: `since<N>` supersedes all prior commits numbered N or higher.
_MERGED_SINCE = "since"
_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_COMMIT_PATH_PATTERN = re.compile(
    rf".*/commit=(\d+)/kind=(\w+)/label=({_LABEL_PATTERN})"
)


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"commit={self.number}/kind={self.kind}/label={self.label}"


@dataclass
class StoredTable(ABC):
    """A table stored as commits under `path`, with a DDL `schema` and optional `partition_by`.

    If `bucket_by` is set, rows are also partitioned by a hash of those columns, so lookups can
    avoid a full table scan.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the table's schema."""
        return StructType.fromDDL(self.schema).names

    def read(
        self, as_of: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot just after the commit labeled `as_of`.

        If `near` is given, prune the scan to the buckets that its rows hash to.
        """
        predicate = lit(True)
        if near is not None and self.bucket_by:
            predicate = col("bucket").isin(
                near.agg(collect_set(self._bucket())).first()[0]
            )
        df = self._combined(self._in_effect(as_of), predicate)
        return df.where("removed IS NOT TRUE").select(self.columns)

    @abstractmethod
    def _combined(self, commits: Sequence[_Commit], predicate: Column) -> DataFrame:
        """Merge the rows in `commits` that match `predicate`, including tombstones."""

    def labels(self) -> list[str]:
        """Return the labels of completed commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents with `df`."""
        self._commit(df.select(self.columns), "full", label)

    def _change(self, df: DataFrame, kind: str, label: str | None) -> None:
        """Commit `df` and compact if needed. Skip empty writes unless a label must be recorded."""
        if label is None and (df := materialize(df)).isEmpty():
            return
        self._commit(df, kind, label)
        if len(commits := self._in_effect()) > MAX_UPDATES:
            self._merge_newest(commits)

    def _merge_newest(self, commits: list[_Commit]) -> None:
        sizes = [
            folders.get_size_bytes(self.spark, f"{self.path}/{commit.folder}")
            for commit in commits
        ]
        start = len(commits) - max(2, MAX_UPDATES // 2)
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        if start:
            df = self._combined(commits[start:], lit(True)).select(
                *self.columns, "removed"
            )
            self._commit(df, f"{_MERGED_SINCE}{commits[start].number}", None)
        else:
            self.replace(self.read())

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> None:
        label = label or f"{kind}-{uuid.uuid4().hex}"
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if label in self.labels():
            return
        partition_cols = list(self.partition_by)
        if self.bucket_by:
            partition_cols.append("bucket")
            df = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", *partition_cols
            )
        writer = df.write.options(**folders.SUCCESS_MARKER_OPTIONS).partitionBy(
            *partition_cols
        )
        writer.parquet(f"{self.path}/{_Commit(self._catch_up(), kind, label).folder}")

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(N_BUCKETS)).cast("int")

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        partition_schema = "commit int, kind string, label string, bucket int"
        schema = f"{self.schema}, removed boolean, {partition_schema}"
        if not commits:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.path}/{commit.folder}" for commit in commits]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _in_effect(self, as_of: str | None = None) -> list[_Commit]:
        """Return the active commits (those not superseded by a later one), oldest first."""
        commits, active_commits = self._commits(), []
        if as_of is not None:
            commits = commits[: [commit.label for commit in commits].index(as_of) + 1]
        for commit in commits:
            if commit.kind == "full":
                active_commits = []
            elif commit.kind.startswith(_MERGED_SINCE):
                start_number = int(commit.kind.removeprefix(_MERGED_SINCE))
                active_commits = [
                    prior for prior in active_commits if prior.number < start_number
                ]
            active_commits.append(commit)
        return active_commits

    def _commits(self) -> list[_Commit]:
        self._catch_up()
        return self._known

    @cached_property
    def _known(self) -> list[_Commit]:
        return self._finished("*")

    def _catch_up(self) -> int:
        """Incrementally refresh the commit cache and return the next unused commit number."""
        number = self._known[-1].number + 1 if self._known else 1
        while folders.exists(self.spark, f"{self.path}/commit={number}"):
            self._known.extend(self._finished(number))
            number += 1
        return number

    def _finished(self, commit_glob: int | str) -> list[_Commit]:
        pattern = (
            f"{self.path}/commit={commit_glob}/kind=*/label=*/{folders.SUCCESS_MARKER}"
        )
        matches = (
            _COMMIT_PATH_PATTERN.match(path).groups()
            for path in folders.glob(self.spark, pattern)
        )
        return sorted(
            _Commit(int(number), kind, label) for number, kind, label in matches
        )


@dataclass
class UnkeyedTable(StoredTable):
    """A table with no primary key that supports appends and full replacement."""

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically append `df` to the table."""
        self._change(df.select(self.columns), "append", label)

    def _combined(self, commits: Sequence[_Commit], predicate: Column) -> DataFrame:
        return self._scan(commits).where(predicate)


@dataclass(kw_only=True)
class KeyedTable(StoredTable):
    """A table with a primary `key`, which must be non-null and include the `bucket_by` columns."""

    key: Sequence[str]

    def updates(self) -> DataFrame:
        """Return every upserted row version with its commit `label`, excluding tombstones."""
        update_commits = [
            commit for commit in self._commits() if commit.kind == "update"
        ]
        return (
            self._scan(update_commits)
            .where("NOT removed")
            .select("label", *self.columns)
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, remove_if: str = "false"
    ) -> None:
        """Upsert rows by key, deleting the keys whose rows match the `remove_if` predicate."""
        self._change(
            df.selectExpr(*self.columns, f"{remove_if} AS removed"), "update", label
        )

    def accumulate(
        self,
        df: DataFrame,
        label: str,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Merge partial aggregates into the stored ones, with one aggregate function per column."""
        existing_df = self.read(near=df).join(df, list(self.key), "semi")
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        self.upsert(
            existing_df.unionByName(df).groupBy(*self.key).agg(*agg_exprs), label
        )

    def _combined(self, commits: Sequence[_Commit], predicate: Column) -> DataFrame:
        """Return the latest row per key. The large base commit is only filtered, not ranked."""
        columns = [*self.columns, "removed"]
        base_df, delta_df = (
            self._scan(part).where(predicate) for part in (commits[:1], commits[1:])
        )
        if len(commits) < 2:
            return base_df
        unchanged_df = base_df.join(delta_df, list(self.key), "anti")
        if len(commits) > 2:
            window_spec = Window.partitionBy(*self.key).orderBy(desc("commit"))
            delta_df = delta_df.withColumn("age", row_number().over(window_spec)).where(
                "age = 1"
            )
        return unchanged_df.select(columns).union(delta_df.select(columns))
