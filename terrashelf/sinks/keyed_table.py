"""Merge-on-read upserts and deletes on plain Parquet.

Changes are appended to a log and resolved at read time, so write cost is proportional to the size of
the change and existing files are never modified. Writes are idempotent: replaying a change after a
job restart leaves the table's content unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.operators.joins import skew_aware_join
from terrashelf.operators.ranking import get_latest_per_key
from terrashelf.sinks.append_log import AppendLog
from terrashelf.sources.filesystem import read_text_file, write_text_file

_SNAPSHOT = "snapshot"


@dataclass(frozen=True)
class KeyedTable:
    """A table upserted on the ``key`` columns, which must not contain nulls.

    By default, the latest commit containing a key supplies all rows for that key. With ``newest_by``,
    each key has one row, the greatest by those columns regardless of arrival order; deletes must then
    include those columns too, and remove rows up to that version. Rows that fail the ``admits``
    predicate stay in their commit for the writer to read back, but are excluded from the table.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    newest_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    admits: str = "true"

    @property
    def log(self) -> AppendLog:
        """The full change log. A row marked ``_cleared`` is a tombstone for older rows with the same key."""
        return AppendLog(
            self.spark, self.path, f"{self.schema}, _cleared boolean", self.partition_by
        )

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.log.commits())

    def seed(self, df: DataFrame, one_per_key: bool = False) -> None:
        """Write the initial rows, unless the table already exists."""
        if not self.exists():
            self.upsert(df, one_per_key=one_per_key)

    def upsert(
        self,
        df: DataFrame,
        clearing: DataFrame | None = None,
        one_per_key: bool = False,
    ) -> str:
        """Upsert ``df`` and return the commit name.

        Existing rows for keys in ``clearing`` are deleted even if they have no replacement. Set
        ``one_per_key`` when keys are known to be unique, to skip the deduplication shuffle.
        """
        if self.newest_by and not one_per_key:
            df = get_latest_per_key(df.where(self.admits), self.key, self.newest_by)
        changes = df.withColumn("_cleared", F.lit(False))
        if clearing is not None:
            tombstones = clearing.select(
                *self.key, *self.newest_by, F.lit(True).alias("_cleared")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self.log.append(changes)

    def delete(self, keys: DataFrame) -> None:
        """Delete all rows with the given keys."""
        self.upsert(self.log.scan([]), clearing=keys)

    def read(self) -> DataFrame:
        """Return the current rows, pinned to the commits that exist at the time of the call.

        The first commit is usually by far the largest. It is joined only against the keys of later
        commits, so its rows are not shuffled as long as Spark can broadcast those keys.
        """
        return self._resolved(self.live_commits())

    def _resolved(self, commits: Sequence[str]) -> DataFrame:
        df = self._scan(commits)
        if len(commits) > 1 and self.newest_by:
            base_df = self._scan(commits[:1])
            delta_df = self._scan(commits[1:])
            df = self._unbeaten(base_df, rivals=delta_df).unionByName(
                self._unbeaten(delta_df, rivals=df)
            )
        elif len(commits) > 1:
            df = self._unbeaten(df, rivals=self._scan(commits[1:]))
        return df.where("NOT _cleared").select(
            *(name for name in self.log.columns if name != "_cleared")
        )

    def compact(self) -> None:
        """Rewrite the current rows as one snapshot commit. Later reads skip the merged commits, which can then expire.

        The merged commits are recorded explicitly, so a commit from a concurrent writer is not lost.
        """
        commits = self.log.commits()
        if len(live_commits := self.live_commits(commits)) > 1:
            snapshot_name = self.log.next_name(_SNAPSHOT)
            write_text_file(
                self.spark, f"{self.path}/_merged/{snapshot_name}", "\n".join(commits)
            )
            self.log.append(
                self._resolved(live_commits).withColumn("_cleared", F.lit(False)),
                snapshot_name,
            )

    def merged_into(self, commit: str) -> set[str]:
        """Return the commits compacted into ``commit``, or an empty set if it is not a snapshot."""
        return (
            set(read_text_file(self.spark, f"{self.path}/_merged/{commit}").split())
            if _SNAPSHOT in commit
            else set()
        )

    def live_commits(self, commits: Sequence[str] = ()) -> list[str]:
        """Return which of ``commits`` (default: all) a read needs: the latest snapshot, then unmerged changes."""
        commits = commits or self.log.commits()
        latest_snapshot = [name for name in commits if name.endswith(_SNAPSHOT)][-1:]
        merged_commits = self.merged_into(*latest_snapshot) if latest_snapshot else ()
        return latest_snapshot + [
            name
            for name in commits
            if name not in merged_commits and not name.endswith(_SNAPSHOT)
        ]

    def _scan(self, commits: Sequence[str]) -> DataFrame:
        return self.log.scan(commits).where(self.admits)

    def _unbeaten(self, df: DataFrame, rivals: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that are not superseded by a newer version of their key in ``rivals``."""
        version = F.struct(
            *self.newest_by, ~F.col("commit").endswith(_SNAPSHOT), "commit"
        )
        latest_versions = rivals.groupBy(*self.key).agg(F.max(version).alias("_newest"))
        return skew_aware_join(df, latest_versions, self.key).where(
            F.col("_newest").isNull() | (version >= F.col("_newest"))
        )
