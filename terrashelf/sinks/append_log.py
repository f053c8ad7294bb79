"""An append-only Parquet table with atomic commits."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from terrashelf.sources.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    escape_glob,
    list_committed_suffixes,
    next_folder_suffix,
)


@dataclass(frozen=True)
class AppendLog:
    """A log that writes each append to a new, numbered ``commit=`` folder, visible only once complete.

    A batch replayed after a restart appends its rows again, so readers must tolerate duplicates.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return _parse_schema(self.schema).fieldNames()

    def commits(self) -> list[str]:
        """Return the names of completed commits, oldest first."""
        return list_committed_suffixes(self.spark, self.path, "commit=")

    def next_name(self, label: str = "change") -> str:
        """Return the next commit name, suffixed with ``label``."""
        return f"{next_folder_suffix(self.spark, self.path, 'commit=')}-{label}"

    def append(self, df: DataFrame, name: str | None = None) -> str:
        """Conform ``df`` to the schema, write it as a new commit and return the commit name."""
        conformed_df = _conform_to_schema(df, self.schema)
        if self.partition_by:
            # Rebalance so each partition is written by few tasks, limiting small files. Large ones are still split.
            conformed_df = conformed_df.hint("rebalance", *self.partition_by)
        name = name or self.next_name()
        conformed_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy(
            *self.partition_by
        ).parquet(f"{self.path}/commit={name}")
        return name

    def read(self) -> DataFrame:
        """Read all commits completed at the time of the call."""
        return self.scan(self.commits()).drop("commit")

    def scan(self, commits: Sequence[str]) -> DataFrame:
        """Read the given commits, with each row's commit name in the ``commit`` column."""
        schema = f"{self.schema}, commit string"
        reader = self.spark.read.schema(schema)
        if commits:
            reader = reader.option("basePath", self.path)
        return _conform_to_schema(
            reader.parquet(
                *(escape_glob(f"{self.path}/commit={name}") for name in commits)
            ),
            schema,
        )


@dataclass(frozen=True)
class Bookmark:
    """Tracks which commits of a log a named reader has processed, in a table at ``path``."""

    log: AppendLog
    path: str
    reader: str

    def marked(self) -> set[str]:
        """Return the names of commits marked as read, at most one per commit folder the log has ever had."""
        marks_df = self._marks.read().where(F.col("reader") == self.reader)
        return (
            {row.name for row in marks_df.collect()} if self._marks.commits() else set()
        )

    def unread(self) -> list[str]:
        """Return the names of commits not yet marked as read, oldest first."""
        return sorted(set(self.log.commits()) - self.marked())

    def mark_read(self, commits: Sequence[str]) -> None:
        """Mark commits as read. Call this after storing their results, so interrupted work is retried next run."""
        if commits:
            mark_columns = F.lit(self.reader).alias("reader"), F.explode(
                F.lit(list(commits))
            ).alias("name")
            self._marks.append(
                self.log.spark.range(1, numPartitions=1).select(*mark_columns)
            )

    @property
    def _marks(self) -> AppendLog:
        return AppendLog(self.log.spark, self.path, "reader string, name string")


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def _conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"cast(`{field.name}` AS {field.dataType.simpleString()})"
            for field in _parse_schema(schema)
        )
    )
