"""Access to an archive folder that stores tables as ``<table>.parquet`` files or folders."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from terrashelf.config import ArchiveConfig, get_product_limit
from terrashelf.operators.evaluation import repartition_small_scan
from terrashelf.sources.filesystem import glob_paths
from terrashelf.sources.tables import read_table, stream_table

CONFIG_FILE = "archive.yaml"


def read_config_file(
    spark: SparkSession, path: str, bucket: str | None = None
) -> ArchiveConfig:
    """Load the configuration from a YAML file, optionally overriding its bucket."""
    return ArchiveConfig.from_yaml(
        spark.read.text(path, wholetext=True).first()[0],
        bucket,
        get_product_limit(spark),
    )


@dataclass(frozen=True)
class Archive:
    """Reads the archive's tables, in batch or as streams."""

    spark: SparkSession
    folder: str

    @cached_property
    def config(self) -> ArchiveConfig:
        """The site's settings and products, from ``archive.yaml`` if the folder has one."""
        if glob_paths(self.spark, self.folder, CONFIG_FILE):
            return read_config_file(self.spark, f"{self.folder}/{CONFIG_FILE}")
        return ArchiveConfig.from_tables(
            self.table("site_config"), self.table("product_config")
        )

    @cached_property
    def site(self) -> ArchiveConfig:
        """The site configuration, for jobs that do not need product settings."""
        if glob_paths(self.spark, self.folder, CONFIG_FILE):
            return self.config
        return ArchiveConfig.from_tables(self.table("site_config"))

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return read_table(self.spark, name, self.path(name))

    def table_if_any(self, name: str) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return (
            self.table(name)
            if glob_paths(self.spark, self.folder, f"{name}.parquet")
            else None
        )

    def spread_table(self, name: str) -> DataFrame:
        """Read the table, repartitioning small scans so that per-row parsing uses all cores."""
        return repartition_small_scan(self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table as a streaming DataFrame that picks up files as they arrive."""
        return stream_table(self.spark, name, self.path(name))
