"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrashelf.sources.filesystem import escape_glob
from terrashelf.workspace import new_scratch_path

# Composite key of two hashes over ID and text (96 bits) that distinguishes rows even with null or duplicate IDs.
ROW_KEY = ["row_hash", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def get_column_type(df: DataFrame, name: str) -> str:
    """Return the SQL type of a column."""
    return df.select(column(name)).schema[0].dataType.simpleString()


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` (never null), ``extra_cols`` and the ``ROW_KEY`` columns."""
    texts = docs.select(
        column(id_col).alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        *extra_cols,
    )
    return texts.withColumns(
        {"row_hash": F.xxhash64("doc_id", "text"), "text_hash": F.hash("text")}
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, result_cols: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_cols``, replacing any columns of the same name."""
    output_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    output_cols |= {
        name.lower(): value.alias(name) for name, value in result_cols.items()
    }
    return df.select(*output_cols.values())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB instead of 64 MB, unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 8_000_000)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch directory, so it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning on read. Shuffle file cleanup is enabled
    during the write, so a job needs shuffle disk space for only one step at a time.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.option("parquet.block.size", 16 * 2**20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
