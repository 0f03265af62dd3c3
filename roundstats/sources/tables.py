"""Readers for the input tables in a data directory, each a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from roundstats.schema import TABLE_SCHEMAS
from roundstats.sources.folders import HadoopFolder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return HadoopFolder(spark, data_dir).contains(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its stored schema, so that referencing a missing column raises an error."""
    return spark.read.parquet(table_path(data_dir, name))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw panel for all seasons."""
    return read_table(spark, data_dir, "player_rounds")


def build_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that also picks up files over a week older than the newest, which Spark skips by default."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    # The file source requires a directory or a glob. Using a glob lets the path also be a single file.
    return build_file_stream_reader(
        spark, TABLE_SCHEMAS[name], files_per_batch
    ).parquet(table_path(data_dir, f"{{{name}}}"))


def modification_time() -> Column:
    """Return the `binaryFile` modification time as a UTC `timestamp_ntz`, matching the tables' timestamps."""
    return F.convert_timezone(
        None, F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz")
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits so that expensive per-row work uses every core.

    A large input already has enough splits and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
