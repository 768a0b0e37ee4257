"""Batch and streaming readers that load the input tables with their declared schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from careerlake.schemas import INPUT_SCHEMAS
from careerlake.sources.tables import JSON_LINES, PARQUET, KeyedTable

# A directory of `<table>.parquet` datasets, or a mapping from table name to path or DataFrame.
Inputs = str | Mapping[str, str | DataFrame]

# Spark skips files this much older than the newest file it has seen. The default is one week.
MAX_FILE_AGE = "1000000d"


def table_path(inputs: Inputs, table: str) -> str:
    path = inputs[table] if isinstance(inputs, Mapping) else f"{inputs}/{table}.parquet"
    return str(path).rstrip("/")


def read_table(spark: SparkSession, inputs: Inputs, table: str) -> DataFrame:
    if isinstance(inputs, Mapping) and isinstance(inputs[table], DataFrame):
        return inputs[table].to(StructType.fromDDL(INPUT_SCHEMAS[table]))
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(table_path(inputs, table))


def read_stored_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the current snapshot of a store table maintained by another job, for use as an input."""
    schema = INPUT_SCHEMAS[table]
    file_format = JSON_LINES if table == "bronze_players" else PARQUET
    keyed_table = KeyedTable(
        spark, path, schema, StructType.fromDDL(schema).names[:1], file_format
    )
    if not keyed_table.exists():
        raise FileNotFoundError(f"No table has been written to {path}")
    return keyed_table.read()


def read_tables(spark: SparkSession, inputs: Inputs, *tables: str) -> list[DataFrame]:
    return [read_table(spark, inputs, table) for table in tables]


def read_stream(
    spark: SparkSession,
    inputs: Inputs,
    table: str,
    files_per_batch: int | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table as a file stream, processing each Parquet file once regardless of its age.

    Spark does not prune columns through stateful operators, so pass only the required `columns`.
    """
    schema = StructType.fromDDL(INPUT_SCHEMAS[table])
    reader = spark.readStream.schema(
        StructType([schema[name] for name in columns or schema.names])
    )
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob, which also matches a directory.
    parent, sep, name = table_path(inputs, table).rpartition("/")
    return reader.parquet(f"{parent}{sep}{{{name}}}")


def spread(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan ahead of expensive work if it would leave at least half the cores idle.

    Large scans already have enough partitions and are returned without a shuffle. Streams and
    derived results have no input splits to count, so pass their source table as `like`.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(num_cores) if 2 * num_partitions <= num_cores else df


def read_pages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read `player_pages`, repartitioned if needed for parallel parsing."""
    return spread(read_table(spark, inputs, "player_pages"))
