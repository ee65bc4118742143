"""Readers for the Parquet inputs. All of them apply the declared schema instead of inferring one."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructField, StructType

from tallydeck.session import run_concurrently
from tallydeck.sources.schemas import SCHEMAS, SchemaError, require_columns

# One sentinel per data type, chosen so that a real column is very unlikely to hold it in every row of a file.
_MISSING_COLUMN_SENTINELS = {
    "string": "'no such column'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.5E300D",
    "timestamp_ntz": "TIMESTAMP_NTZ '2999-01-02 03:04:05.678901'",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir`` and return them in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log from ``data_dir``."""
    return read_table(spark, data_dir, "requests_logs")


def read_checked(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table after validating one Parquet footer against the declared schema.

    A missing Parquet column is read as nulls, which a job that publishes its results must not mistake for real data.
    """
    require_columns(spark.read.parquet(path).schema, table, path)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_checked_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir`` with :func:`read_checked` and return them in the order given."""
    return run_concurrently(
        spark,
        [
            partial(read_checked, spark, table_path(data_dir, table), table)
            for table in tables
        ],
    )


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read exported files, failing if a declared column is missing or has the wrong type in any of them.

    Schema merging detects type mismatches. :func:`require_columns_in_every_file` detects columns that are missing from
    only some files.
    """
    df = read_checked(spark, path, table)
    if len(df.inputFiles()) > 1:
        try:
            spark.read.parquet(path, mergeSchema=True)
        except Py4JJavaError as error:
            reason = error.java_exception.getMessage()
            if "CANNOT_MERGE_SCHEMAS" not in reason:
                raise
            raise SchemaError(
                f"the files of {path} disagree on a column's type: {reason}"
            ) from error
        require_columns_in_every_file(spark, [path], table)
    return df


def require_columns_in_every_file(
    spark: SparkSession, paths: Sequence[str], table: str
) -> None:
    """Raise :class:`SchemaError` if a non-empty file is missing a declared column, which would be read as nulls.

    The executors scan the files with a sentinel default for every column. Spark applies the default only where the
    column is missing.
    """
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in SCHEMAS[table]
    }
    fields = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinels[f.name]})
        for f in SCHEMAS[table]
    ]
    missing_column_exprs = [
        f"IF(every(`{name}` <=> {value}), '{name}', NULL)"
        for name, value in sentinels.items()
    ]
    invalid_files_df = (
        spark.read.schema(StructType(fields))
        .parquet(*paths)
        .groupBy("_metadata.file_path")
        .agg(expr(f"concat_ws(', ', {', '.join(missing_column_exprs)}) AS lacked"))
        .filter("lacked <> ''")
    )
    if invalid_file := invalid_files_df.first():
        raise SchemaError(
            f"{unquote(invalid_file.file_path)} is not a {table} table: {invalid_file.lacked} is missing"
        )


def escape_glob_paths(uris: Iterable[str]) -> list[str]:
    """Decode file URIs reported by Spark and escape glob characters so that readers treat them as literal paths."""
    return sorted(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris)


def stream_files(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder in arrival order."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str], **options: str
) -> DataFrame:
    """Read Parquet folders. If none are given, return an empty relation that Spark can optimize out of joins."""
    if not folders:
        return (
            spark.range(0)
            .select(lit(None).cast(schema).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(schema).options(**options).parquet(*folders)


def records_to_df(
    spark: SparkSession, records: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Convert a few records, such as run reports, to a local relation that can be read without Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records)) if records else [], schema
    )
