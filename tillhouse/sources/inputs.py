"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder in one data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.schemas import INPUT_TABLES


def get_input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


def validate_input_schemas(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Raise ``ValueError`` if a declared column is missing or has a different type. Extra columns are allowed.

    Reading with a declared schema would silently fill a missing column with nulls.
    """
    mismatches = [
        mismatch
        for name in names
        for mismatch in _find_schema_mismatches(
            name,
            INPUT_TABLES[name],
            spark.read.parquet(get_input_path(data_dir, name)).schema,
        )
    ]
    if mismatches:
        raise ValueError(
            "inputs differ from their declared schemas: " + "; ".join(mismatches)
        )


def _find_schema_mismatches(
    path: str, expected: DataType, actual: DataType | None
) -> list[str]:
    if actual is None:
        return [f"{path} is missing"]
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name: field.dataType for field in actual}
        return [
            mismatch
            for field in expected
            for mismatch in _find_schema_mismatches(
                f"{path}.{field.name}", field.dataType, actual_types.get(field.name)
            )
        ]
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return _find_schema_mismatches(
            f"{path}[]", expected.elementType, actual.elementType
        )
    return (
        []
        if expected == actual
        else [f"{path} is {actual.simpleString()}, not {expected.simpleString()}"]
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single file, or all existing and new files under a folder, in order of modification time."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file source treats a plain path as a folder, so use a glob pattern that can also match a single file.
    return reader.load(re.sub(r"\.parquet$", ".{parquet}", path))
