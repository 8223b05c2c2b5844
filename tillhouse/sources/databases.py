"""JDBC utilities for parallel reads and idempotent appends."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    encode,
    isnull,
    length,
    spark_partition_id,
)

from tillhouse.session import is_local
from tillhouse.sources.folders import create_scratch_folder, unique_name

URL_SETTING = "spark.tillhouse.jdbcUrl"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    ``properties`` are passed to the JDBC connection, for example user and password. ``text_type`` overrides the
    SQL type of string columns, for databases where Spark's default type does not support comparison.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5_000
    rows_per_commit: int = 1_000_000
    text_type: str | None = None


def get_session_database(spark: SparkSession) -> Database:
    """Return the config for ``spark.tillhouse.jdbcUrl``, defaulting to a new embedded Derby database in local mode.

    The embedded database runs inside this JVM and opens no port, so a cluster cannot use it.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(url)
    if not is_local(spark):
        raise ValueError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    folder = urlparse(create_scratch_folder(spark).path).path
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return Database(
        f"jdbc:derby:{folder}/database;create=true",
        connections=4,
        text_type="VARCHAR(32672)",
    )


def camel_case(name: str) -> str:
    """Convert a name to camel case, e.g. ``SPLIT_TOTAL_AMOUNT`` to ``splitTotalAmount``."""
    return re.sub(r"_+(.?)", lambda match: match.group(1).upper(), name.lower())


def read_jdbc_query(
    spark: SparkSession,
    database: Database,
    query: str,
    split_by: str | None = None,
    to_camel_case: bool = False,
) -> DataFrame:
    """Read a query result over JDBC, in parallel if ``split_by`` names an integer partition column."""

    def load_query(sql: str, **options) -> DataFrame:
        reader = spark.read.format("jdbc").options(**database.properties, **options)
        return reader.options(
            url=database.url, dbtable=f"({sql}) q", fetchsize=database.batch_size
        ).load()

    partition_options = {}
    if split_by:
        column = quote_identifier(spark, database, split_by)
        low, high = load_query(
            f"SELECT MIN({column}) AS low_end, MAX({column}) AS high_end FROM ({query}) b"
        ).first()
        if low is not None:
            partition_options = {
                "partitionColumn": split_by,
                "lowerBound": int(low),
                "upperBound": int(high),
                "numPartitions": database.connections,
            }
    df = load_query(query, **partition_options)
    return df.toDF(*map(camel_case, df.columns)) if to_camel_case else df


def insert(rows: DataFrame, database: Database, table: str, **options: str) -> None:
    """Insert rows in batches, creating the table if needed. Not idempotent: a retry inserts duplicates."""
    writer = rows.write.options(
        numPartitions=database.connections, batchsize=database.batch_size, **options
    )
    writer.jdbc(
        database.url, table, mode="append", properties=dict(database.properties)
    )


def export_new_rows(
    rows: DataFrame,
    database: Database,
    table: str,
    key: Sequence[str],
    exclude: Iterable[str] = (),
) -> None:
    """Append rows whose key is not yet in the table, dropping the ``exclude`` columns.

    The export is idempotent, even if a task is retried after a successful insert: tasks write to a staging table,
    whose distinct rows are inserted into the target in one statement. Rows are exported one range of the first key
    column at a time, which bounds both the number of existing keys read and the transaction size. That column
    should be the window start, and must not be null. Strings that the database would truncate raise an error.
    """
    rows = rows.drop(*exclude).persist()
    try:
        row_count = _validate_and_count_rows(rows, database, key[0])
        column_types = ", ".join(
            f"`{name}` {database.text_type}"
            for name in _get_text_override_columns(rows, database)
        )
        insert(
            rows.limit(0),
            database,
            table,
            **({"createTableColumnTypes": column_types} if column_types else {}),
        )
        ranges_df = rows.select(key[0]).repartitionByRange(
            row_count // database.rows_per_commit + 1, key[0]
        )
        for _, low, high in (
            ranges_df.groupBy(spark_partition_id())
            .agg(F.min(key[0]), F.max(key[0]))
            .collect()
        ):
            _append_missing(rows, col(key[0]).between(low, high), database, table, key)
    finally:
        rows.unpersist()


def _get_text_override_columns(rows: DataFrame, database: Database) -> list[str]:
    return [
        name
        for name, data_type in rows.dtypes
        if data_type == "string" and database.text_type
    ]


def _validate_and_count_rows(
    rows: DataFrame, database: Database, range_column: str
) -> int:
    """Validate rows for export and return their count. String lengths use UTF-16 code units, as stricter databases do."""
    checks = {f"{range_column} is null": isnull(range_column)}
    if limit := re.search(r"\((\d+)\)", database.text_type or ""):
        for name in _get_text_override_columns(rows, database):
            checks[f"{name} exceeds {database.text_type}"] = length(
                encode(name, "UTF-16BE")
            ) > 2 * int(limit[1])
    row_count, *error_counts = rows.agg(
        F.count("*"), *map(count_if, checks.values())
    ).first()
    if errors := [
        f"{message} in {count} rows"
        for message, count in zip(checks, error_counts)
        if count
    ]:
        raise ValueError("cannot export: " + "; ".join(errors))
    return row_count


def _append_missing(
    rows: DataFrame,
    in_range: Column,
    database: Database,
    table: str,
    key: Sequence[str],
) -> None:
    spark = rows.sparkSession
    cast_columns = _get_text_override_columns(rows, database)
    existing_df = spark.read.option("fetchsize", database.batch_size).jdbc(
        database.url, table, properties=dict(database.properties)
    )
    rows, existing_df = rows.filter(in_range), existing_df.filter(in_range)
    missing_df = rows.join(
        existing_df,
        [rows[name].eqNullSafe(existing_df[name]) for name in key],
        "left_anti",
    )

    columns = {name: quote_identifier(spark, database, name) for name in rows.columns}
    exprs = [
        f"CAST({sql} AS {database.text_type})" if name in cast_columns else sql
        for name, sql in columns.items()
    ]
    staging = f"{table}_{unique_name()[:13]}"
    insert(rows.limit(0), database, staging)
    try:
        insert(missing_df, database, staging)
        _execute_update(
            spark,
            database,
            f"INSERT INTO {table} ({', '.join(columns.values())}) SELECT DISTINCT {', '.join(exprs)} FROM {staging}",
        )
    finally:
        _execute_update(spark, database, f"DROP TABLE {staging}")


def quote_identifier(spark: SparkSession, database: Database, name: str) -> str:
    """Quote a column name using the database's JDBC dialect."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier(name)


def _execute_update(spark: SparkSession, database: Database, statement: str) -> None:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        connection.createStatement().executeUpdate(statement)
    finally:
        connection.close()
