"""Dimension store with one table of string columns per dimension, maintained by upserts."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, max_by, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, StructType

from tillhouse.operators.changes import changed_row_id
from tillhouse.operators.relational import all_not_null
from tillhouse.operators.routing import DEFAULT_KEY, get_dimension_definitions
from tillhouse.schemas import LONG, TEXT, TEXT_MAP, build_schema
from tillhouse.sources.folders import Location
from tillhouse.sources.tables import Commit, Table

# Sentinel seq for initial snapshot rows, which precede the CDC feed.
_SNAPSHOT_SEQ = -(2**63)

_METADATA_SCHEMA = build_schema(
    "sink_table",
    "column_name",
    pos=IntegerType(),
    data_type=TEXT,
    is_key=BooleanType(),
    table_options=TEXT,
)


@dataclass(frozen=True)
class TableDefinition:
    """Schema of a dimension table. ``options`` is stored verbatim from the routing rule."""

    name: str
    columns: Sequence[str]
    key: str = DEFAULT_KEY
    options: str = ""


@dataclass(frozen=True)
class DimensionTable:
    """A stored dimension table.

    Each value is stored with the ``seq`` that set it, and each row with the ``seq`` of its last write and last
    delete. Merging is therefore a per-column maximum: it is partially aggregated before the shuffle, even for
    hot keys, and tolerates duplicate or out-of-order changes. Stored columns are named by position because
    routing rules may use arbitrary strings as column names.
    """

    root: Location
    definition: TableDefinition

    @property
    def table(self) -> Table:
        return Table(self.root, self._fold)

    def create(self) -> "DimensionTable":
        """Create an empty table if it does not exist."""
        self.table.create(self._stored_schema(), asdict(self.definition))
        return self

    def upsert(
        self,
        changes: DataFrame,
        commit: Commit | None = None,
        apply_deletes: bool = False,
    ) -> None:
        """Upsert each change's non-null fields. Missing or null fields leave existing values unchanged.

        With ``apply_deletes``, a delete removes the row, and a reinserted row inherits none of its old values.
        """
        if self.definition.key not in self.definition.columns:
            return
        is_delete = (col("change_type") == "delete") if apply_deletes else lit(False)
        key = (
            changed_row_id(self.definition.key)
            if apply_deletes
            else col("after")[self.definition.key]
        )
        seq = coalesce("seq", lit(_SNAPSHOT_SEQ + 1))
        values = [
            when(~is_delete, col("after")[name]) for name in self.definition.columns
        ]
        self._merge(
            changes, key, values, when(~is_delete, seq), when(is_delete, seq), commit
        )

    def load(self, rows: DataFrame) -> None:
        """Load the initial snapshot that precedes the CDC feed. Subsequent loads are no-ops."""
        values = [
            rows[_quote_identifier(name)].cast(TEXT) for name in self.definition.columns
        ]
        key = values[self.definition.columns.index(self.definition.key)]
        self._merge(
            rows,
            key,
            values,
            lit(_SNAPSHOT_SEQ),
            lit(None).cast(LONG),
            Commit("initial-load"),
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``keys``, a DataFrame with one string column."""
        value_columns = [f"value_{i}" for i in self._positions()]
        return (
            self._live_rows(keys).select(*value_columns).toDF(*self.definition.columns)
        )

    def cells(self) -> DataFrame:
        """Unpivot the current non-null values to ``sink_table``, ``row_key``, ``column_name`` and ``column_value``."""
        pairs = [
            part
            for i, name in enumerate(self.definition.columns)
            for part in (lit(name), f"value_{i}")
        ]
        values = explode(create_map(*pairs).cast(TEXT_MAP)).alias(
            "column_name", "column_value"
        )
        cells = self._live_rows().select(
            lit(self.definition.name).alias("sink_table"), "row_key", values
        )
        return cells.where(all_not_null("column_value"))

    def _positions(self) -> range:
        return range(len(self.definition.columns))

    def _stored_schema(self) -> StructType:
        cell_types = {
            f"{prefix}_{i}": dtype
            for i in self._positions()
            for prefix, dtype in (("value", TEXT), ("seq", LONG))
        }
        return build_schema("row_key", written_seq=LONG, deleted_seq=LONG, **cell_types)

    def _merge(
        self,
        rows: DataFrame,
        key: Column,
        values: Sequence[Column],
        written_seq: Column,
        deleted_seq: Column,
        commit: Commit | None,
    ) -> None:
        cells = [
            part
            for value in values
            for part in (value, when(value.isNotNull(), written_seq))
        ]
        updates = rows.select(key, written_seq, deleted_seq, *cells).toDF(
            *self._stored_schema().names
        )
        self.table.append(updates.where(all_not_null("row_key")), commit)

    def _fold(self, rows: DataFrame) -> DataFrame:
        agg_exprs = []
        for i in self._positions():
            latest_seq = F.max(f"seq_{i}")
            is_live = _is_written_after_delete(latest_seq, F.max("deleted_seq"))
            agg_exprs += [
                when(is_live, max_by(f"value_{i}", f"seq_{i}")),
                when(is_live, latest_seq),
            ]
        merged = rows.groupBy("row_key").agg(
            F.max("written_seq"), F.max("deleted_seq"), *agg_exprs
        )
        return merged.toDF(*self._stored_schema().names)

    def _live_rows(self, keys: DataFrame | None = None) -> DataFrame:
        rows = self.table.read(keys=None if keys is None else keys.toDF("row_key"))
        return rows.where(
            _is_written_after_delete(col("written_seq"), col("deleted_seq"))
        )


@dataclass(frozen=True)
class DimensionStore:
    """A folder of dimension tables."""

    root: Location

    def tables(self) -> dict[str, DimensionTable]:
        """Return the existing tables, keyed by name."""
        candidates = (self._open(self.root / folder) for folder in self.root.names())
        return {table.definition.name: table for table in candidates if table}

    def table(self, name: str) -> DimensionTable | None:
        return self._open(self._folder(name))

    def create(self, definition: TableDefinition) -> DimensionTable:
        """Get or create a table. An existing table is never altered, even if its definition differs."""
        return (
            self.table(definition.name)
            or DimensionTable(self._folder(definition.name), definition).create()
        )

    def create_from_rules(self, rule_changes: DataFrame) -> None:
        """Create any missing tables named by the routing rules. Collects one row per table to the driver."""
        for row in get_dimension_definitions(rule_changes).collect():
            self.create(TableDefinition(**row.asDict()))

    def load(
        self, name: str, rows: DataFrame, key: str = DEFAULT_KEY
    ) -> DimensionTable:
        """Initialize a table from a snapshot."""
        table = self.create(TableDefinition(name, rows.columns, key))
        table.load(rows)
        return table

    def describe(self) -> DataFrame:
        """Return one metadata row per column of each existing table."""
        columns = [
            (
                name,
                column,
                pos,
                "string",
                column == table.definition.key,
                table.definition.options,
            )
            for name, table in self.tables().items()
            for pos, column in enumerate(table.definition.columns, start=1)
        ]
        rows = [dict(zip(_METADATA_SCHEMA.names, column)) for column in columns]
        return self.root.spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(_METADATA_SCHEMA))
        )

    def _folder(self, name: str) -> Location:
        # Table names come from input data, so escape them to prevent path traversal.
        return self.root / f"table-{quote(name, safe='')}"

    def _open(self, folder: Location) -> DimensionTable | None:
        manifest = Table(folder).manifest()
        return (
            DimensionTable(folder, TableDefinition(**manifest.properties))
            if manifest
            else None
        )


def _is_written_after_delete(written_seq: Column, deleted_seq: Column) -> Column:
    return deleted_seq.isNull() | (written_seq > deleted_seq)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
