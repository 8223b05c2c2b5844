"""Enrich facts with dimension lookups.

Dimensions have no broadcast hints. Spark broadcasts a dimension if its measured size allows, and otherwise
uses a shuffle join and splits skewed partitions.
"""

from datetime import date
from functools import cache, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import amount, whole_number
from tillhouse.functions.times import age_years, parse_date
from tillhouse.operators.dimension_store import DimensionStore
from tillhouse.operators.relational import MAX_BROADCAST_ROWS
from tillhouse.schemas import DIM_SKU_INFO, DIM_USER_INFO, TEXT, build_schema
from tillhouse.session import run_in_parallel
from tillhouse.sources.folders import Location, materialize
from tillhouse.sources.inputs import read_input
from tillhouse.sources.tables import create_empty_df

USERS = "dim_user_info"
SKUS = "dim_sku_info"
PROVINCES = "dim_base_province"
SPUS = "dim_spu_info"
BRANDS = "dim_base_trademark"
CATEGORIES = "dim_base_category3"

DIMENSION_COLUMNS = {
    USERS: DIM_USER_INFO.names,
    SKUS: DIM_SKU_INFO.names,
    PROVINCES: ["id", "name", "area_code", "iso_code", "iso_3166_2"],
    SPUS: ["id", "spu_name"],
    BRANDS: ["id", "tm_name"],
    CATEGORIES: ["id", "name"],
}

# The four small dimensions share the ``dim_base`` input table, with ``dim`` as the discriminator column.
_BASE_DIMS = {
    PROVINCES: "province",
    SPUS: "spu",
    BRANDS: "trademark",
    CATEGORIES: "category3",
}

# Fact-side join keys for the dimensions that grow with the shop.
_LARGE_DIM_JOIN_KEYS = {USERS: "user_id", SKUS: "sku_id"}

# Bloom filter sizing, in 64-bit words. The false positive rate is about 3% with two facts per id, 17% with one.
_BLOOM_FACTS_PER_WORD = 16
_BLOOM_BITS_PER_ID = 4


class DimensionSource(Protocol):
    """A source of dimension rows."""

    def __call__(self, name: str, ids: DataFrame | None = None) -> DataFrame:
        """Return a dimension's current rows with its ``DIMENSION_COLUMNS``, optionally filtered by ``ids``."""


def load_input_dimensions(folder: Location) -> DimensionSource:
    """Return a dimension source backed by the input tables."""

    def read(name: str, ids: DataFrame | None = None) -> DataFrame:
        columns = DIMENSION_COLUMNS[name]
        rows = read_input(
            folder.spark, folder.path, "dim_base" if name in _BASE_DIMS else name
        )
        if name in _BASE_DIMS:
            rows = rows.filter(col("dim") == _BASE_DIMS[name]).withColumnRenamed(
                "name", columns[1]
            )
        return (rows if ids is None else rows.join(ids, "id", "left_semi")).select(
            *columns
        )

    return read


def stored_dimensions(store: DimensionStore) -> DimensionSource:
    """Return a dimension source backed by a store. Missing tables read as empty and missing columns as null."""

    def read(name: str, ids: DataFrame | None = None) -> DataFrame:
        table = store.table(name)
        rows = (
            table.read(ids)
            if table
            else create_empty_df(store.root.spark, build_schema("id"))
        )
        missing = {
            column: lit(None).cast(TEXT)
            for column in DIMENSION_COLUMNS[name]
            if column not in rows.columns
        }
        return rows.withColumns(missing).select(*DIMENSION_COLUMNS[name])

    return read


def merged_dimensions(store: DimensionStore) -> DimensionSource:
    """Like :func:`stored_dimensions`, but merge changes once per table version and cache the result."""

    @cache
    def get_snapshot(name: str, version: int | None) -> DataFrame:
        return materialize(stored_dimensions(store)(name))

    def read(name: str, ids: DataFrame | None = None) -> DataFrame:
        dimension = store.table(name)
        rows = get_snapshot(name, dimension and dimension.table.manifest().version)
        return rows if ids is None else rows.join(ids, "id", "left_semi")

    return read


def dimensions_at(folder: Location, keep_merged: bool = False) -> DimensionSource:
    """Return a dimension source for a folder containing either the input tables or a dimension store.

    Set ``keep_merged`` to cache merged tables when a store is read often but rarely updated.
    """
    if folder.glob("dim_*.parquet"):
        return load_input_dimensions(folder)
    if not folder.exists():
        raise FileNotFoundError(f"no dimensions at {folder.path}")
    return (merged_dimensions if keep_merged else stored_dimensions)(
        DimensionStore(folder)
    )


def load_dimensions(spark: SparkSession, *, data_dir: str, store: str) -> None:
    """Initialize a dimension store from the input tables. Subsequent runs are no-ops."""
    source = load_input_dimensions(Location(spark, data_dir))
    target = DimensionStore(Location(spark, store))
    run_in_parallel(
        spark, lambda name: target.load(name, source(name)), DIMENSION_COLUMNS
    )


def prune_by_keys(
    dimensions: DimensionSource, facts: DataFrame, row_count: int | None = None
) -> DimensionSource:
    """Prune the user and SKU dimensions to a cached micro-batch's join keys, if the batch is small enough.

    The keys are broadcast, so a dimension much larger than the batch is scanned but never shuffled.
    Pass ``row_count`` to avoid counting the batch.
    """
    if (
        facts.isStreaming
        or (facts.count() if row_count is None else row_count) > MAX_BROADCAST_ROWS
    ):
        return dimensions

    def read(name: str, ids: DataFrame | None = None) -> DataFrame:
        join_key = _LARGE_DIM_JOIN_KEYS.get(name)
        if join_key and ids is None:
            ids = broadcast(
                facts.select(col(join_key).cast(TEXT).alias("id")).distinct()
            )
        return dimensions(name, ids)

    return read


def prune_by_bloom_filter(
    dimensions: DimensionSource, facts: DataFrame, row_count: int
) -> DimensionSource:
    """Like :func:`prune_by_keys`, but broadcast a Bloom filter of four bits per fact, regardless of the keys.

    There are no false negatives, and the lookup join discards false positives. The filter is applied after
    merging, so it works best on dimensions whose changes are already merged.
    """
    word_count = row_count // _BLOOM_FACTS_PER_WORD + 1
    if word_count > MAX_BROADCAST_ROWS:
        return dimensions
    id_hash = xxhash64("id")
    one = lit(1).cast("bigint")
    word_index = shiftrightunsigned(id_hash, 6 * _BLOOM_BITS_PER_ID) % word_count
    bit_positions = [
        shiftright(id_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_ID)
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )

    def read(name: str, ids: DataFrame | None = None) -> DataFrame:
        if name not in _LARGE_DIM_JOIN_KEYS or ids is not None:
            return dimensions(name, ids)
        fact_keys = facts.select(col(_LARGE_DIM_JOIN_KEYS[name]).cast(TEXT).alias("id"))
        bloom_filter = fact_keys.groupBy(word_index.alias("word")).agg(
            bit_or(mask).alias("bits")
        )
        might_contain = (col("word") == word_index) & (
            col("bits").bitwiseAND(mask) == mask
        )
        return dimensions(name).join(
            broadcast(bloom_filter), might_contain, "left_semi"
        )

    return read


def numeric_id() -> Column:
    """Cast a dimension's ``id`` to bigint. Non-canonical integer strings such as '007' yield null."""
    parsed_id = col("id").try_cast("bigint")
    return when(parsed_id.cast("string") == col("id"), parsed_id)


def lookup(
    facts: DataFrame,
    key: str,
    dimension: DataFrame,
    how: str = "left",
    **columns: Column,
) -> DataFrame:
    """Join a dimension on the integer ``key`` and add ``columns`` derived from it, replacing same-named columns."""
    attributes = dimension.select(
        numeric_id().alias(key), *[value.alias(name) for name, value in columns.items()]
    )
    return facts.drop(*columns).join(attributes, key, how)


def with_user(
    facts: DataFrame, dimensions: DimensionSource, as_of_date: date | None = None
) -> DataFrame:
    """Add the buyer's gender and age. Age defaults to 0 for a matched buyer without a valid birthday."""
    age = coalesce(age_years(parse_date(col("birthday")), as_of_date), lit(0))
    return lookup(
        facts, "user_id", dimensions(USERS), user_gender=col("gender"), user_age=age
    )


def with_province(facts: DataFrame, dimensions: DimensionSource) -> DataFrame:
    """Add the province's name and codes."""
    return lookup(
        facts,
        "province_id",
        dimensions(PROVINCES),
        province_name=col("name"),
        province_area_code=col("area_code"),
        province_iso_code=col("iso_code"),
        province_3166_2_code=col("iso_3166_2"),
    )


def sku_hierarchy_columns() -> dict[str, Column]:
    """Return expressions for the SKU dimension's product family (SPU), brand and category ids."""
    return {
        name: whole_number(col(name)) for name in ("spu_id", "tm_id", "category3_id")
    }


def with_product(facts: DataFrame, dimensions: DimensionSource) -> DataFrame:
    """Add the SKU's name and price, and the ids and names of its product family, brand and category."""
    sku_columns = {
        "sku_name": col("sku_name"),
        "sku_price": amount(col("price")),
        **sku_hierarchy_columns(),
    }
    facts = lookup(facts, "sku_id", dimensions(SKUS), **sku_columns)
    facts = lookup(facts, "spu_id", dimensions(SPUS), spu_name=col("spu_name"))
    facts = lookup(facts, "tm_id", dimensions(BRANDS), tm_name=col("tm_name"))
    return lookup(
        facts, "category3_id", dimensions(CATEGORIES), category3_name=col("name")
    )
