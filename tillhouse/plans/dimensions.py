"""Queries that build and maintain the dimension store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.changes import get_distinct_changes
from tillhouse.operators.dimension_store import DimensionStore
from tillhouse.operators.dimensions import SKUS, USERS
from tillhouse.operators.relational import union_all
from tillhouse.plans import sql_parts as sql
from tillhouse.schemas import build_schema
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.sources.inputs import get_input_path, read_input, read_inputs
from tillhouse.sources.tables import create_empty_df
from tillhouse.streaming import changes as jobs
from tillhouse.streaming.runner import Runner


def dim_table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column definitions of the dimension tables created from the routing rules."""
    store = DimensionStore(create_scratch_folder(spark))
    store.create_from_rules(read_input(spark, data_dir, "route_rules"))
    return store.describe()


DIM_TABLE_DEFINITIONS_SQL = f"""
SELECT sink_table, column_name, (row_number() OVER (PARTITION BY sink_table ORDER BY min(place)))::INT AS pos,
       'string' AS data_type, column_name = coalesce(nullif(sink_pk, ''), 'id') AS is_key,
       coalesce(sink_extend, '') AS table_options
FROM (FROM {sql.RULES} WHERE sink_type = 'hbase' AND sink_table IS NOT NULL AND sink_columns IS NOT NULL
      QUALIFY seq = min(seq) OVER (PARTITION BY sink_table)),
     unnest(string_split(sink_columns, ',')) WITH ORDINALITY c(column_name, place)
WHERE column_name <> '' GROUP BY sink_table, column_name, sink_pk, sink_extend
"""


def dim_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all routed changes to an empty dimension store and return every stored value."""
    runner = Runner.scratch(spark)
    store = DimensionStore(create_scratch_folder(spark))
    rules_path = get_input_path(data_dir, "route_rules")
    jobs.route_changes(
        runner, changes=get_input_path(data_dir, "db_changes"), rules=rules_path
    )
    jobs.keep_dimensions(runner, rules=rules_path, store=store.root.path)
    schema = build_schema("sink_table", "row_key", "column_name", "column_value")
    return union_all(
        create_empty_df(spark, schema),
        *[table.cells() for table in store.tables().values()],
    )


DIM_STORE_STREAM_SQL = f"""
WITH defined AS ({DIM_TABLE_DEFINITIONS_SQL}), cells AS (
    SELECT seq, sink_table, column_name, is_key, new->>column_name AS cell
    FROM {sql.ROUTED_CHANGES} JOIN defined USING (sink_table)
    WHERE sink_type = 'hbase' AND list_contains(listed, column_name) AND cell IS NOT NULL
)
SELECT c.sink_table, k.cell AS row_key, c.column_name, arg_max(c.cell, c.seq) AS column_value
FROM cells c JOIN cells k ON k.seq = c.seq AND k.is_key GROUP BY ALL
"""


def dim_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after a column-level upsert of CDC inserts and updates."""
    users, cdc_records = read_inputs(spark, data_dir, USERS, "db_changes")
    table = DimensionStore(create_scratch_folder(spark)).load(USERS, users)
    table.upsert(
        get_distinct_changes(cdc_records, "user_info").filter(
            col("change_type").isin("insert", "update")
        )
    )
    return table.read()


DIM_USER_UPSERT_SQL = f"""
SELECT id, arg_max(COLUMNS(* EXCLUDE (id, seq)), coalesce(seq::HUGEINT, -1e30::HUGEINT)) FROM (
    SELECT *, NULL AS seq FROM dim_user_info
    UNION ALL SELECT new->>'id', new->>'login_name', new->>'user_level', new->>'birthday', new->>'gender', seq
    FROM {sql.CHANGES} WHERE table_name = 'user_info' AND change_type IN ('insert', 'update'))
WHERE id IS NOT NULL GROUP BY id
"""


def dim_sku_merge_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU dimension after merging all CDC changes, including deletes."""
    skus, cdc_records = read_inputs(spark, data_dir, SKUS, "db_changes")
    table = DimensionStore(create_scratch_folder(spark)).load(SKUS, skus)
    table.upsert(get_distinct_changes(cdc_records, "sku_info"), apply_deletes=True)
    return table.read()


DIM_SKU_MERGE_DELETES_SQL = f"""
WITH skus AS (FROM {sql.CHANGES} WHERE table_name = 'sku_info'), writes AS (
    SELECT *, -1e30::HUGEINT AS seq FROM dim_sku_info
    UNION ALL
    SELECT new->>'id', new->>'sku_name', new->>'price', new->>'spu_id', new->>'tm_id', new->>'category3_id', seq
    FROM skus WHERE change_type <> 'delete'
)
SELECT id, arg_max(COLUMNS(* EXCLUDE (id, seq)), seq) FROM writes w
WHERE id IS NOT NULL AND NOT EXISTS (FROM skus d WHERE change_type = 'delete' AND (old->>'id') = w.id AND d.seq > w.seq)
GROUP BY id
"""
