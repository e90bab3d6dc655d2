"""Schema drift detection and column update profiling, to keep declared schemas and views in sync with the source."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.columns import any_of
from wakeline.operators.decode import parse_messages
from wakeline.operators.envelopes import explode_change_events, parse_envelopes
from wakeline.operators.schemaless import explode_top_level_fields
from wakeline.sources.parquet import ParquetSource
from wakeline.sources.schemas import CHANGE_TOPIC, MESSAGE_ID, SHOP_TABLES, SourceTable
from wakeline.sql_fragments import CHANGE_EVENTS_SQL, json_kind_sql


def change_schema_drift(
    spark: SparkSession, data_dir: str, *, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Report the first and last log position per table, column and JSON type, and whether the column is declared.

    The typed jobs silently drop any column that isn't ``declared``.
    """
    messages = ParquetSource(spark, data_dir).topic(topic)
    images = explode_change_events(parse_envelopes(messages)).withColumnRenamed(
        "row_json", "payload"
    )
    observed_columns = explode_top_level_fields(
        parse_messages(images), [*MESSAGE_ID, "op", "table_name", "pos"]
    )
    is_declared = any_of(
        (F.col("table_name") == table.name) & F.col("column_name").isin(*table.columns)
        for table in SHOP_TABLES
    )
    return (
        observed_columns.groupBy(
            "table_name", F.col("field_name").alias("column_name"), "kind"
        )
        .agg(
            F.count("*").alias("events"),
            F.min("pos").alias("first_pos"),
            F.max("pos").alias("last_pos"),
        )
        .withColumn("declared", is_declared)
    )


def update_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates that ``changed`` each column of each table, and those that ``cleared`` it (set it to null).

    Only updates with both before and after images are counted. A view is affected only by updates to the columns
    it reads, so the counts show the maintenance cost of reading a column.
    """
    source = ParquetSource(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [
            _profile_updated_columns(source.changes(table), table)
            for table in SHOP_TABLES
        ],
    )


def _profile_updated_columns(log: DataFrame, table: SourceTable) -> DataFrame:
    updates = log.filter("op = 'u' AND old_row IS NOT NULL AND new_row IS NOT NULL")
    # One flag per column: null if unchanged, otherwise whether it was set to null.
    # Deduplication shuffles only these flags rather than the full row images.
    flags = [
        f"IF(old_row.{name} <=> new_row.{name}, NULL, new_row.{name} IS NULL) AS {name}"
        for name in table.fields
    ]
    unpivoted = (
        updates.selectExpr("seq", *flags)
        .distinct()
        .unpivot([], list(table.fields), "column_name", "flag")
    )
    return unpivoted.groupBy(F.lit(table.name).alias("table_name"), "column_name").agg(
        F.count("*").alias("updates"),
        F.count("flag").alias("changed"),
        F.count_if("flag").alias("cleared"),
    )


_DECLARED_COLUMNS = tuple(
    f"{table.name}.{column}" for table in SHOP_TABLES for column in table.columns
)

CHANGE_SCHEMA_DRIFT_SQL = f"""
    SELECT table_name, column_name, {json_kind_sql("node")} AS kind, count(*) AS events, min(pos) AS first_pos,
           max(pos) AS last_pos, table_name || '.' || column_name IN {_DECLARED_COLUMNS} AS declared
    FROM (SELECT table_name, pos, unnest(json_keys(row_json)) AS column_name, unnest(row_json -> '$.*') AS node
          FROM {CHANGE_EVENTS_SQL})
    GROUP BY 1, 2, 3"""

UPDATE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS updates,
           count(*) FILTER (old_row.{name} IS DISTINCT FROM new_row.{name}) AS changed,
           count(*) FILTER (old_row.{name} IS NOT NULL AND new_row.{name} IS NULL) AS cleared
    FROM (SELECT DISTINCT * FROM {table.log} WHERE op = 'u' AND old_row IS NOT NULL AND new_row IS NOT NULL)
    HAVING updates > 0""" for table in SHOP_TABLES for name in table.fields)
