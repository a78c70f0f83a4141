"""Loading raw objects that a plain load handles badly: whole days in one array, fields that change type.

Each job takes the session and the folder holding the input tables and
returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions import json as J
from tapline.operators.versions import VersionedTable
from tapline.plans.quality import CURRENT_RAW
from tapline.session import new_workspace
from tapline.sources import daily, raw, tables


def _loadable(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """The current raw objects that can be loaded; the others go to quarantine with their reason."""
    loadable, rejected = raw.split_objects(raw.current_objects(tables.raw_extracts(spark, tables_dir)))
    rejected.select("object_key", "object_version", "reason").write.parquet(f"{root}/quarantine/raw_objects")
    return loadable


# ---- a day in one object ---------------------------------------------------------------
def whole_day_raw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each day's records as one raw object, and load these objects with every record's position."""
    root = new_workspace(spark, "whole_days")
    daily.land_days(_loadable(spark, tables_dir, root), f"{root}/raw", f"{root}/_stage")
    return daily.load_days(spark, f"{root}/raw", f"{root}/bronze")


# ---- fields that change type -----------------------------------------------------------
def untyped_records(objects: DataFrame) -> DataFrame:
    """One row per element, its fields kept as a map of variants: any key, each value with its own JSON kind."""
    records = F.from_json("content", "array<map<string,variant>>")
    return objects.select("extracted_on", "object_key", F.posexplode(records).alias("pos", "record"))


def _text(field: str) -> Column:
    return F.try_variant_get(F.col("record")[field], "$", "string")


def _kind(field: str) -> Column:
    value = F.col("record")[field]
    there = F.when(value.isNull(), "null").otherwise(J.json_kind(value))
    return F.when(F.map_contains_key("record", field), there).otherwise("missing")


def _number(field: str) -> Column:
    """A JSON number or numeric string as double, else null."""
    return F.when(_kind(field).isin("number", "string"), _text(field).try_cast("double"))


def bronze_type_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each day's records to one untyped bronze table; coordinates get their type when it is read."""
    root = new_workspace(spark, "untyped_bronze")
    bronze = VersionedTable(spark, f"{root}/bronze")
    bronze.write_many(untyped_records(_loadable(spark, tables_dir, root)), ["extracted_on"], mode="append")
    return bronze.read().select(
        "object_key", "pos", _text("id").alias("id"), *[_number(c).alias(c) for c in J.COORDINATE_FIELDS],
        *[_kind(c).alias(f"{c}_kind") for c in J.COORDINATE_FIELDS],
    )


# ---- SQL of the results ------------------------------------------------------------------
SQL_STATED_JOBS = ["whole_day_raw_load", "bronze_type_changes"]

_ELEMENTS = f"""
WITH {CURRENT_RAW},
el AS (SELECT extracted_on, object_key, unnest(json_extract(content, '$[*]')) AS e,
              CAST(unnest(range(CAST(json_array_length(content) AS BIGINT))) AS INTEGER) AS pos
       FROM checked_raw WHERE reason IS NULL)"""

WHOLE_DAY_RAW_LOAD_SQL = f"""{_ELEMENTS}
SELECT extracted_on, row_number() OVER (PARTITION BY extracted_on ORDER BY object_key, pos) - 1 AS pos,
       {", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in J.RECORD_FIELDS)}
FROM el
"""


def _kind_sql(field: str) -> str:
    return f"""CASE coalesce(json_type(e, '$.{field}'), 'missing') WHEN 'missing' THEN 'missing' WHEN 'VARCHAR' THEN 'string'
       WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
       ELSE 'number' END"""


def _number_sql(field: str) -> str:
    return f"CASE WHEN {_kind_sql(field)} IN ('number', 'string') THEN TRY_CAST(json_extract_string(e, '$.{field}') AS DOUBLE) END"


BRONZE_TYPE_CHANGES_SQL = f"""{_ELEMENTS}
SELECT object_key, pos, json_extract_string(e, '$.id') AS id,
       {", ".join(f"{_number_sql(f)} AS {f}, {_kind_sql(f)} AS {f}_kind" for f in J.COORDINATE_FIELDS)}
FROM el
"""
