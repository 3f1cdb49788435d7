"""Fields of mirrored records, found in the data: typed SIS tables and an inventory of the platform's nested records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.config import dataset_key, job_dir
from rollcall.operators.field_types import field_inventory, field_types
from rollcall.plans.sis_mirror import mirror_records
from rollcall.plans.tenant_ingest import mirror_rows
from rollcall.sinks.files import replace_table
from rollcall.sources.sis import typed_fields

_TABLE = ("instance", "table_name")


def type_sis_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find a type for every field of every mirrored SIS table and write each table with them.

    The tables lie under ``sis_typed/<data folder>/tables``; a field that a
    record lacks is NULL there. Returns the fields with their types.
    """
    root = job_dir(spark, "sis_typed", dataset_key(base_dir))
    replace_table(mirror_records(spark, base_dir).select(*_TABLE, "fields"), f"{root}/work/rows", partition_by=_TABLE)
    rows = spark.read.schema("fields map<string,string>, instance string, table_name string").parquet(f"{root}/work/rows")
    replace_table(field_types(rows, _TABLE), f"{root}/fields")
    found = spark.read.parquet(f"{root}/fields")

    columns: dict[tuple[str, str], dict[str, str]] = {}
    for r in found.orderBy("field").collect():  # one row for each column of a table
        columns.setdefault((r["instance"], r["table_name"]), {})[r["field"]] = r["type"].lower()
    for (instance, table), types in columns.items():
        own = rows.where((F.col("instance") == instance) & (F.col("table_name") == table))
        replace_table(own.select(*typed_fields(types)), f"{root}/tables/{instance}/{table}")
    return found


def tenant_record_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths and JSON types that the behaviour platform's records hold, with counts.

    The records are written once as VARIANT, so all their fields, numbers and
    nulls can be queried by path without a schema, for example with
    ``variant_get(value, '$.Penalties[0].NumDays', 'int')``.
    """
    path = f"{job_dir(spark, 'tenant_records', dataset_key(base_dir))}/records"
    rows = mirror_rows(spark, base_dir).select("tenant", "endpoint", "slice_date", F.try_parse_json("record").alias("value"))
    replace_table(rows.withColumn("id", F.monotonically_increasing_id()), path)
    return field_inventory(spark.read.parquet(path).select("endpoint", "id", "value"), "endpoint")
