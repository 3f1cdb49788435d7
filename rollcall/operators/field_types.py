"""Which fields semi-structured records hold: types of text fields, and an inventory of nested JSON values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WHOLE = r"\A-?(?:0|[1-9][0-9]*)"


def field_types(rows: DataFrame, table) -> DataFrame:
    """Narrowest type that all values of each field fit, per table.

    ``rows`` has the columns ``table`` and a map ``fields`` of text. Returns
    them with ``field``, ``type``, ``filled`` (rows that have a value) and
    ``missing`` (the other rows). A type is BIGINT, DOUBLE, DATE (YYYY-MM-DD)
    or else STRING; numbers have no leading zeros, signs other than ``-``,
    exponents or blanks. Each value says which types it fits, and a field has
    those that all of its values fit, so neither order nor partitions matter
    and each task sends one row per field.
    """
    table = list(table)
    value = F.col("value")
    whole = F.regexp_extract(value, _WHOLE, 0).try_cast("bigint").isNotNull()
    day = value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    fits = {"BIGINT": value.rlike(_WHOLE + r"\z") & whole, "DOUBLE": value.rlike(_WHOLE + r"(?:\.[0-9]+)?\z") & whole, "DATE": day}
    values = rows.select(*table, F.explode("fields").alias("field", "value")).where("value is not null")
    found = values.groupBy(*table, "field").agg(F.count("*").alias("filled"), *(F.bool_and(F.coalesce(fit, F.lit(False))).alias(kind) for kind, fit in fits.items()))
    kind = F.coalesce(*(F.when(F.col(k), F.lit(k)) for k in fits), F.lit("STRING"))
    total = rows.groupBy(*table).agg(F.count("*").alias("total"))
    return found.join(total, table).select(*table, "field", kind.alias("type"), "filled", (F.col("total") - F.col("filled")).alias("missing"))


def nested_values(records: DataFrame, key: str) -> DataFrame:
    """Every value inside JSON records, however deep: ``key, id, path, json_type, value``.

    ``records`` has ``key``, a unique ``id`` and the record as VARIANT in
    ``value``. Each step opens the objects and arrays of the one before, row by
    row, until none is left; no field has to be known beforehand. Fields are
    joined by ``.`` and the elements of an array are called ``[]``.
    """
    spark = records.sparkSession
    # Names of its own inside, so that ``key`` may be called anything.
    start = records.select(F.col(key).alias("of"), "id", F.lit("").alias("path"), F.lit("object").alias("json_type"), "value")
    found, level = start.where("false"), start
    while not (containers := level.where("json_type in ('object', 'array')")).isEmpty():
        opened = spark.sql(
            """
            select t.of, t.id, e.value, schema_of_variant(e.value) as variant_type,
                   case when t.json_type = 'array' then t.path || '[]' when t.path = '' then e.key else t.path || '.' || e.key end as path
            from {t} t, lateral variant_explode(t.value) e""",
            t=containers,
        )
        named = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
        json_type = F.coalesce(*(F.when(F.col("variant_type").startswith(k), name) for k, name in named.items()), F.lit("number"))
        level = opened.select("of", "id", "path", json_type.alias("json_type"), "value")
        found = found.unionByName(level)
    return found.withColumnRenamed("of", key)


def field_inventory(records: DataFrame, key: str) -> DataFrame:
    """``occurrences`` of each path and JSON type in the records of each ``key``, and the number of ``records`` that hold it."""
    each = nested_values(records, key).groupBy(key, "id", "path", "json_type").agg(F.count("*").alias("n"))
    return each.groupBy(key, "path", "json_type").agg(F.sum("n").alias("occurrences"), F.count("*").alias("records"))
