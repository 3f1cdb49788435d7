"""Dense ranks of large groups, types of text fields and nested JSON values on small made-up rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rollcall.operators.field_types import field_inventory, field_types
from rollcall.operators.ranking import dense_rank


@pytest.mark.parametrize("within", [("school",), ()])
def test_dense_rank_equals_the_window_rank(spark, within):
    """One school holds nearly all rows, one value a third of them; some values are missing."""
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 50 == 0, "small").otherwise("large").alias("school"),
        F.when(F.col("id") % 3 == 0, 100.0).when(F.col("id") % 41 != 0, F.pmod(F.xxhash64("id"), F.lit(5000)) / 7).alias("ada"),
    )
    group = Window.partitionBy(*within, F.col("ada").isNull()).orderBy("ada")
    want = rows.withColumn("place", F.when(F.col("ada").isNotNull(), F.dense_rank().over(group)))
    got = dense_rank(rows, "ada", "place", within)
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert dense_rank(rows.where("ada is null"), "ada", "place", within).where("place is not null").count() == 0


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        (["0", "-0", "12", "9223372036854775807"], "BIGINT"),
        (["9223372036854775808"], "STRING"),
        (["1", "2.50", "-0.0"], "DOUBLE"),
        (["2024-02-29", "1999-12-31"], "DATE"),
        (["2023-02-29"], "STRING"),
        (["2024-01-01", "5"], "STRING"),
        (["007"], "STRING"),
        (["1", ""], "STRING"),
        (["1\n"], "STRING"),
        (["1", "1e3"], "STRING"),
    ],
)
def test_a_field_has_the_type_that_all_values_fit(spark, values, kind):
    rows = spark.createDataFrame([("t", {"f": v}) for v in values] + [("t", {"g": "x"}), ("t", {"f": None})], "name string, fields map<string,string>")
    found = {r.field: r for r in field_types(rows.repartition(4), ["name"]).collect()}["f"]
    assert (found.type, found.filled, found.missing) == (kind, len(values), 2)


def test_nested_values_are_counted_by_path_and_type(spark):
    records = ['{"a": [{"n": 1}, {"n": "1"}, {"n": null, "new": true}], "b": {}}', '{"a": [], "b": {"c": [[1.5]]}}', "{}"]
    rows = spark.createDataFrame(enumerate(records), "id long, text string").select("id", F.lit("x").alias("kind"), F.parse_json("text").alias("value"))
    found = {(r.path, r.json_type): (r.occurrences, r.records) for r in field_inventory(rows, "kind").collect()}
    assert found == {
        ("a", "array"): (2, 2), ("a[]", "object"): (3, 1), ("a[].n", "number"): (1, 1), ("a[].n", "string"): (1, 1), ("a[].n", "null"): (1, 1),
        ("a[].new", "boolean"): (1, 1), ("b", "object"): (2, 2), ("b.c", "array"): (1, 1), ("b.c[]", "array"): (1, 1), ("b.c[][]", "number"): (1, 1),
    }
    assert field_inventory(rows.limit(0), "kind").count() == 0
