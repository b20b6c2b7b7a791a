"""Models are fitted in a task: the same model as on the driver, also from an empty sample."""

from __future__ import annotations

from mediaseam.llm.frames import fitted


def total(rows):
    return {"columns": list(rows.columns), "n": len(rows), "sum": int(rows["x"].sum())}


def test_fitted_sees_the_whole_sample(spark):
    rows = spark.range(0, 5000, numPartitions=7).withColumnRenamed("id", "x")
    assert fitted(rows, total) == {"columns": ["x"], "n": 5000, "sum": 5000 * 4999 // 2}


def test_fitted_on_an_empty_sample(spark):
    assert fitted(spark.createDataFrame([], "x bigint"), total)["n"] == 0
    assert fitted(spark.range(9).withColumnRenamed("id", "x").where("x > 100"), total)["n"] == 0
