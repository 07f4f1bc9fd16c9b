"""Plan-level properties of the batch jobs."""

import inspect
import os
import pathlib

import pytest

from inkwell.plans import activity, documents

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "AggregateInPandas", "WindowInPandas")


def test_batch_code_uses_no_python_udfs():
    root = pathlib.Path(__file__).resolve().parents[1] / "inkwell"
    for path in list((root / "operators").glob("*.py")) + list((root / "plans").glob("*.py")):
        text = path.read_text()
        for marker in ("pandas_udf", "applyInPandas", "mapInPandas", "F.udf(", "@udf"):
            assert marker not in text, f"{path.name} uses {marker}"


def test_filters_and_columns_reach_the_scan(spark, data_root):
    from pyspark.sql import functions as F
    from inkwell.sources import Tables
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    plan = t.comments.where(F.col("post_id") == 1).select("comment_id")._jdf \
        .queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(post_id), EqualTo(post_id,1)]" in plan
    assert "ReadSchema: struct<comment_id:bigint,post_id:bigint>" in plan
    nested = t.post_docs.select("_id", "stats.likeCount")._jdf.queryExecution().executedPlan().toString()
    assert "likes" not in nested.split("ReadSchema:")[1].split("\n")[0]
