"""Physical plans of every report: JVM-side only, no all-pairs joins."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tripwise import jobs
from tripwise.plans import passengers
from tripwise.sources.scratch import cut_lineage

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(jobs.REPORTS))
def test_plan_has_no_python_or_all_pairs_join(spark, name):
    plan = _plan(jobs.REPORTS[name](spark, tables_dir("sf0.001")))
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, (name, found)


def test_trip_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.total_fare(spark, tables_dir("sf0.001")))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("fare_amount" in s and "passenger_id" not in s for s in schemas)


def test_cut_lineage_reads_the_checkpoint_not_the_plan(spark):
    df = spark.range(10).withColumn("y", F.col("id") * 2)
    out = cut_lineage(df)
    assert sorted(r["y"] for r in out.collect()) == [2 * i for i in range(10)]
    assert "Range" not in out._jdf.queryExecution().optimizedPlan().toString()
