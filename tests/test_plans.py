"""Physical plan checks: no shuffle and one Python stage in a normalization job, filters and columns pushed to
the scan."""

import os
import re

from trailhead.plans.common import table
from trailhead.plans.steps import resolve_actors
from trailhead.session import prepare
from trailhead.sources.okta import normalize_okta
from trailhead.sources.registry import registry_rows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_normalization_is_one_narrow_stage_with_python_only_for_redaction(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = plan_text(normalize_okta(table(spark, folder, "okta_logs"), as_of="2024-04-01T00:00:00Z"))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_kind_filter_and_columns_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = plan_text(registry_rows(table(spark, folder, "workspace_pages")).select("page_id", "OperationName"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(kind,registry)" in scan
    assert "landed_at" not in scan.split("ReadSchema")[1]


def shuffled_columns(df):
    """The columns that each shuffle of a plan carries."""
    explained = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [re.findall(r"(\w+)#", found) for found in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", explained)]


def test_the_jvm_compiles_every_generated_method(spark):
    assert int(prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
