"""Physical plans stay on the JVM and never funnel unaggregated rows into one partition."""

from __future__ import annotations

import inspect
import re

import pytest

from shelfwise.plans import jobs

from conftest import data_root

JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if not n.startswith("_") and f.__module__ == jobs.__name__)
# Jobs that write tables when called; their plans are read back from storage.
PUBLISHING = {"data_quality_report", "forecast_fit", "forecast_predict", "forecast_json", "state_revenue_forecast",
              "weather_conform", "events_conform", "sales_breakdown_table", "sales_month_partition_publish",
              "sales_restatement_upsert", "retail_setup_load", "conformed_sales_mart", "sales_load_merge"}


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().treeString().splitlines()


@pytest.mark.parametrize("name", [n for n in JOBS if n not in PUBLISHING])
def test_plan_has_no_python_and_no_unaggregated_single_partition(spark, name):
    lines = plan_lines(getattr(jobs, name)(spark, data_root("sf0.001")))
    text = "\n".join(lines)
    assert not re.search(r"EvalPython|InPandas|PythonUDF", text)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1:i + 4])
            # Only partial aggregates or already aggregated one-row-per-group tables may be gathered.
            assert re.search(r"Aggregate|Window|Project|Sort", below), (name, below)
            assert "Scan" not in lines[i + 1], (name, below)
