"""Physical plans of the jobs: no Cartesian products or nested-loop joins, and no row-at-a-time Python."""

import importlib
import os

import pytest

from conftest import data_root

MODULES = ["strata.plans.show", "strata.plans.travel", "strata.plans.city", "strata.plans.repo",
           "strata.plans.weather", "strata.plans.hierarchy"]
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _jobs():
    out = []
    for mod in MODULES:
        m = importlib.import_module(mod)
        for attr in dir(m):
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(m, attr[:-4].lower()):
                out.append((mod, attr[:-4].lower()))
    return out


JOBS = _jobs()


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_plan_has_no_cross_join_or_python(spark, mod, name):
    df = getattr(importlib.import_module(mod), name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [b for b in BANNED if b in plan]
    assert not found, f"{name}: {found}"


def test_filters_and_columns_reach_the_scan(spark):
    from strata.plans import weather

    df = weather.reports(spark, os.path.join(data_root(), "sf0.001")).where("callLetters = 'VC42'").select("_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(callLetters), EqualTo(callLetters,VC42)]" in plan
    assert "ReadSchema: struct<_id:string,callLetters:string>" in plan
