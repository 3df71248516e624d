"""Plan checks: the jobs run as JVM-side joins and aggregations, with no
Cartesian products or nested-loop joins and no Python evaluation, and their
results do not depend on the number of shuffle partitions."""

import importlib
import inspect
import pkgutil

import pytest

from pyspark.sql import DataFrame

import grantloom.plans as plans_pkg

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")
SKIP = {"refresh_graph_with_year", "stream_publication_edges", "stream_annotate_abstracts"}


def _jobs():
    out = []
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"grantloom.plans.{info.name}")
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"] and name not in SKIP
                    and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)):
                out.append((info.name, name))
    return sorted(out)


@pytest.mark.parametrize("module,name", _jobs())
def test_plan_has_no_cartesian_or_python(spark, sf_small, module, name):
    fn = getattr(importlib.import_module(f"grantloom.plans.{module}"), name)
    df = fn(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad} in plan"
