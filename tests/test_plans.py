"""Physical plans of every job: no Cartesian products or nested-loop joins, no
single-partition exchange except above an aggregate (the bounded per-bucket totals
of ordered scans), and Python only where a job is a user function by design."""

import contextlib
import importlib
import io
import pkgutil
import re

import pytest

import eventide.plans
from helpers import sf_dir

# Jobs that run user code in Python on purpose: a registered pandas UDF and
# user-defined accumulators.
PYTHON_BY_DESIGN = {"udf_upper_name", "gender_mean_age", "longest_times_per_action"}
# Jobs that start a stream or write before returning their read-back result.
WRITERS = {"hourly_parquet_buckets", "rolling_json_files", "word_count_stream", "partitioned_event_files",
           "text_csv_export", "enrich_route_upsert", "kv_session_store", "kv_hash_store", "jdbc_guid_upsert",
           "topic_event_publish", "lenient_action_lines", "ingest_row_metrics"}


def _jobs():
    out = []
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        mod = importlib.import_module(f"eventide.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_") and callable(getattr(mod, attr[:-4].lower(), None)):
                out.append((info.name, attr[:-4].lower()))
    return sorted(out)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("module,name", [j for j in _jobs() if j[1] not in WRITERS])
def test_plan_shape(spark, module, name):
    df = getattr(importlib.import_module(f"eventide.plans.{module}"), name)(spark, sf_dir("sf0.001"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert re.search(r"(Hash|Sort|ObjectHash)Aggregate", below), f"single-partition exchange over rows:\n{below}"
    python = any(op in plan for op in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"))
    assert python == (name in PYTHON_BY_DESIGN)


def test_scans_read_only_needed_columns(spark):
    from eventide.plans.actions import page_view_counts

    plan = _plan(page_view_counts(spark, sf_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) or re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas and all("device_id" not in s and "latitude" not in s for s in schemas)
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and all("EqualTo(event_id,pageload)" in p for p in pushed)
