"""Every job that has a DuckDB statement of its result is compared with it.

Runs on the small tables with nulls, repeated rows and repeated keys, and on sf0.001.
"""

import importlib
import pkgutil

import pytest

import eventide.plans
from helpers import compare_with_sql, duck, sf_dir


def _pairs():
    out = []
    for info in pkgutil.iter_modules(eventide.plans.__path__):
        mod = importlib.import_module(f"eventide.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((info.name, name))
    return sorted(out)


PAIRS = _pairs()


def test_statements_found():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
@pytest.mark.parametrize("module,name", PAIRS)
def test_job_matches_statement(spark, module, name, data):
    mod = importlib.import_module(f"eventide.plans.{module}")
    d = sf_dir(data)
    df = getattr(mod, name)(spark, d)
    compare_with_sql(df, duck(d), getattr(mod, name.upper() + "_SQL"))
