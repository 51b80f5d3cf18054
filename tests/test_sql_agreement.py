"""Every job that has a ``*_SQL`` statement beside it must agree with it.

The statement runs in DuckDB over the same Parquet tables; the job runs on
Spark. Rows are compared without regard to order, doubles to 1e-9.
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import staffscope.plans as plans_pkg
import staffscope.streaming as streaming_pkg
from tests.compare import assert_same_rows, duck


def _pairs():
    out = []
    modules = [f"staffscope.plans.{i.name}" for i in pkgutil.iter_modules(plans_pkg.__path__)]
    modules += [f"staffscope.streaming.{i.name}"
                for i in pkgutil.iter_modules(streaming_pkg.__path__)]
    for module in modules:
        mod = importlib.import_module(module)
        short = module.rsplit(".", 1)[1]
        for name in dir(mod):
            if name.endswith("_SQL") and isinstance(getattr(mod, name), str):
                job = getattr(mod, "run_" + name[:-4].lower(), None)
                if job is not None:
                    out.append(pytest.param(job, getattr(mod, name),
                                            id=f"{short}.{name[:-4].lower()}"))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, sf_small, job, sql):
    result = job(spark, sf_small)
    assert_same_rows(result.collect(), duck(sf_small, sql))


@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    result = job(spark, odd_dir)
    assert_same_rows(result.collect(), duck(odd_dir, sql))
