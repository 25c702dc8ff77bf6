"""Every job that ships reference SQL gives the same rows as DuckDB running that SQL.

A module's ``NAME_SQL`` constant states what ``run_name`` returns; both run over the same Parquet
tables, the small scale and the odd copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import tillroll
from tests.oracle import assert_same, duck


def _pairs():
    out = []
    for info in pkgutil.walk_packages(tillroll.__path__, "tillroll."):
        module = importlib.import_module(info.name)
        for attr in dir(module):
            if attr.endswith("_SQL") and isinstance(getattr(module, attr), str):
                job = getattr(module, "run_" + attr[: -len("_SQL")].lower(), None)
                if job is not None:
                    out.append(pytest.param(job, getattr(module, attr), id=job.__name__[4:]))
    return out


PAIRS = _pairs()


def test_reference_sql_is_found():
    assert len(PAIRS) >= 40


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    result = job(spark, root)
    assert_same(result.collect(), duck(root, sql))
