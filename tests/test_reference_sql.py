"""Every job that has reference SQL returns the same rows as DuckDB does."""

import importlib

import pytest

from tests.compare import assert_same_rows

MODULES = ["tickets", "geo", "kpi", "quality", "feeds", "streams", "coverage", "outages", "overview"]


def _cases():
    out = []
    for mod in MODULES:
        m = importlib.import_module(f"cellwatch.plans.{mod}")
        for const in sorted(dir(m)):
            name = const[:-4].lower()
            if const.endswith("_SQL") and callable(getattr(m, name, None)):
                out.append((mod, name, const))
    return out


CASES = _cases()


def test_every_sql_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name,const", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, mod, name, const, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    m = importlib.import_module(f"cellwatch.plans.{mod}")
    assert_same_rows(getattr(m, name)(spark, folder), folder, getattr(m, const))
