"""Every query that has reference SQL beside its code must return the same
rows as that SQL run in DuckDB over the same tables."""

import os
from pathlib import Path

import pytest

import gaugeline.plans as plans_pkg
from gaugeline.plans import aggregation, fleet, ingest, updates
from tests.support import assert_same_rows, duck, spark_rows

SQL_DIR = Path(plans_pkg.__file__).parent
MODULES = [aggregation, fleet, ingest, updates]
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    got = spark_rows(_function(name)(spark, folder))
    want = duck(folder, (SQL_DIR / f"{name}.sql").read_text())
    assert_same_rows(got, want)
