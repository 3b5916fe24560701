"""Each job with a reference SQL file gives the same rows as DuckDB over the same tables,
on the sf0.01 tables and on the small tables with nulls, repeats and mistyped fields."""

import os
from pathlib import Path

import pytest

from jsonweave import jobs
from tests.compare import assert_same, duck

SQL_DIR = Path(jobs.__file__).parent / "plans" / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    expected = duck((SQL_DIR / f"{name}.sql").read_text(), base)
    got = getattr(jobs, name)(spark, base)
    assert_same(got, expected)
