"""Every job that has a DuckDB statement returns exactly what it states.

The statements use plain sliding frames and whole-key windows, so these
comparisons also check the sliced scans and the lookback rewrite.
"""

from __future__ import annotations

import pytest
from compare import diff, duck_rows, spark_rows

from clickpath.plans import catalog
from clickpath.sqlcheck import statements

STATEMENTS = statements()


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, folder, name):
    root = data_root / folder
    if not root.exists():
        pytest.skip(f"{root} is missing")
    spark_columns, got = spark_rows(getattr(catalog, name)(spark, str(root)))
    duck_columns, expected = duck_rows(STATEMENTS[name], str(root))
    assert spark_columns == duck_columns
    only_spark, only_duck = diff(got, expected)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
