"""Every batch and stream query equals its SQL statement on the small and
odd tables (streams once drained, run over the whole sales topic)."""

import os

import pytest

from tests.compare import assert_same_rows
from tokoflow.plans import jobs, report_sql, reports, streams

NAMES = sorted(
    n[: -len("_SQL")].lower() for n in dir(report_sql) if n.endswith("_SQL") and n.isupper()
)
FOLDERS = ["sf0.001", "odd"]


def query_function(name):
    return getattr(reports, name, None) or getattr(streams, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_its_sql(spark, data_root, name, folder):
    path = os.path.join(data_root, folder)
    df = query_function(name)(spark, path)
    assert_same_rows(df, path, getattr(report_sql, name.upper() + "_SQL"))
