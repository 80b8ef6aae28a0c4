import glob
import os

import duckdb
import pytest

from matchlake import jobs
from matchlake.operators import reference_sql
from tests.conftest import data_dir
from tests.helpers import norm
from collections import Counter

SQL = reference_sql()


def duckdb_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, Counter(tuple(norm(v) for v in row) for row in result.fetchall())


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "sf0.01"])
def test_job_equals_reference_sql(spark, name, dataset):
    root = data_dir(dataset)
    columns, want = duckdb_rows(root, SQL[name])
    df = getattr(jobs, name)(spark, root)
    assert columns == df.columns
    got = Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing={list(missing.items())[:3]} extra={list(extra.items())[:3]}"
