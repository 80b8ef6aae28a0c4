from collections import Counter
from datetime import datetime


def norm(v):
    if isinstance(v, datetime):
        return round(v.timestamp(), 3)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def python_rows(rows, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in rows)


def assert_same(df, rows, columns):
    got, want = spark_rows(df, columns), python_rows(rows, columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
