"""Generated inputs, NULLs included, checked against plain-Python statements of the rules."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.history import replay_loads

TIMES = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
keys = st.sampled_from(["a", "b", None])
times = st.sampled_from(TIMES + [None])
values = st.sampled_from(["x", "y", None])

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _desc_nulls_low(v):
    """Sort key: NULL below any value."""
    return (v is not None, v)


def brute_latest(rows):
    """Newest time per key, ties by value, NULL lowest; a NULL key is one group."""
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    return collections.Counter(
        max(g, key=lambda r: (_desc_nulls_low(r[1]), _desc_nulls_low(r[2]))) for g in groups.values()
    )


@SETTINGS
@given(st.lists(st.tuples(keys, times, values), max_size=12))
def test_latest_per_key_matches_the_rule(spark, rows):
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v string")
    got = collections.Counter(tuple(r) for r in latest_per_key(df, ["k"], "t").collect())
    assert got == brute_latest(rows)


def brute_replay(rows):
    """Versions from replaying each distinct load time in order (NULL keys left out)."""
    rows = [r for r in rows if r[0] is not None]
    versions = []
    current: dict = {}
    for t in sorted({r[1] for r in rows}):
        for key in sorted({r[0] for r in rows if r[1] <= t}):
            latest = max((r for r in rows if r[0] == key and r[1] <= t), key=lambda r: (r[1], _desc_nulls_low(r[2])))
            value = latest[2]
            if key not in current:
                current[key] = [key, value, t, None]
                versions.append(current[key])
            elif current[key][1] != value:
                current[key][3] = t
                current[key] = [key, value, t, None]
                versions.append(current[key])
    return collections.Counter(tuple(v) for v in versions)


@SETTINGS
@given(st.lists(st.tuples(keys, st.sampled_from(TIMES), values), max_size=12))
def test_replay_matches_a_load_by_load_replay(spark, rows):
    df = spark.createDataFrame(rows, "k string, ingestion_timestamp timestamp_ntz, v string")
    got = collections.Counter(tuple(r) for r in replay_loads(df, "k", ["v"], "ingestion_timestamp").collect())
    assert got == brute_replay(rows)
