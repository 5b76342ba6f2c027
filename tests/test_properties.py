import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_force as bf
from hiremill.plans import reports as R
from hiremill.sources.csv_lines import split_fields


def _sequential(batches):
    taken, accepted = set(), set()
    for b in sorted(batches):
        if not batches[b] & taken:
            accepted.add(b)
            taken |= batches[b]
    return accepted


LINE_CHARS = st.sampled_from(['a', 'b', ',', '"', ' ', '\r', 'é'])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(LINE_CHARS, max_size=12), min_size=50, max_size=200))
def test_csv_split_matches_state_machine_on_random_lines(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", split_fields("line").alias("f")).collect()}
    assert all(got[i] == bf.split_line(line) for i, line in enumerate(lines))


def test_reports_ignore_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(([tuple(r) for r in R.run_hires_by_quarter(spark, small).collect()],
                            sorted(tuple(r) for r in R.run_departments_above_mean_by_year(spark, small).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


NUMBER_TEXT = st.one_of(
    st.integers(min_value=-10 ** 30, max_value=10 ** 30).map(str),
    st.integers(min_value=-10 ** 15, max_value=10 ** 15).map(lambda i: f"{i}.0"),
    st.decimals(min_value=-10 ** 12, max_value=10 ** 12, places=4, allow_nan=False).map(str),
    st.floats(min_value=-1e300, max_value=1e300, allow_nan=False, allow_infinity=False).map(repr),
    st.sampled_from(["1e5", "1E5", "-2.5e-3", "0.0", "-0", "-0.0", "1.0", "100.000"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBER_TEXT, min_size=50, max_size=150))
def test_number_kinds_match_python_json(spark, texts):
    import json as pyjson

    from pyspark.sql import functions as F

    from hiremill.functions.json import json_kind
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.k for r in df.select("t", json_kind(F.parse_json("t")).alias("k")).collect()}
    for t in texts:
        assert got[t] == bf.kind(pyjson.loads(t)), t
