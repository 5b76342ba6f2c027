import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from hiremill.plans import audits, backup, reports as R
from hiremill.sources.store import TableStore
from test_imports import fixture_lines
from hiremill.plans.imports import import_files


@pytest.fixture(scope="module")
def fixture_tables(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("reports") / "store"))
    for t in ("departments", "jobs", "hired_employees"):
        store.create_empty(t)
    import_files(spark, fixture_lines(spark), store)
    return store.read("hired_employees"), store.read("departments"), store.read("jobs")


def test_quarterly_report_golden(fixture_tables):
    hires, depts, jobs = fixture_tables
    got = [tuple(r) for r in R.quarterly_report(hires, depts, jobs, 2021).collect()]
    assert got == [("Legal", "Analyst", 1, 0, 0, 1), ("Legal", "Manager", 0, 2, 0, 1),
                   ("Sales", "Analyst", 2, 0, 1, 1), ("Sales", "Manager", 0, 1, 0, 0),
                   ("Support", "Analyst", 0, 0, 2, 0), ("admin", "Analyst", 0, 1, 0, 0)]


def test_above_mean_golden(fixture_tables):
    hires, depts, _ = fixture_tables
    got = {tuple(r) for r in R.departments_above_mean(hires, depts, 2021).collect()}
    assert got == {(1, "Sales", 5), (2, "Legal", 5)}
    got_all = {tuple(r) for r in R.departments_above_mean(hires, depts, 2021, include_empty=True).collect()}
    assert got_all == {(1, "Sales", 5), (2, "Legal", 5), (3, "Support", 3)}
    assert R.mean_department_hires(hires, depts, 2021).first().avg_hires == 3.0


def test_long_form_and_chart_series(fixture_tables):
    hires, depts, jobs = fixture_tables
    long = R.quarter_report_long(R.quarterly_report(hires, depts, jobs, 2021))
    assert long.count() == 24 and sum(r.hires for r in long.collect()) == 13
    chart = {(r.quarter, r.department): (r.mean_hires, r.total_hires, r.jobs)
             for r in R.quarter_chart_series(long).collect()}
    assert chart[("q1", "Sales")] == (1.0, 2, 2)
    above = R.departments_above_mean(hires, depts, 2021)
    dchart = {r.department: (r.mean_hires, r.rows) for r in R.department_chart_series(above).collect()}
    assert dchart == {"Sales": (5.0, 1), "Legal": (5.0, 1)}


def test_all_years_agrees_with_each_year(fixture_tables):
    hires, depts, jobs = fixture_tables
    all_years = R.quarterly_report_all_years(hires, depts, jobs)
    for year in (2020, 2021, 2022):
        one = {tuple(r) for r in R.quarterly_report(hires, depts, jobs, year).collect()}
        assert {tuple(r)[1:] for r in all_years.where(f"year = {year}").collect()} == one
    by_year = R.departments_above_mean_by_year(hires, depts)
    assert {tuple(r)[1:] for r in by_year.where("year = 2021").collect()} == {
        tuple(r) for r in R.departments_above_mean(hires, depts, 2021).collect()}


SQL_CHECKS = [
    (R.run_hires_in_year, R.HIRES_IN_YEAR_SQL), (R.run_hire_year_quarter, R.HIRE_YEAR_QUARTER_SQL),
    (R.run_hires_with_department, R.HIRES_WITH_DEPARTMENT_SQL), (R.run_hires_with_names, R.HIRES_WITH_NAMES_SQL),
    (audits.run_orphan_hires, audits.ORPHAN_HIRES_SQL), (audits.run_shared_department_names, audits.SHARED_DEPARTMENT_NAMES_SQL),
    (audits.run_reject_log_daily, audits.REJECT_LOG_DAILY_SQL), (audits.run_redelivered_batches, audits.REDELIVERED_BATCHES_SQL),
    (audits.run_stored_hire_violations, audits.STORED_HIRE_VIOLATIONS_SQL),
    (audits.run_format_hire_datetime, audits.FORMAT_HIRE_DATETIME_SQL),
    (audits.run_department_name_variants, audits.DEPARTMENT_NAME_VARIANTS_SQL),
    (audits.run_reject_log_by_column, audits.REJECT_LOG_BY_COLUMN_SQL),
    (audits.run_dimension_usage, audits.DIMENSION_USAGE_SQL),
    (backup.run_restore_key_conflicts, backup.RESTORE_KEY_CONFLICTS_SQL),
    (backup.run_restore_missing_rows, backup.RESTORE_MISSING_ROWS_SQL),
]


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, (pd.Timestamp, np.datetime64)) or hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def _rows(pdf):
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)), key=repr)


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
@pytest.mark.parametrize("run, sql", SQL_CHECKS, ids=[f[0].__name__ for f in SQL_CHECKS])
def test_queries_match_sql_statements(spark, request, folder_fixture, run, sql):
    folder = request.getfixturevalue(folder_fixture)
    con = duckdb.connect()
    for t in ("departments", "jobs", "hired_employees", "error_logs", "insert_batches", "hire_backup"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = con.sql(R.report_sql(sql)).df()
    got = run(spark, folder).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert _rows(got) == _rows(expected)


def plain_counts(folder):
    """Hires by (year, quarter, department id, job id), and both dimensions' names, one row at a time."""
    read = lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    counts = Counter((h["datetime"].year, (h["datetime"].month + 2) // 3, h["department_id"], h["job_id"])
                     for h in read("hired_employees") if h["datetime"])
    return counts, {d["id"]: d["department"] for d in read("departments")}, {j["id"]: j["job"] for j in read("jobs")}


def tuples(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_quarter_reports_match_plain_counts(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    counts, departments, jobs = plain_counts(folder)
    years = {}
    for (year, quarter, department, job), n in counts.items():
        if department in departments and job in jobs:
            years.setdefault((year, departments[department], jobs[job]), [0, 0, 0, 0])[quarter - 1] += n
    report = sorted((*key[1:], *quarters) for key, quarters in years.items() if key[0] == 2021)
    assert tuples(R.run_hires_by_quarter(spark, folder)) == report
    assert sorted(tuples(R.run_hires_by_quarter_all_years(spark, folder))) == sorted((*k, *q) for k, q in years.items())
    long = sorted((d, j, f"q{i + 1}", q) for d, j, *quarters in report for i, q in enumerate(quarters))
    assert sorted(tuples(R.run_quarter_report_long(spark, folder))) == long
    bars = {}
    for department, _, quarter, n in long:
        bars.setdefault((quarter, department), []).append(n)
    chart = {(r.quarter, r.department): (round(r.mean_hires, 9), r.total_hires, r.jobs)
             for r in R.run_quarter_chart_series(spark, folder).collect()}
    assert chart == {k: (round(sum(v) / len(v), 9), sum(v), len(v)) for k, v in bars.items()}
    collated = tuples(R.run_hires_by_quarter_collated(spark, folder))
    assert sorted(r[1:] for r in collated) == report and [r[0] for r in collated] == list(range(1, len(report) + 1))
    plain = [r[1:3] for r in collated if all(c.isascii() and (c.isalpha() or c == " ") for c in r[1] + r[2])]
    assert plain == sorted(plain, key=lambda r: (r[0].lower(), r[0], r[1].lower(), r[1]))


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_mean_reports_match_plain_counts(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    counts, departments, _ = plain_counts(folder)
    hires = Counter()
    for (year, _, department, _), n in counts.items():
        if department in departments:
            hires[year, department] += n
    above = []
    for year in {y for y, _ in hires}:
        own = {d: n for (y, d), n in hires.items() if y == year}
        mean = sum(own.values()) / len(own)
        above += [(year, d, departments[d], n) for d, n in own.items() if n > mean]
        if year == 2021:
            assert sorted(tuples(R.run_hires_per_department(spark, folder))) == sorted((d, departments[d], n) for d, n in own.items())
            assert tuples(R.run_mean_department_hires(spark, folder)) == [(len(own), pytest.approx(mean))]
            over_all = sum(own.values()) / len(departments)
            assert sorted(tuples(R.run_departments_above_mean_all(spark, folder))) == sorted(
                (d, departments[d], n) for d, n in own.items() if n > over_all)
    assert sorted(tuples(R.run_departments_above_mean_by_year(spark, folder))) == sorted(above)
    report = sorted((r[1:] for r in above if r[0] == 2021), key=lambda r: (-r[2], r[0]))
    assert tuples(R.run_departments_above_mean(spark, folder)) == report
    names = {}
    for _, name, n in report:
        names.setdefault(name, []).append(n)
    assert {tuple(r) for r in R.run_department_chart_series(spark, folder).collect()} == {
        (name, sum(v) / len(v), len(v)) for name, v in names.items()}


def test_bootstrap_bounds(spark, small):
    long = R.run_quarter_report_long(spark, small).toPandas()
    got = R.run_bootstrap_interval(spark, small).toPandas()
    assert len(got) == long.groupby(["quarter", "department"]).ngroups
    for r in got.itertuples():
        vals = long[(long.quarter == r.quarter) & (long.department == r.department)].hires.to_numpy(float)
        mean, n = vals.mean(), len(vals)
        assert math.isclose(r.mean_hires, mean)
        assert vals.min() - 1e-9 <= r.lower <= r.mean_hires + 1e-9 <= r.upper + 2e-9 <= vals.max() + 3e-9
        if vals.min() == vals.max():
            assert r.lower == r.upper == r.mean_hires
        se = vals.std() / math.sqrt(n)
        slack = se + 0.05 * mean + 1e-9
        assert abs(r.lower - max(vals.min(), mean - 1.96 * se)) <= slack
        assert abs(r.upper - min(vals.max(), mean + 1.96 * se)) <= slack
    again = R.run_bootstrap_interval(spark, small).toPandas()
    pd.testing.assert_frame_equal(got.sort_values(["quarter", "department"]).reset_index(drop=True),
                                  again.sort_values(["quarter", "department"]).reset_index(drop=True))


def test_collation_changes_only_the_order(fixture_tables):
    hires, depts, jobs = fixture_tables
    binary = [tuple(r) for r in R.quarterly_report(hires, depts, jobs, 2021).collect()]
    folded = [tuple(r) for r in R.quarterly_report(hires, depts, jobs, 2021, collation="UNICODE_CI").collect()]
    assert sorted(binary) == sorted(folded)
    assert folded[0][0] == "admin" and binary[-1][0] == "admin"
