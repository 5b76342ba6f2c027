import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from hiremill.plans import imports as I
from hiremill.sources.store import TableStore


def _hire_lines(folder):
    df = pd.read_parquet(f"{folder}/import_lines.parquet")
    df = df[df.file_name == "hired_employees.csv"]
    return list(zip(df.line_no.astype(int), df.line))


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_quarantine_matches_line_model(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    accepted, quarantined = bf.quarantine_hires(_hire_lines(folder))
    lines = spark.read.parquet(f"{folder}/import_lines.parquet")
    acc, quar = I.quarantine_hires(lines)
    assert {r.line_no: r.reason for r in quar.collect()} == quarantined
    got = {r.line_no: (r.id, r.name, r.datetime, r.department_id, r.job_id) for r in acc.collect()}
    want = {k: (v["id"], v["name"], v["datetime"], v["department_id"], v["job_id"]) for k, v in accepted.items()}
    assert got == want
    non_blank = sum(1 for _, line in _hire_lines(folder) if line.strip(" ") != "")
    assert len(got) + len(quarantined) == non_blank


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_csv_scan_matches_line_model(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    lines = spark.read.parquet(f"{folder}/import_lines.parquet")
    got = {r.line_no: r for r in I.scan_hire_lines(I.lines_of(lines, "hired_employees.csv")).collect()}
    for line_no, line in _hire_lines(folder):
        if line.strip(" ") == "":
            assert line_no not in got
            continue
        want = bf.scan_hire_line(line)
        r = got[line_no]
        assert (r.id, r.name, r.datetime, r.department_id, r.job_id, r.int_ok, r.too_many_fields) == (
            want["id"], want["name"], want["datetime"], want["department_id"], want["job_id"],
            want["int_ok"], want["too_many_fields"]), line


FIXTURE_FILES = {
    "departments.csv": ["1,Sales", "2,Legal", "3,Support", "4,Sales", "5,Research", "6,admin"],
    "jobs.csv": ["1,Analyst", "2,Manager"],
    "hired_employees.csv": ["1,P01,2021-01-01T00:00:00Z,1,1", "2,P02,2021-03-31T23:59:59Z,1,1",
                            "3,P03,2021-04-01T00:00:00Z,1,2", "4,P04,2021-12-31T23:30:00-05:00,1,1",
                            "5,P05,2021-07-15T10:00:00Z,1,", "6,P06,2021-08-01T09:00:00Z,4,1",
                            "7,P07,2021-05-05T12:00:00Z,2,2", "8,P08,2021-10-01T00:00:00Z,2,2",
                            "9,,2021-11-11T11:11:11Z,2,1", "10,P10,2021-01-20T08:00:00Z,2,1",
                            "11,P11,2021-06-30T23:59:59Z,2,2", "12,P12,2021-02-02T08:00:00Z,3,99",
                            "13,P13,2021-09-30T23:59:59Z,3,1", "14,P14,2021-07-01T00:00:00Z,3,1",
                            "15,P15,2021-06-06T06:00:00Z,6,1", "16,P16,2020-12-31T23:59:59Z,5,1",
                            "17,P17,2022-01-01T00:00:00Z,5,1", "18,P18,,1,1", "19,P19,2021-06-01T00:00:00Z,,1",
                            "20,P20,2021-06-01T00:00:00Z,99,1"],
}


def fixture_lines(spark, files=FIXTURE_FILES):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_import_loads_in_order_and_refuses_a_second_import(spark, tmp_path):
    lines = fixture_lines(spark)
    store = TableStore(spark, str(tmp_path / "store"))
    for t in ("departments", "jobs", "hired_employees"):
        store.create_empty(t)
    first = {r.file_name: (r.status, r.lines, r.rows_loaded) for r in I.import_files(spark, lines, store).collect()}
    assert first == {"departments.csv": ("loaded", 6, 6), "jobs.csv": ("loaded", 2, 2),
                     "hired_employees.csv": ("loaded", 20, 20)}
    again = {r.file_name: r.status for r in I.import_files(spark, lines, store, append=True).collect()}
    assert again == {"departments.csv": "refused", "jobs.csv": "skipped", "hired_employees.csv": "skipped"}
    assert store.read("hired_employees").count() == 20
    hire = store.read("hired_employees").where("id = 4").first()
    assert str(hire.datetime) == "2021-12-31 23:30:00"


def test_refused_file_stops_the_run(spark, tmp_path):
    files = dict(FIXTURE_FILES)
    files["jobs.csv"] = ["1,Analyst", "1,Manager"]
    store = TableStore(spark, str(tmp_path / "store"))
    for t in ("departments", "jobs", "hired_employees"):
        store.create_empty(t)
    got = {r.file_name: (r.status, r.rows_loaded) for r in I.import_files(spark, fixture_lines(spark, files), store).collect()}
    assert got == {"departments.csv": ("loaded", 6), "jobs.csv": ("refused", 0), "hired_employees.csv": ("skipped", 0)}
    assert store.read("jobs").count() == 0 and store.read("hired_employees").count() == 0


def test_dimension_scan_keeps_the_blank(spark):
    lines = fixture_lines(spark, {"departments.csv": ["1, Supply Chain", '30," Research, Applied"', "3,a,b", "4,NA"]})
    got = {r.line_no: (r.id, r.name, r.field_count) for r in I.scan_dimension_lines(lines).collect()}
    assert got == {1: (1, " Supply Chain", 2), 2: (30, " Research, Applied", 2), 3: (3, "a", 3), 4: (4, None, 2)}


def test_validated_import_logs_missing_fields(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.create_empty("hired_employees")
    store.create_empty("error_logs")
    verdicts = I.load_validated(spark, fixture_lines(spark), store)
    bad = {r.id: r.error_message for r in verdicts.where(~F.col("valid")).collect()}
    assert bad == {5: "Missing value in column: job_id", 9: "Missing value in column: name",
                   18: "Missing value in column: datetime", 19: "Missing value in column: department_id"}
    assert store.read("hired_employees").count() == 16
    assert store.read("error_logs").count() == 4


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_dimension_quarantine_matches_line_model(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    df = pd.read_parquet(f"{folder}/import_lines.parquet")
    df = df[df.file_name != "hired_employees.csv"]
    want = bf.quarantine_dimension_lines(list(zip(df.file_name, df.line_no.astype(int), df.line)))
    got = I.dimension_line_reasons(spark.read.parquet(f"{folder}/import_lines.parquet")).collect()
    assert {(r.file_name, r.line_no): (r.id, r.name, r.reason) for r in got} == want


def test_csv_file_read_from_storage(spark, tmp_path):
    from hiremill.sources.csv_lines import read_csv_lines, scan_dimension_lines
    path = tmp_path / "departments.csv"
    # Made-up department names with quoting, padding and a blank line.
    path.write_text('1, Sales\n2,"Legal, North"\n\n3,"say ""hi"""\n', encoding="utf-8")
    lines = read_csv_lines(spark, str(path))
    rows = sorted((r.line_no, r.id, r.name) for r in scan_dimension_lines(lines).collect())
    assert [(i, n) for _, i, n in rows] == [(1, " Sales"), (2, "Legal, North"), (3, 'say "hi"')]
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert {r.file_name for r in lines.collect()} == {"departments.csv"}


def test_a_line_end_is_not_part_of_a_number_or_time(spark):
    # Made-up fields that end in a stray line end.
    from hiremill.functions.datetime import backup_datetime_ok, parse_hire_datetime
    from hiremill.functions.text import parse_int_field
    texts = [f"{value}{end}" for value in ("12", "12.0", "2021-07-27", "2021-07-27T10:00:00Z", "2021-07-27 10:00:00")
             for end in ("", "\r", "\n", "\r\n")]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_int_field("t").alias("n"), parse_hire_datetime("t").alias("time"), backup_datetime_ok("t").alias("ok"))
    for r in rows.collect():
        assert (r.n, r.time) == (bf.parse_int(r.t)[0], bf.parse_iso(r.t)), r.t
        assert r.ok == (r.t == "2021-07-27 10:00:00")


def test_refused_file_leaves_nothing_in_the_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    lines = [("departments.csv", 1, "1,Sales"), ("departments.csv", 2, "1,Legal")]
    got = I.import_files(spark, spark.createDataFrame(lines, "file_name string, line_no long, line string"), store)
    assert [r.status for r in got.collect()] == ["refused", "skipped", "skipped"]
    assert store.read("departments").count() == 0
    assert TableStore(spark, store.root).recover().read("departments").count() == 0


def test_crlf_files_keep_inner_carriage_returns(spark, tmp_path):
    from hiremill.sources.csv_lines import read_csv_lines, scan_hire_lines
    path = tmp_path / "hired_employees.csv"
    # Made-up hires: CRLF line breaks, and one name holding a stray carriage return.
    path.write_bytes(b"1,Ana\r B,2021-01-01T00:00:00Z,1,2\r\n2,Bo,2021-02-01,3,4\r\n")
    rows = sorted((r.id, r.name, r.job_id, r.int_ok) for r in scan_hire_lines(read_csv_lines(spark, str(path))).collect())
    assert rows == [(1, "Ana\r B", 2, True), (2, "Bo", 4, True)]


def test_validated_import_log_ids_follow_the_stored_ones(spark, small, tmp_path):
    store = TableStore.over_folder(spark, small, str(tmp_path / "store"), tables=("error_logs",))
    store.create_empty("hired_employees")
    stored_max = pd.read_parquet(f"{small}/error_logs.parquet", columns=["id"])["id"].max()
    verdicts = I.load_validated(spark, spark.read.parquet(f"{small}/import_lines.parquet"), store)
    new = [r.id for r in store.read("error_logs").where("endpoint = '/import/hired_employees'").collect()]
    assert len(new) == verdicts.where("not valid").count() > 0
    assert len(set(new)) == len(new) and min(new) > stored_max
    assert store.read("hired_employees").count() == verdicts.where("valid").count()
