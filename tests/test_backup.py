import datetime as dt
import os

import pytest

from hiremill.plans import backup as B
from hiremill.plans.exports import export_lines
from hiremill.sources.avro import read_avro
from hiremill.sources.csv_lines import scan_dimension_lines, scan_hire_lines
from hiremill.sources.store import TableStore, read_table

HIRE_SCHEMA = "id long, name string, datetime timestamp_ntz, department_id long, job_id long"
# Made-up hires: blanks, non-ASCII text, fractional seconds and NULLs.
HIRES = [(1, "  Ana  ", dt.datetime(2021, 1, 1, 0, 0, 0, 500), 1, 1), (2, "Zoë", None, None, 2),
         (3, None, dt.datetime(2021, 12, 31, 23, 59, 59), 3, None), (4, "", dt.datetime(2020, 2, 29), 1, 1)]


def _store(spark, tmp_path, rows=HIRES):
    store = TableStore(spark, str(tmp_path / "store"))
    store.create_empty("hired_employees")
    store.append("hired_employees", spark.createDataFrame(rows, HIRE_SCHEMA))
    return store


def test_native_round_trip_keeps_everything(spark, tmp_path):
    store = _store(spark, tmp_path)
    path = B.backup_table(store.read("hired_employees"), "hired_employees", str(tmp_path / "bk"))
    assert path.endswith("/hired_employees.avro")
    target = TableStore(spark, str(tmp_path / "target"))
    target.create_empty("hired_employees")
    status = B.restore_table(target, "hired_employees", read_avro(spark, path)).first()
    assert (status.status, status.rows) == ("restored", 4)
    assert sorted(target.read("hired_employees").collect()) == sorted(store.read("hired_employees").collect())


def test_compatible_layout_refuses_nulls_and_keeps_earlier_backup(spark, tmp_path):
    clean = [r for r in HIRES if None not in r]
    store = _store(spark, tmp_path, clean)
    root = str(tmp_path / "bk")
    path = B.backup_table(store.read("hired_employees"), "hired_employees", root, layout="compatible")
    back = read_avro(spark, path)
    assert dict(back.dtypes)["datetime"] == "string" and dict(back.dtypes)["id"] == "int"
    texts = sorted(r.datetime for r in back.collect())
    assert texts == ["2020-02-29 00:00:00", "2021-01-01 00:00:00.000500"]
    restored = B.backup_rows(back, "hired_employees")
    assert sorted(restored.collect()) == sorted(store.read("hired_employees").collect())
    with_nulls = _store(spark, tmp_path / "n")
    with pytest.raises(B.Refused):
        B.backup_table(with_nulls.read("hired_employees"), "hired_employees", root, layout="compatible")
    assert read_avro(spark, path).count() == len(clean)


def test_backup_replaces_previous_only_when_complete(spark, tmp_path):
    store = _store(spark, tmp_path)
    root = str(tmp_path / "bk")
    B.backup_table(store.read("hired_employees"), "hired_employees", root)
    store.append("hired_employees", spark.createDataFrame([(9, "New", None, 1, 1)], HIRE_SCHEMA))
    path = B.backup_table(store.read("hired_employees"), "hired_employees", root)
    assert read_avro(spark, path).count() == 5
    assert any(n.startswith("hired_employees.avro.previous-") for n in os.listdir(root))


def test_a_failed_swap_keeps_the_previous_backup(spark, tmp_path, monkeypatch):
    from hiremill.sources import avro
    store, root = _store(spark, tmp_path), str(tmp_path / "bk")
    path = B.backup_table(store.read("hired_employees"), "hired_employees", root)
    move, moves = avro.move, []

    def second_fails(fs, source, target):
        moves.append(target)
        return len(moves) != 2 and move(fs, source, target)
    monkeypatch.setattr(avro, "move", second_fails)
    store.append("hired_employees", spark.createDataFrame([(9, "New", None, 1, 1)], HIRE_SCHEMA))
    with pytest.raises(OSError):
        B.backup_table(store.read("hired_employees"), "hired_employees", root)
    assert len(moves) == 2 and read_avro(spark, path).count() == 4


def test_restore_finds_a_backup_that_a_crash_left_aside(spark, tmp_path):
    store, root = _store(spark, tmp_path), str(tmp_path / "bk")
    path = B.backup_table(store.read("hired_employees"), "hired_employees", root)
    os.rename(path, f"{path}.previous-00000000000000000001-a")
    target = TableStore(spark, str(tmp_path / "target"))
    got = B.restore_tables(target, root, tables=("hired_employees", "jobs")).collect()
    assert [(r.status, r.rows) for r in got] == [("restored", 4), ("missing", 0)]


def test_refusals(spark, tmp_path):
    store = _store(spark, tmp_path)
    with pytest.raises(B.Refused):
        B.backup_table(store.read("hired_employees"), "error_logs", str(tmp_path / "bk"))
    empty = TableStore(spark, str(tmp_path / "empty"))
    empty.create_empty("jobs")
    with pytest.raises(B.Refused):
        B.backup_table(empty.read("jobs"), "jobs", str(tmp_path / "bk"))
    # restore over live rows is refused and changes nothing
    status = B.restore_table(store, "hired_employees", store.read("hired_employees")).first()
    assert status.status == "refused" and store.read("hired_employees").count() == 4


BACKUP_SCHEMA = "id long, name string, datetime string, department_id long, job_id long"


def test_replace_survives_a_refused_restore(spark, tmp_path):
    store = _store(spark, tmp_path)
    bad = spark.createDataFrame([(7, "A", "2021-02-30 00:00:00", 1, 1)], BACKUP_SCHEMA)
    assert B.restore_table(store, "hired_employees", bad, mode="replace").first().status == "refused"
    assert store.read("hired_employees").count() == 4
    good = spark.createDataFrame([(7, "A", "NaT", 1, 1), (8, "", "2021-01-01 10:00:00.000001", 2, 2)], BACKUP_SCHEMA)
    assert B.restore_table(store, "hired_employees", good, mode="replace").first().status == "restored"
    rows = {r.id: r for r in store.read("hired_employees").collect()}
    assert set(rows) == {7, 8} and rows[7].datetime is None and rows[8].name == ""


def test_restore_missing_and_conflicts(spark, tmp_path):
    store = _store(spark, tmp_path)
    backup = spark.createDataFrame([(1, "  Ana  ", "2021-01-01 00:00:00.000500", 1, 1), (2, "Zoe", "NaT", 5, 2),
                                    (5, "Back", "2022-05-05 05:05:05", 1, 1), (6, "X" * 101, "NaT", 1, 1),
                                    (7, "Bad", "2022-5-5", 1, 1)], BACKUP_SCHEMA)
    conflicts = {r.id: r.changed for r in B.key_conflicts(backup, store.read("hired_employees")).collect()}
    assert conflicts == {1: False, 2: True}
    added = B.restore_missing(store, "hired_employees", backup)
    assert [r.id for r in added.collect()] == [5]
    assert store.read("hired_employees").count() == 5


def test_backup_all_tables(spark, small):
    got = {r.table_name: (r.status, r.rows) for r in B.run_backup_all_tables(spark, small).collect()}
    assert got["departments"] == ("written", spark.read.parquet(f"{small}/departments.parquet").count())
    assert got["hired_employees"][0] == "written"
    compat = {r.table_name: r.status for r in B.run_backup_table_compatible(spark, small).collect()}
    assert compat == {"departments": "written", "jobs": "written", "hired_employees": "refused"}


def test_restore_all_tables(spark, small, tmp_path):
    source = TableStore.over_folder(spark, small, str(tmp_path / "source"))
    root = str(tmp_path / "backups")
    B.backup_tables(source, root)
    target = TableStore(spark, str(tmp_path / "target"))
    for t in ("departments", "jobs", "hired_employees"):
        target.create_empty(t)
    got = {r.table_name: (r.status, r.rows) for r in B.restore_tables(target, root).collect()}
    for t in ("departments", "jobs", "hired_employees"):
        assert got[t] == ("restored", source.read(t).count())
        assert sorted(target.read(t).collect()) == sorted(source.read(t).collect())
    again = {r.table_name: r.status for r in B.restore_tables(target, root).collect()}
    assert set(again.values()) == {"refused"}
    assert {r.status for r in B.restore_tables(target, str(tmp_path / "none")).collect()} == {"missing"}


def test_changes_restore_both_states(spark, small, tmp_path):
    last, live = read_table(spark, small, "hire_backup"), read_table(spark, small, "hired_employees")
    path = B.backup_changes(last, live, str(tmp_path / "changes.avro"))
    changes = read_avro(spark, path)
    assert sorted(B.with_changes(last, changes).collect(), key=str) == sorted(live.collect(), key=str)
    assert B.with_changes(last).count() == last.count()
    assert B.changes_since(live, live).count() == 0
    with pytest.raises(B.Refused):
        B.backup_changes(last, live.limit(0), str(tmp_path / "none.avro"))


def test_backups_of_an_older_layout(spark):
    old = spark.createDataFrame([("x", "2021-07-27 10:00:00", 4, 1)], "badge string, hired_at string, department_id long, id long")
    row = B.in_present_layout(old, "hired_employees", {"datetime": "hired_at"}, {"job_id": 9}).first()
    assert tuple(row) == (1, None, "2021-07-27 10:00:00", 4, 9)
    with pytest.raises(B.Refused):
        B.in_present_layout(old.drop("id"), "hired_employees")


def test_exported_lines_read_back(spark, small):
    tables = {t: read_table(spark, small, t) for t in ("departments", "jobs", "hired_employees")}
    lines = export_lines(tables).withColumnRenamed("id", "line_no")
    read = scan_hire_lines(lines.where("file_name = 'hired_employees.csv'")).select("id", "name", "datetime", "department_id", "job_id")
    assert sorted(map(tuple, read.collect()), key=str) == sorted(map(tuple, tables["hired_employees"].collect()), key=str)
    names = scan_dimension_lines(lines.where("file_name <> 'hired_employees.csv'")).select("id", "name")
    assert sorted(map(tuple, names.collect())) == sorted(map(tuple, tables["departments"].union(tables["jobs"]).collect()))
