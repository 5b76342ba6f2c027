"""The whole migration and the jobs around it, compared with plain-Python models on whole tables."""

import brute_force as B

from hiremill.contracts import CSV_FILES
from hiremill.plans import migration as M
from hiremill.sources.store import SqlTableStore, TableStore, read_table

NAMES = {"departments": "department", "jobs": "job", "hired_employees": "name"}


def _file_rows(spark, folder):
    """{(table, id): (line_no, name, datetime, department_id, job_id)} of the lines that load."""
    lines = [(r.file_name, r.line_no, r.line) for r in read_table(spark, folder, "import_lines").distinct().collect()]
    dims = [x for x in lines if x[0] != "hired_employees.csv"]
    rows = {(CSV_FILES[file].name, i): (no, name, None, None, None)
            for (file, no), (i, name, reason) in B.quarantine_dimension_lines(dims).items() if reason is None}
    hires, _ = B.quarantine_hires([x[1:] for x in lines if x[0] == "hired_employees.csv"])
    return rows | {("hired_employees", r["id"]): (no, r["name"], r["datetime"], r["department_id"], r["job_id"])
                   for no, r in hires.items()}


def _batches(spark, folder):
    return [(r.batch_id, r.table_name, r.payload) for r in read_table(spark, folder, "insert_batches").collect()]


def _ids(rows):
    return {t: {i for table, i in rows if table == t} for t in NAMES}


def test_migration_into_sql_tables(spark, small, tmp_path):
    expected = _file_rows(spark, small)
    _, added, _, _ = B.ingest(_batches(spark, small), _ids(expected))
    expected = {k: v[1:] for k, v in expected.items()} | {k: v[2:] for k, v in added.items()}
    store = SqlTableStore(spark, str(tmp_path / "store"), "migration_test")
    M.migrate(store, read_table(spark, small, "import_lines"), read_table(spark, small, "insert_batches"))
    found = M.all_rows(store).collect()
    assert len(found) == len(expected)
    assert {(r.table_name, r.id): tuple(r[2:]) for r in found} == expected
    # Rows inserted by SQL are part of the table that later loads check.
    spark.sql("INSERT INTO migration_test.jobs VALUES (-5, 'Welder')")
    assert store.read("jobs").where("id = -5").first().job == "Welder"
    logged = [r.id for r in store.read("error_logs").orderBy("id").collect()]
    assert logged == list(range(1, len(logged) + 1)) and logged
    spark.sql("DROP DATABASE migration_test CASCADE")


def test_reconcile_lists_missing_and_changed_rows(spark, small):
    stored = {(t, r.id): tuple(r) for t in NAMES for r in read_table(spark, small, t).collect()}
    columns = {t: read_table(spark, small, t).columns for t in NAMES}
    expected = {}
    for (table, i), (no, *values) in _file_rows(spark, small).items():
        now = stored.get((table, i))
        if now is None:
            expected[table, i] = (no, "missing", None)
        elif wrong := [c for c, a, b in zip(columns[table][1:], values, now[1:]) if a != b]:
            expected[table, i] = (no, "different", wrong)
    found = M.run_reconcile_migration(spark, small).collect()
    assert len(found) == len(expected) > 0
    assert {(r.table_name, r.id): tuple(r[2:]) for r in found} == expected


def test_merge_points_hires_to_the_lowest_id_of_a_name(spark, small, tmp_path):
    maps, kept = {}, {}
    for table in ("departments", "jobs"):
        first, names = {}, read_table(spark, small, table).collect()
        same = {r.id: " ".join(x for x in r[1].split(" ") if x).lower() for r in names}
        for i in sorted(same):
            first.setdefault(same[i], i)
        maps[table] = {i: first[s] for i, s in same.items()}
        kept[table] = sorted(tuple(r) for r in names if r.id in first.values())
    store = TableStore.over_folder(spark, small, str(tmp_path / "store"))
    merged = M.merge_duplicates(store)
    assert {(r.table_name, r.id): r.kept_id for r in merged.collect()} == {
        (t, i): k for t in maps for i, k in maps[t].items() if i != k}
    assert {t: sorted(map(tuple, store.read(t).collect())) for t in maps} == kept
    hires = {r.id: (*r[:3], maps["departments"].get(r.department_id, r.department_id), maps["jobs"].get(r.job_id, r.job_id))
             for r in read_table(spark, small, "hired_employees").collect()}
    found = store.read("hired_employees").collect()
    assert len(found) == len(hires) and {r.id: tuple(r) for r in found} == hires


def test_recovered_hires_are_the_backup_and_later_batches(spark, small, tmp_path):
    backup = {r.id: r for r in read_table(spark, small, "hire_backup").collect()}
    batches = [b for b in _batches(spark, small) if b[1] == "hired_employees"]
    _, added, _, _ = B.ingest(batches, {"hired_employees": set(backup)})
    found = {r.id: r for r in M.run_recover_hires(spark, small).collect()}
    assert set(found) == set(backup) | {i for _, i in added}
    assert all(found[i].batch_id is None and found[i].name == r.name for i, r in backup.items())
    assert all(found[i].batch_id == b and tuple(found[i][1:5]) == tuple(rest) for (_, i), (b, _, *rest) in added.items())


def test_refused_recovery_keeps_the_old_table(spark, small, tmp_path):
    store = TableStore.over_folder(spark, small, str(tmp_path / "store"))
    backup = read_table(spark, small, "hire_backup")
    assert not M.recover_hires(store, backup.union(backup), read_table(spark, small, "insert_batches"))
    assert store.paths("hired_employees") == [f"{small}/hired_employees.parquet"]


def test_synced_tables_hold_what_the_files_say(spark, small, tmp_path):
    store, lines = TableStore.over_folder(spark, small, str(tmp_path / "store")), read_table(spark, small, "import_lines")
    before = {t: {r.id: tuple(r) for r in store.read(t).collect()} for t in NAMES}
    files = {key: values for key, (_, *values) in _file_rows(spark, small).items()}
    found = M.sync_files(store, lines).collect()
    columns = {t: len(next(iter(before[t].values()))) - 1 for t in NAMES}
    expected = {(t, i): ("updated" if i in before[t] else "added", *values) for (t, i), values in files.items()
                if before[t].get(i) != (i, *values[:columns[t]])}
    assert len(found) == len(expected) and {(r.table_name, r.id): tuple(r)[2:] for r in found} == expected
    after = {t: {r.id: tuple(r) for r in store.read(t).collect()} for t in NAMES}
    for t in NAMES:
        assert after[t] == before[t] | {i: (i, *v[:columns[t]]) for (name, i), v in files.items() if name == t}
    assert M.reconcile(lines, {t: store.read(t) for t in NAMES}).count() == 0


def test_sql_tables_get_appended_rows_in_one_write(spark, tmp_path):
    root = tmp_path / "store"
    store = SqlTableStore(spark, str(root), "append_test")
    store.append("jobs", spark.createDataFrame([("Cook", 1), (None, 2)], "job string, id int"))
    store.append("jobs", store.read("jobs").where("id = 1"))
    assert sorted((r.id, r.job) for r in spark.table("append_test.jobs").collect()) == [(1, "Cook"), (1, "Cook"), (2, None)]
    assert not (root / "jobs").exists()
    spark.sql("DROP DATABASE append_test CASCADE")
