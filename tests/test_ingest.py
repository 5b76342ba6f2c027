import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from hiremill.plans import ingest as G
from hiremill.sources.store import TableStore


def _stored_ids(folder):
    return {t: set(pd.read_parquet(f"{folder}/{t}.parquet", columns=["id"])["id"].tolist())
            for t in bf.TABLE_COLUMNS}


def _batches(folder):
    df = pd.read_parquet(f"{folder}/insert_batches.parquet")
    return [(int(r.batch_id), r.table_name, r.payload) for r in df.itertuples()]


def _expected(folder, quarantine=False):
    return bf.ingest(_batches(folder), _stored_ids(folder), quarantine=quarantine)


def _status_dict(df):
    return {r.batch_id: (r.table_name, r.status, r.received, r.inserted, r.rejected) for r in df.collect()}


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_ingest_matches_sequential_model(spark, request, tmp_path, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    statuses, rows, log, keys = _expected(folder)
    store = TableStore.over_folder(spark, folder, str(tmp_path / "store"))
    plan = G.apply_ingest(store, spark.read.parquet(f"{folder}/insert_batches.parquet"))
    assert _status_dict(plan.statuses) == statuses
    got_rows = {(r.table_name, r.id): (r.batch_id, r.row_index, r.name, r.datetime, r.department_id, r.job_id)
                for r in plan.rows.collect()}
    assert got_rows == rows
    got_log = {(r.batch_id, r.row_index): (r.endpoint, r.error_message) for r in plan.log.collect()}
    assert got_log == log
    got_keys = {(r.batch_id, r.row_index): (r.id, r.reason) for r in plan.key_violations.collect()}
    assert got_keys == keys
    # log ids are new and unique; the data tables grew by exactly the inserted rows
    ids = [r.id for r in plan.log.select("id").collect()]
    stored_max = pd.read_parquet(f"{folder}/error_logs.parquet", columns=["id"])["id"].max()
    assert len(ids) == len(set(ids)) and (not ids or min(ids) > stored_max)
    for t in bf.TABLE_COLUMNS:
        before = len(pd.read_parquet(f"{folder}/{t}.parquet", columns=["id"]))
        assert store.read(t).count() == before + sum(1 for k in rows if k[0] == t)


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_quarantine_ingest_matches_sequential_model(spark, request, tmp_path, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    statuses, rows, log, _ = _expected(folder, quarantine=True)
    store = TableStore.over_folder(spark, folder, str(tmp_path / "store"))
    plan = G.apply_ingest(store, spark.read.parquet(f"{folder}/insert_batches.parquet"), on_violation="quarantine")
    assert _status_dict(plan.statuses) == statuses
    assert {(r.table_name, r.id) for r in plan.rows.collect()} == set(rows)
    assert {(r.batch_id, r.row_index): (r.endpoint, r.error_message) for r in plan.log.collect()} == log


def _batch_df(spark, items):
    rows = [(i + 1, table, dt.datetime(2024, 1, 1, 0, 0, i), payload) for i, (table, payload) in enumerate(items)]
    return spark.createDataFrame(rows, "batch_id long, table_name string, received_at timestamp_ntz, payload string")


def _jobs_store(spark, tmp_path):
    jobs = spark.createDataFrame([(1, "Analyst")], "id long, job string")
    store = TableStore(spark, str(tmp_path / "store"))
    for t in ("departments", "hired_employees", "error_logs"):
        store.create_empty(t)
    store.append("jobs", jobs)
    return store


CASES = [
    # (data list, expected status, inserted, logged)
    ([{"id": 2, "job": "A"}], "ok", 1, 0),
    ([{"id": 2, "job": "A"}, {"id": 3}], "ok", 1, 1),
    ([{"id": 2, "job": "A"}, {"job": "B"}], "ok", 1, 1),
    ([{"id": "2", "job": "A"}], "all_rejected", 0, 1),
    ([{"id": 2.0, "job": "A"}], "all_rejected", 0, 1),
    ([{"id": 2, "job": 5}], "all_rejected", 0, 1),
    ([{"id": True, "job": "A"}], "all_rejected", 0, 1),
    ([{"id": 2, "job": ""}], "ok", 1, 0),
    ([{"id": 2, "job": "A", "x": 1}], "constraint_failed", 0, 1),
    ([{"id": 1, "job": "A"}, {"id": 2, "job": "B"}], "constraint_failed", 0, 1),
    ([{"id": 2, "job": "A"}, {"id": 2, "job": "B"}], "constraint_failed", 0, 1),
    ([{"id": 3000000000, "job": "A"}], "constraint_failed", 0, 1),
    ([{"id": 2, "job": "J" * 101}], "constraint_failed", 0, 1),
    ([{"id": 2, "job": "J" * 100 + "   "}], "ok", 1, 0),
    ([{"id": i, "job": "A"} for i in range(2, 1002)], "ok", 1000, 0),
    ([], "bad_size", 0, 0),
    ([{"id": i, "job": "A"} for i in range(2, 1003)], "bad_size", 0, 0),
]


def _shift(data, offset):
    """The same records with every integer id moved by ``offset`` (other values kept)."""
    out = []
    for rec in data:
        rec = dict(rec)
        if isinstance(rec.get("id"), int) and not isinstance(rec["id"], bool) and rec["id"] < 2 ** 31:
            rec["id"] += offset
        out.append(rec)
    return out


def test_single_batch_cases_in_one_run(spark, tmp_path):
    """Each case is its own batch with ids of its own, so the batches do not interact."""
    step = 100_000
    store = TableStore(spark, str(tmp_path / "store"))
    for t in ("departments", "hired_employees", "error_logs"):
        store.create_empty(t)
    # Every case starts from a jobs table holding its own id 1.
    store.append("jobs", spark.createDataFrame([(1 + k * step, "Analyst") for k in range(len(CASES))], "id long, job string"))
    items = [("jobs", json.dumps({"data": _shift(data, k * step)})) for k, (data, *_) in enumerate(CASES)]
    plan = G.apply_ingest(store, _batch_df(spark, items))
    got = {r.batch_id: (r.status, r.inserted, r.rejected) for r in plan.statuses.collect()}
    for k, (_, status, inserted, logged) in enumerate(CASES):
        assert got[k + 1] == (status, inserted, logged), CASES[k][1:]
    assert store.read("jobs").count() == len(CASES) + sum(c[2] for c in CASES)
    assert store.read("error_logs").count() == sum(c[3] for c in CASES)


GATE_CASES = [
    ("jobs", '{"rows": []}', "bad_envelope"),
    ("jobs", '{"data": {"id": 2}}', "bad_envelope"),
    ("jobs", '[{"id": 2, "job": "A"}]', "bad_envelope"),
    ("jobs", '{"data": [{"id": 2, "job": "A"}], "data": []}', "bad_envelope"),
    ("jobs", '{"data": [{"id": 2, "job": "A", "job": "B"}]}', "bad_envelope"),
    ("jobs", '{"data": [{"id": 2, "job": "A"}', "bad_envelope"),
    ("jobs", None, "bad_envelope"),
    ("nope", '{"data": [{"id": 2, "job": "A"}]}', "unknown_table"),
    ("Jobs", '{"data": [{"id": 2, "job": "A"}]}', "unknown_table"),
    ("jobs ", '{"data": [{"id": 2, "job": "A"}]}', "unknown_table"),
]


def test_gates(spark, tmp_path):
    store = _jobs_store(spark, tmp_path)
    plan = G.apply_ingest(store, _batch_df(spark, [(t, p) for t, p, _ in GATE_CASES]))
    got = {r.batch_id: r.status for r in plan.statuses.collect()}
    assert [got[k + 1] for k in range(len(GATE_CASES))] == [g for *_, g in GATE_CASES]
    assert store.read("jobs").count() == 1 and store.read("error_logs").count() == 0


def test_text_around_a_document_is_a_bad_envelope(spark):
    # Made-up payloads: one proper document each, and the same with something before or after it.
    good = '{"data": [{"id": 1, "job": "A"}]}'
    payloads = [good, f" {good} \n", f"{good} junk", f"{good}{good}", f"{good},{good}", f"{good},0]", f'{good},"q":1', f"{good}]",
                f"{good}}}", f"x{good}", "", None, good[:-1]]
    table = spark.createDataFrame([(i, "jobs", None, p) for i, p in enumerate(payloads)],
                                  "batch_id long, table_name string, received_at timestamp_ntz, payload string")
    gates = {r.batch_id: r.gate for r in G.gate_check(table).collect()}
    assert gates == {i: "passed" if i < 2 else "bad_envelope" for i in range(len(payloads))}


def test_batch_order_chain(spark, tmp_path):
    """B2 clashes with accepted B1; B3 clashes only with refused B2, so it is accepted."""
    store = _jobs_store(spark, tmp_path)
    items = [("jobs", json.dumps({"data": [{"id": 10, "job": "A"}]})),
             ("jobs", json.dumps({"data": [{"id": 10, "job": "B"}, {"id": 11, "job": "C"}]})),
             ("jobs", json.dumps({"data": [{"id": 11, "job": "D"}]})),
             ("jobs", json.dumps({"data": [{"id": 11, "job": "E"}]}))]
    plan = G.apply_ingest(store, _batch_df(spark, items))
    got = {r.batch_id: r.status for r in plan.statuses.collect()}
    assert got == {1: "ok", 2: "constraint_failed", 3: "ok", 4: "constraint_failed"}
    assert sorted(r.id for r in store.read("jobs").collect()) == [1, 10, 11]


def test_repeated_delivery_counts_once(spark, tmp_path):
    store = _jobs_store(spark, tmp_path)
    payload = json.dumps({"data": [{"id": 5, "job": "A"}]})
    df = _batch_df(spark, [("jobs", payload)])
    plan = G.apply_ingest(store, df.unionByName(df))
    assert plan.statuses.count() == 1 and plan.statuses.first().status == "ok"
    assert store.read("jobs").count() == 2


def test_long_time_text_is_too_long_before_bad_datetime(spark, tmp_path):
    store = _jobs_store(spark, tmp_path)
    rec = {"id": 9, "name": "A", "datetime": "2021-01-01T00:00:00Z" + " " * 10 + "x" * 90,
           "department_id": 1, "job_id": 1}
    plan = G.apply_ingest(store, _batch_df(spark, [("hired_employees", json.dumps({"data": [rec]}))]))
    assert plan.log.first().error_message == "Constraint violation: too_long"
    assert bf.constraint("hired_employees", rec) == "too_long"


def test_unicode_escapes_decoded(spark, tmp_path):
    store = _jobs_store(spark, tmp_path)
    plan = G.apply_ingest(store, _batch_df(spark, [("jobs", '{"data": [{"id": 7, "job": "\\u00d3lafur"}]}')]))
    assert plan.rows.first().name == "Ólafur"


def test_load_summary_totals(spark, small):
    statuses = G.run_ingest_batches(spark, small)
    summary = G.load_summary(statuses)
    totals = {}
    for r in statuses.collect():
        held = totals.setdefault((r.table_name, r.status), [0, 0, 0, 0])
        for i, n in enumerate((1, r.received or 0, r.inserted, r.rejected)):
            held[i] += n
    assert {(r.table_name, r.status): [r.batches, r.received or 0, r.inserted, r.rejected] for r in summary.collect()} == totals


def test_timeline_matches_sequential_model(spark, small):
    statuses, _, _, _ = _expected(small)
    batches = pd.read_parquet(f"{small}/insert_batches.parquet").drop_duplicates("batch_id")
    day = dict(zip(batches.batch_id.astype(int), batches.received_at.dt.date))
    want = {}
    for b, (table, _, received, inserted, rejected) in statuses.items():
        k = (table, day[b])
        n, r, i, j = want.get(k, (0, None, 0, 0))
        want[k] = (n + 1, r if received is None else (r or 0) + received, i + inserted, j + rejected)
    got = {(r.table_name, r.day): (r.batches, r.received, r.inserted, r.rejected)
           for r in G.run_ingest_timeline(spark, small).collect()}
    assert got == want


def test_no_batches_changes_nothing(spark, tmp_path):
    store = _jobs_store(spark, tmp_path)
    empty = spark.createDataFrame([], "batch_id long, table_name string, received_at timestamp_ntz, payload string")
    plan = G.apply_ingest(store, empty)
    assert plan.statuses.count() == 0 and plan.rows.count() == 0 and plan.log.count() == 0
    assert store.read("jobs").count() == 1 and store.read("error_logs").count() == 0


def test_single_request(spark, tmp_path):
    store = _jobs_store(spark, tmp_path)
    status = G.ingest_request(store, "jobs", json.dumps({"data": [{"id": 2, "job": "A"}, {"id": 3}]}), batch_id=1)
    assert (status["status"], status["inserted"], status["rejected"]) == ("ok", 1, 1)
    again = G.ingest_request(store, "jobs", json.dumps({"data": [{"id": 2, "job": "B"}]}), batch_id=2)
    assert again["status"] == "constraint_failed"
    assert store.read("jobs").count() == 2 and store.read("error_logs").count() == 2


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_record_scan_matches_python_json(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    want = {}
    for batch_id, table, payload in {b[0]: b for b in _batches(folder)}.values():
        gate, _ = bf.gate(table, payload)
        if gate == "bad_envelope":
            continue
        for i, rec in enumerate(bf.parse_payload(payload)["data"]):
            ident = rec.get("id") if isinstance(rec, dict) else None
            if bf.kind(ident) != "int" or not -(2 ** 63) <= ident < 2 ** 63:
                ident = None
            want[(batch_id, i)] = (table, bf.kind(rec), sorted(rec) if isinstance(rec, dict) else None, ident)
    got = {(r.batch_id, r.row_index): (r.table_name, r.kind, r.keys, r.id)
           for r in G.scan_records(spark.read.parquet(f"{folder}/insert_batches.parquet")).collect()}
    assert got == want
