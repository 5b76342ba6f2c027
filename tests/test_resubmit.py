import json

import pytest

import brute_force as bf
from hiremill.plans.ingest import apply_ingest
from hiremill.plans.resubmit import resubmit_refused
from hiremill.sources.store import TableStore
from test_ingest import _batch_df, _batches, _jobs_store, _stored_ids


def _loaded(df):
    return {(r.table_name, r.id): (r.batch_id, r.row_index, r.name, r.datetime, r.department_id, r.job_id, r.mended)
            for r in df.collect()}


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_refused_records_load_as_in_the_sequential_model(spark, request, tmp_path, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    stored = _stored_ids(folder)
    statuses, rows, _, _ = bf.ingest(_batches(folder), stored)
    store = TableStore.over_folder(spark, folder, str(tmp_path / "store"))
    batches = spark.read.parquet(f"{folder}/insert_batches.parquet")
    plan = apply_ingest(store, batches)
    before = {t: store.read(t).count() for t in bf.TABLE_COLUMNS}
    loaded = _loaded(resubmit_refused(store, batches, plan))
    assert loaded == bf.resubmit(_batches(folder), stored, statuses, rows)
    after = {t: before[t] + sum(k[0] == t for k in loaded) for t in before}
    assert {t: store.read(t).count() for t in before} == after
    assert resubmit_refused(store, batches, plan).count() == 0
    assert {t: store.read(t).count() for t in before} == after


def test_integers_are_mended_and_nothing_else(spark, tmp_path):
    """Made-up requests; job 1 is stored."""
    ids = ['"12"', '" 13"', '"14.0"', "15.0", "1.6e1", '"17.5"', "18.5", "true", "null", '"NA"', '"3000000000"', "3e9",
           "12345678901234567890.0", '"1"', "12", '"+19"', "[20]", "21"]
    texts = ['"A"'] * (len(ids) - 1) + ["5"]
    payload = '{"data": [' + ", ".join(f'{{"id": {i}, "job": {t}}}' for i, t in zip(ids, texts)) + ', 7, null]}'
    batches = _batch_df(spark, [("jobs", payload), ("jobs", json.dumps({"data": [{"id": 30, "job": "B"}, {"id": 1, "job": "C"}]})),
                                ("jobs", json.dumps({"data": [{"id": 30, "job": "D"}, {"id": 31, "job": "D", "x": 1}]}))])
    store = _jobs_store(spark, tmp_path)
    loaded = _loaded(resubmit_refused(store, batches, apply_ingest(store, batches)))
    # The ingest has inserted the sound record with id 12, so the text "12" stays out.
    assert {k[1]: (v[0], v[1], v[-1]) for k, v in loaded.items()} == {
        13: (1, 1, True), 14: (1, 2, True), 15: (1, 3, True), 16: (1, 4, True), 19: (1, 15, True), 30: (2, 0, False)}
    assert sorted(r.id for r in store.read("jobs").collect()) == [1, 12, 13, 14, 15, 16, 19, 30]


def test_payloads_are_not_parsed_again(spark, tmp_path):
    """Made-up requests. What the ingest parsed is enough: only the numbers of the batches are read again."""
    batches = _batch_df(spark, [("jobs", '{"data": [{"id": "5", "job": "A"}, {"id": 6, "job": "B"}, {"id": 7, "job": "C", "x": 1}]}'),
                                ("jobs", '{"data": [{"id": "8", "job": "D"}]}')])
    store = _jobs_store(spark, tmp_path)
    plan = apply_ingest(store, batches)
    loaded = _loaded(resubmit_refused(store, batches.select("batch_id"), plan))
    assert {k[1]: (v[0], v[1], v[-1]) for k, v in loaded.items()} == {5: (1, 0, True), 6: (1, 1, False), 8: (2, 0, True)}
