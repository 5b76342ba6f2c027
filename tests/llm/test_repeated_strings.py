import random
from collections import defaultdict
from hashlib import sha256

import pytest

from hiremill.llm import repeated_strings


def expected(rows, length):
    places = defaultdict(list)
    data = [(text or "").encode() for text in rows]
    for i, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places[text[at:at + length]].append((i, at))
    gone = [bytearray(len(text)) for text in data]
    for found in places.values():
        for i, at in found if len(found) > 1 else ():
            gone[i][at:at + length] = b"\1" * length
    return [(len(t), sum(g), sum(x and not y for x, y in zip(g, b"\0" + bytes(g))), bytes(b for b, x in zip(t, g) if not x))
            for t, g in zip(data, gone)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts that share passages of many lengths, some around 200 bytes, some periodic."""
    draw = random.Random(8)
    say = lambda n: "".join(draw.choices("abcdé \n", k=n))
    passages = [say(n) for n in (60, 150, 190, 199, 200, 201, 230, 400, 900)]
    made = ["".join(draw.choice([draw.choice(passages), say(draw.randint(1, 90))]) for _ in range(draw.randint(1, 8)))
            for _ in range(120)]
    return [*made, None, "", "ab" * 400, "x" * 199, "y" * 200, "z" * 201, made[0], made[3][:-1], "\0" * 300 + "b", "\0" * 230]


def test_removal_equals_comparing_all_strings(spark, rows, tmp_path):
    spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(6).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = sorted(repeated_strings.run_repeated_strings(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id)
    for row, (size, removed, spans, kept) in zip(found, expected(rows, 200), strict=True):
        assert (row.n_bytes, row.n_removed, row.n_spans) == (size, removed, spans), row.doc_id
        assert row.kept_sha256 == sha256(kept).hexdigest()


@pytest.mark.parametrize("bucket_rows", [1, 12])
def test_common_grams_give_the_same_when_counted(spark, rows, bucket_rows):
    texts = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(6)
    found = repeated_strings.remove_repeated_strings(texts, bucket_rows=bucket_rows).collect()
    assert [bytes(r.kept) for r in sorted(found, key=lambda r: r.doc_id)] == [kept for *_, kept in expected(rows, 200)]


def test_cover_does_not_depend_on_neighbouring_texts(rows):
    import pyarrow as pa
    from hiremill.llm.batches import flat_text
    whole = repeated_strings.cover(*flat_text(pa.array(rows)), 200)
    apart = [repeated_strings.cover(*flat_text(pa.array([t])), 200) for t in rows]
    for i in (3, 4):
        assert whole[i].tolist() == [x for part in apart for x in part[i].tolist()]


def test_odd_tables(clashing, empty):
    assert repeated_strings.remove_repeated_strings(clashing).count() == 4
    assert repeated_strings.remove_repeated_strings(empty).count() == 0
