"""Lexical search, license scan and phrase mining against plain models on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hiremill.llm import collocations, lexical_search, license_scan

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_search(documents, items, most):
    bags = {k: Counter(TERM.findall(lower(t))) for k, t in documents}
    n, total = sum(map(bool, bags.values())), sum(b.total() for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
    found = []
    for item, text in items:
        scores = []
        for k, bag in bags.items():
            m = 50 + 50 * bag.total() * n // max(total, 1)
            s = sum(weight(t) * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in set(TERM.findall(lower(text))))
            if s > 0:
                scores.append((-s, k))
        found += [(item, i + 1, k, -s) for i, (s, k) in enumerate(sorted(scores)[:most])]
    return sorted(found)


@pytest.mark.parametrize("block, cells", [(1 << 14, 1 << 20), (7, 40)])
def test_search_equals_scoring_every_text(spark, documents, texts, monkeypatch, block, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "LEAF", 2)
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    draw = random.Random(5)
    words = [f"W{i}" for i in range(40)]
    made = [(100 + i, " ".join(draw.choices(words, [1 / (k + 1) for k in range(40)], k=draw.randint(0, 60)))) for i in range(300)]
    made += [(500 + i, made[7][1]) for i in range(30)]  # many equal scores
    rows = [(r.doc_id, r.text) for r in documents.collect()] + made
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    asked = [(1, "w0 w3 w39, w17!"), (2, None), (3, ""), (4, made[7][1]), (5, "THE brown fox é"), (6, "unheard"),
             (7, " ".join(words + ["lazy"] * 3)), (8, "w1"), (8, "w2")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    got = lexical_search.search(table, items.where("item_id < 8"), 20, block=block)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(rows, asked[:-2], 20)


def test_search_odd_tables(spark, documents, clashing, empty):
    items = spark.createDataFrame([(1, "words"), (1, "words"), (None, "same")], "item_id long, text string")
    found = lexical_search.search(clashing, items, 5).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in found) == [(0, 1, 1), (0, 2, 1), (1, 1, None), (1, 1, None)]
    assert lexical_search.search(empty, items).count() == 0
    assert lexical_search.search(documents, items.limit(0)).count() == 0


def plain_licenses(text, notices, phrases, contained):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    blocks = {(label, at, len(held) / len(wanted)) for label, t in notices for wanted in [set(TERM.findall(lower(t)))]
              for at in range(0, len(words), license_scan.BLOCK // 2)
              for held in [wanted & set(words[at:at + license_scan.BLOCK])] if len(held) >= contained * len(wanted) - 1e-9}
    places = {(label, i, 1.0) for label, p in phrases for q in [p.split()] for i in range(len(words)) if words[i:i + len(q)] == q}
    return len(words), blocks, places


def test_licenses_equal_a_comparison_of_every_block(spark, clashing, empty, texts):
    draw = random.Random(3)
    notices = [t for _, t in license_scan.NOTICES]
    common = [w for t in notices for w in t.split()]
    made = [" ".join(draw.choices(common, k=draw.randint(0, 400))) for _ in range(60)]
    made += [f"{' filler' * draw.randint(0, 90)} {n.replace(' ', draw.choice([' ', chr(10)]))} {' rest' * 40}" for n in notices]
    made += ["All rights reserved. ALL-RIGHTS (reserved) cc\nby cc", "cc", "by", None, "", "General public license"] + texts
    table = spark.createDataFrame(enumerate(made), "doc_id long, text string").repartition(4)
    for contained in (0.9, 0.5):
        for row in license_scan.scan_licenses(table, contained=contained).collect():
            want = plain_licenses(made[row.doc_id], license_scan.NOTICES, license_scan.PHRASES, contained)
            assert (row.n_words, set(map(tuple, row.notices)), set(map(tuple, row.phrases))) == want
    assert license_scan.scan_licenses(clashing).count() == 4
    assert license_scan.scan_licenses(empty).count() == 0


def test_license_report(spark, tmp_path):
    rows = [(1, "Some text.\nAll rights reserved.\nMore text, all rights reserved"), (2, "Released under the MIT\nLicense."), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:8] for r in license_scan.run_license_scan(spark, str(tmp_path)).collect()}
    assert found == {1: (10, 2, 2, 7, "reserved", "reserved", 1.0), 2: (5, 0, None, None, "", "mit", 1.0),
                     3: (0, 0, None, None, "", "", 0.0)}


def plain_collocations(rows, least, most):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = tuple(re.findall("[^ \t]+", piece))
            counts[lang or "und"].update(words[i:i + k] for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:j]: 0 for p in chosen for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        for p, a in chosen.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inner[p[i:j]] = max(inner[p[i:j]], a)
        scored = []
        for p, a in chosen.items():
            if inner.get(p, 0) < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(result)


@pytest.mark.parametrize("group", [1 << 18, 13])
def test_collocations_equal_plain_counts(spark, texts, group):
    draw = random.Random(11)
    words = ["a", "of", "the", "Über", "x\x1cy", "new", "york", "city", "is", "big"]
    made = [(draw.choice(["en", "de", None]), "".join(
        w + draw.choice([" ", " ", "  ", "\t", " ", ", ", ".", "\n"]) for w in draw.choices(words, range(1, 11), k=draw.randint(0, 50))))
        for _ in range(200)] + [("en", "New York City is big")] * 40 + [("fr", t) for t in texts]
    table = spark.createDataFrame(made, "lang string, text string").repartition(3)
    got = collocations.mine_collocations(table, least=9, most=60, group=group)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    found, want = sorted(map(tuple, got.collect())), plain_collocations(made, 9, 60)
    assert found == want and len(want) > 100


def test_collocations_odd_tables(spark, clashing, empty):
    assert collocations.mine_collocations(empty).count() == 0
    assert collocations.mine_collocations(clashing.withColumn("lang", F.lit(None).cast("string"))).count() == 0
    found = collocations.mine_collocations(clashing.withColumn("lang", F.lit("en")), least=2).collect()
    assert sorted((r.phrase, r.a) for r in found) == [
        ("here for both rows today", 2), ("same text here for both", 2), ("text here for both rows", 2)]


def test_large_prefixes_are_dealt_over_groups():
    first, parts = collocations.partition_prefixes(collocations.np.array([3, 4, 25, 2, 9]), 10)
    assert first.tolist() == [0, 0, 1, 4, 5] and parts.tolist() == [1, 1, 3, 1, 1]
