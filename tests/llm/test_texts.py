import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hiremill.llm import components, language_id, line_dedup, quality_rules, simhash, syncmers

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected_quality(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality_measurements(spark, folder, documents):
    found = {r.doc_id: r for r in quality_rules.run_quality_rules(spark, folder).collect()}
    for row in documents.collect():
        got = found[row.doc_id]
        n_words, *_, repeated = want = expected_quality(row.text)
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == want
        assert got.base_failed == (n_words < 50 or 100 * got.n_repeat_words > 50 * n_words)
        assert not (got.kept and got.base_failed)


def test_quality_policies(spark, documents, clashing, empty):
    judged = documents.select("text", quality_rules.ledger(F.col("text")).alias("ledger"))
    rows = {r.text: r.ledger for r in judged.collect()}
    names = lambda failed: {n for i, n in enumerate(quality_rules.RULES) if failed >> i & 1}
    assert names(rows[None].failed) == {"few_words"}
    assert "shouting" in names(rows["SHOUTED WORDS ARE NOT NICE " * 15].failed)
    assert quality_rules.keep_good(clashing, ["symbols"]).count() == 4
    assert quality_rules.keep_good(clashing).columns == clashing.columns
    assert quality_rules.keep_good(empty).count() == 0
    table = {(r.policy, r.rule): r for r in quality_rules.ablations(judged.select("ledger.failed")).collect()}
    alone = table["strict", "few_words"]
    assert alone.failing == judged.where(F.col("ledger.failed").bitwiseAND(1) != 0).count() >= alone.removed_alone
    assert alone.removed_alone == judged.where("ledger.failed = 1").count()


def test_repeated_lines_weigh_by_their_length(spark):
    long, other = (" ".join(f"{w}{i}" for i in range(60)) for w in ("word", "term"))
    rows = [(1, f"Short line\n{long}\nShort line"), (2, f"{long}\n{long}\n{other}"), (3, f"{long}\na\nb\nc\nd\n{long}")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in quality_rules.keep_good(texts, ["repeated_lines"]).collect()] == [1]


def test_quality_plan_has_no_python(spark, documents):
    plan = quality_rules.keep_good(documents)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def plain_simhash(text):
    from xxhash import xxh64_intdigest
    words = [w for w in WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_simhash_components(spark, folder, documents):
    rows = {r.doc_id: plain_simhash(r.text) for r in documents.collect()}
    near = [(a, b) for a in rows for b in rows if a < b and (rows[a] ^ rows[b]).bit_count() <= 3]
    want = roots(rows, near)
    found = simhash.run_simhash_duplicates(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {k: (f"{rows[k]:016x}", want[k]) for k in rows}


def test_near_fingerprints_find_every_pair(spark):
    draw = random.Random(2)
    values = [draw.getrandbits(64) for _ in range(60)]
    for _ in range(600):
        value = draw.choice(values)
        for bit in draw.sample(range(64), draw.randint(1, 3)):
            value ^= 1 << bit
        values.append(value)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = sorted({signed(v) for v in values})
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "simhash long"))
    assert {(r.a, r.b) for r in found.collect()} == want


def test_simhash_of_odd_tables(clashing, empty):
    found = simhash.near_duplicates(clashing).collect()
    assert len(found) == 4 and {r.component_id for r in found if r.doc_id == 1} == {1}
    assert simhash.near_duplicates(empty).count() == 0


def test_components(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(50)] + [(draw.randint(100, 400), draw.randint(100, 400)) for _ in range(200)]
    links += [(1000, i) for i in range(900, 1000)]
    want = roots({n for link in links for n in link if link[0] != link[1]}, [x for x in links if x[0] != x[1]])
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


def test_repeated_lines_go(documents):
    kept = line_dedup.remove_repeated_lines(documents, 5, spans="removed").collect()
    seen = set()
    for row, source in zip(sorted(kept, key=lambda r: r.doc_id), sorted(documents.collect(), key=lambda r: r.doc_id)):
        lines, removed, at = [], [], 0
        for line in (source.text or "").split("\n"):
            unit = " ".join(line.lower().split())
            if len(unit.split()) >= 5 and unit in seen:
                removed.append((at, at + len(line)))
            else:
                lines.append(line)
                seen.add(unit)
            at += len(line) + 1
        assert row.text == (None if source.text is None else "\n".join(lines))
        assert [tuple(s) for s in row.removed or []] == removed


def test_passages_copied_into_lines_go(spark):
    draw = random.Random(8)
    # Made-up words; the passage stands in the middle of a line, of a sentence and over two lines.
    say = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    copies = []
    for key in range(1, 40):
        passage, before, after = say(51), say(20), say(20)
        copies.append((key, passage, before, after, passage.upper().replace(" ", "\n" if key % 3 == 0 else "  ", 30)))
    rows = [(key, f"{say(7)} {passage} {say(9)}") for key, passage, *_ in copies]
    rows += [(100 + key, f"{before} {copy} {after}") for key, _, before, after, copy in copies]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r for r in line_dedup.remove_repeated_lines(texts, spans="removed").collect()}
    for key, text in rows[:len(copies)]:
        assert (kept[key].text, kept[key].removed) == (text, None)
    for (key, text), (_, _, before, after, copy) in zip(rows[len(copies):], copies):
        got = kept[key]
        assert got.text.startswith(before) and got.text.endswith(after)
        assert len(got.text.split()) <= 40 + 16
        (span,) = got.removed
        assert (text[:span.start] + text[span.stop:]).split() == got.text.split()


def test_common_lines_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT", 3)
    line, note = " ".join(f"word{i}" for i in range(20)), "Licensed under the Apache License, Version 2.0."
    rows = [(i, f"{note}\nOwn line {i}\n{line}\n{line}") for i in range(60)]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.text for r in kept.collect()} == {
        i: f"{note}\nOwn line {i}" + f"\n{line}" * (i == 0) for i in range(60)}


def test_line_dedup_of_odd_tables(clashing, empty):
    kept = line_dedup.remove_repeated_lines(clashing)
    assert kept.columns == clashing.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(r.text or "" for r in clashing.collect())
    assert line_dedup.remove_repeated_lines(empty).count() == 0


@pytest.mark.parametrize("partitions", ["1", "4", "9"])
def test_syncmers_compare_with_the_next_text(spark, folder, documents, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.doc_id: r for r in syncmers.run_syncmer_fingerprints(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect()), reverse=True)
    assert len(found) == len(rows)
    for (key, text), (other, following) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        changed = text[:len(text) - third] + following[:third]
        got = found[key]
        assert (got.n_chars, got.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert got.fingerprint == syncmers.fingerprint(text.encode())
        assert got.edited_fingerprint == syncmers.fingerprint(changed.encode())
        assert 0 <= got.near_next <= 1 and (got.fingerprint != found[other].fingerprint or got.near_next == 1)


def plain_syncmers(text):
    """Places of the 24-byte windows whose lowest 8-byte string, by the operator's own hash, is the first or the last."""
    def small(at):
        return int(syncmers.mixed(syncmers.np.array([int.from_bytes(text[at:at + 8], "little")], "<u8"))[0])
    windows = {at: [small(at + i) for i in range(17)] for at in range(len(text) - 23)}
    return [at for at, w in windows.items() if min(w) in (w[0], w[-1])] or [0][:len(text)]


def test_syncmers_of_short_texts_equal_a_plain_search():
    draw = random.Random(12)
    texts = [bytes(draw.choices(b"abcdefgh ", k=n)) for n in range(61) for _ in range(4)]
    for text, other in zip(texts, texts[1:] + texts[:1]):
        hashes, places = syncmers.anchors(text)
        assert places.tolist() == plain_syncmers(text) and len(set(hashes.tolist())) == len(places)
        same = syncmers.likeness(syncmers.fingerprint(text), syncmers.fingerprint(other))
        assert same == 1 if text == other else same < 0.7


def test_syncmers_do_not_depend_on_what_stands_around():
    draw = random.Random(1)
    passage, before = (bytes(draw.choices(b"abcdefgh ", k=n)) for n in (600, 77))
    inner = set(syncmers.anchors(passage)[0].tolist())
    assert inner <= set(syncmers.anchors(before + passage + before)[0].tolist())
    assert syncmers.likeness(syncmers.fingerprint(passage), syncmers.fingerprint(before + passage)) > 0.75
    assert syncmers.likeness(syncmers.fingerprint(passage), syncmers.fingerprint(before)) < 0.1


def test_likeness_survives_words_of_another_length():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(3, 8))) for _ in range(400)]
    changed = [w + "xy" if i % 80 == 40 else w for i, w in enumerate(words)]
    whole, near, turned = (syncmers.fingerprint(" ".join(w).encode()) for w in (words, changed, words[200:] + words[:200]))
    assert syncmers.likeness(whole, near) == syncmers.likeness(near, whole) > 0.85
    assert 0.4 < syncmers.likeness(whole, turned) < 0.85


def test_syncmers_of_odd_tables(clashing, empty):
    assert syncmers.compare_with_next(clashing).count() == 4
    assert syncmers.compare_with_next(empty).count() == 0


# Made-up languages: each draws its words from its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "er", "un", "gen"], "cc": ["éa", "ou", "ment", "la"]}


def test_languages_are_told_apart(spark):
    draw = random.Random(6)
    say = lambda lang, n: " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))
    rows = [(i, say(lang, draw.randint(3, 60)), lang) for i in range(300) for lang in [list(SYLLABLES)[i % 3]]]
    table = spark.createDataFrame([*rows, (900, "12 !!", "aa"), (901, None, None)], "doc_id long, text string, lang string")
    apart = language_id.held_out(F.col("doc_id"))
    model = language_id.learn_languages(table.where(~apart))
    found = language_id.identify_languages(table.where(apart | (F.col("doc_id") >= 900)), model).collect()
    known = [r for r in found if r.doc_id < 900]
    assert sum(r.lang_pred == r.lang for r in known) > 0.97 * len(known)
    assert all(0 <= r.score <= 1 for r in found)
    assert [(r.lang_pred, r.score) for r in found if r.doc_id >= 900] == [("und", 0), ("und", 0)]
    assert language_id.keep_identified(table, model).count() >= 295


def test_language_id_of_odd_tables(clashing, empty):
    assert language_id.learn_languages(empty) is None
    assert language_id.identify_languages(clashing, None).count() == 4
    assert language_id.keep_identified(clashing, None).columns == clashing.columns
