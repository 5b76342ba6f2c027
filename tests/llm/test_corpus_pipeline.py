import random
import zlib

import corpus_pipeline


def test_one_document_of_each_group_of_near_copies_stays(spark):
    draw = random.Random(5)
    # Made-up words, a different text for every call.
    say = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(80))
    alone, twice, mixed, unnamed = say(), say(), say(), say()
    rows = [(None, alone), (4, twice), (4, twice), (None, mixed), (9, mixed), (7, mixed), (None, unnamed), (None, unnamed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, alone), (4, twice), (7, mixed), (None, unnamed)}
    assert kept.count() == 4


def test_packed_pieces_carry_their_token_ids(spark, documents):
    pieces = corpus_pipeline.packed(spark, documents, "").collect()
    assert len(pieces) >= documents.count()
    assert all(len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32 for p in pieces)


# Made-up languages: each draws its words from its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "lo", "ne"], "bb": ["sch", "er", "un", "gen", "ab", "ost"]}


def test_the_whole_pipeline(spark, tokenizers, tmp_path):
    from tokenizers import Tokenizer
    draw = random.Random(9)
    say = lambda lang, n: " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(n))
    rows = [(i, say(lang, 120) + ".", lang) for i in range(200) for lang in [list(SYLLABLES)[i % 2]]]
    passage, before, after = say("aa", 60), say("aa", 70), say("aa", 70)
    whole = (300, f"{say('aa', 80)}\n{passage}\n{say('aa', 80)}", "aa")
    planted = [(301, f"{before}\n{passage}\n{after}", "aa"),  # the passage goes
               (302, rows[7][1], "bb"),                       # a copy
               (303, "12 34 !! " * 40, None),                 # no language
               (304, "ka to mi", "aa")]                       # too short
    table = spark.createDataFrame([*rows, whole, *planted], "doc_id long, text string, lang string")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    coder = Tokenizer.from_file(tokenizers("byte_bpe_50k.json"))
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        found.setdefault(p.doc_id, []).extend(int.from_bytes(p.ids[i:i + 4], "little") for i in range(0, len(p.ids), 4))
    texts = {key: coder.decode(ids[:-1], skip_special_tokens=False) for key, ids in found.items()}
    assert all(ids[-1] == 0 for ids in found.values())
    changed = texts.pop(301)
    assert texts == {key: text for key, text, _ in [*rows, whole]}
    assert changed.split() == f"{before} {after}".split()
