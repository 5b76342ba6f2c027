import pytest

# Made-up texts: odd white space, repeats, contractions, several scripts, long and empty ones.
BASE = ("The quick brown fox jumps over the lazy dog near the old river bank while seven small birds "
        "sing about rain and wind in the early morning light of a cold day in May.")
TEXTS = [
    None, "", " ", "\n\n \t", "one", "it's 'll''s we'd don't '!'s", "  two  blanks\n\nand\tlines \n",
    "Grüße aus Köln, ça va? ¿Qué tal? 日本語 テスト 🎉 x²½", "<|endoftext|> and <|endoftext|>x", BASE, BASE, BASE + " Yes.",
    "a b c " * 40, "\n".join([BASE, "short line", BASE, "Another line with enough words in it."]),
    "Another line with enough words in it.\nshort line\nlast words of this made-up text here", "x" * 3000,
    " ".join(f"word{i % 977}" for i in range(9000)), "SHOUTED WORDS ARE NOT NICE " * 15, "a\x1cb\x85c d \r\n e",
    "###" + " %%% |".join(BASE.split()),
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The made-up texts over several partitions, with columns that operators also use inside."""
    rows = [(i * 3 % 61, t, "en" if i % 2 else None, "s", i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def clashing(spark):
    """Repeated rows, a NULL key and columns named like those the operators add."""
    rows = [(1, "same text here for both rows today", 1, "a"), (1, "same text here for both rows today", 1, "a"),
            (None, "no key but some words in it", None, "b"), (2, None, 3, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, key long, score string").withColumns(
        {c: _one() for c in ("n_tokens", "ids", "simhash", "sequence_id", "offset", "version", "spans", "part", "lang_pred",
                             "component_id", "failed", "__text", "length", "digest",
                             "__row", "__simhash", "__spans", "__key", "__version", "__task", "__rank")})


def _one():
    from pyspark.sql import functions as F
    return F.lit(1)


@pytest.fixture(scope="session")
def tokenizers():
    """A function from a tokenizer file's name to its path."""
    from hiremill.llm.batches import default_tokenizer
    return default_tokenizer


@pytest.fixture
def folder(documents, tmp_path):
    """A folder that holds the made-up texts as its documents table."""
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.fixture
def empty(documents):
    return documents.limit(0)
