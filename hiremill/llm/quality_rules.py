"""Quality rules as a ledger of bits.

Every rule is evaluated once per text. The ledger keeps the measurements and one
bit per failed rule, so a policy is a set of bits, a new policy version needs no
second look at the texts, and what each rule removes on its own is a count over bits.
All of it is Column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A rule's bit is its place in this list: append new rules, never reorder them.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 10 * m["dup_line_chars"] > 3 * m["line_chars"],
    "shouting": lambda m: 2 * m["n_capitals"] > m["word_chars"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
}
# Policy versions: the rules that a kept text must pass.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "strict": list(RULES),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_word_count(words: Column, width: int = 3) -> Column:
    """Words that lie in a ``width``-word window found twice or more among ``words``."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.struct(
        F.xxhash64(*(F.get(words, i + k) for k in range(width))).alias("hash"), i.alias("at")))

    def shared(w: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(w, k)["hash"] == x["hash"], F.lit(False))
        return F.transform(F.filter(w, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"])

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.coalesce(F.get(at, k + 1) - x, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return F.when(F.size(words) > width, let(let(F.array_sort(windows), shared), lambda at: let(
        F.array_sort(at), covered))).otherwise(0).cast("long")


def measure(text: Column) -> Column:
    """All measurements of ``text`` in one struct; a NULL text has no words."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    chars = lambda x: F.length(F.array_join(x, "")).cast("long")
    line_counts = let(let(lines, lambda x: F.struct(x.alias("all"), F.array_distinct(x).alias("distinct"))),
                      lambda x: F.struct((F.size(x["all"]) - F.size(x["distinct"])).cast("long").alias("n_dup"),
                                         chars(x["all"]).alias("chars"), chars(x["distinct"]).alias("distinct_chars")))
    return let(F.struct(words.alias("words"), line_counts.alias("lines")), lambda m: F.struct(
        F.size(m["words"]).cast("long").alias("n_words"),
        F.length(F.array_join(m["words"], "")).cast("long").alias("word_chars"),
        found(r"[^#*$%&|<>]+").alias("n_symbols"),
        m["lines"]["n_dup"].alias("n_dup_lines"),
        repeated_word_count(m["words"]).alias("n_repeat_words"),
        m["lines"]["chars"].alias("line_chars"),
        (m["lines"]["chars"] - m["lines"]["distinct_chars"]).alias("dup_line_chars"),
        found(r"\P{Lu}+").alias("n_capitals")))


def ledger(text: Column, rules: dict[str, Callable[[Column], Column]] = RULES) -> Column:
    """A struct of ``measures`` and ``failed``: bit i is set if the text fails the i-th rule."""
    bits = lambda m: sum((F.when(rule(m), F.lit(1 << i).cast("long")).otherwise(0) for i, rule in enumerate(rules.values())),
                         F.lit(0).cast("long"))
    return let(measure(text), lambda m: F.struct(m.alias("measures"), bits(m).alias("failed")))


def policy_mask(policy: str | list[str], rules: dict = RULES) -> int:
    """The bits of a policy, given by version name or as a list of rule names."""
    chosen = POLICIES[policy] if isinstance(policy, str) else policy
    return sum(1 << i for i, name in enumerate(rules) if name in chosen)


def passes(failed: Column, policy: str | list[str]) -> Column:
    """Whether a ledger entry passes a policy."""
    return failed.bitwiseAND(policy_mask(policy)) == 0


def keep_good(texts: DataFrame, policy: str | list[str] = "strict", text: str = "text") -> DataFrame:
    """The rows whose text passes ``policy``, with their columns unchanged.

    A NULL or empty text has no words and fails ``few_words``. Repeated rows are judged
    alike.
    """
    return texts.where(passes(ledger(F.col(text))["failed"], policy))


def ablations(failed: DataFrame, policies: dict[str, list[str]] = POLICIES, column: str = "failed") -> DataFrame:
    """Per policy version and rule: texts that fail the rule, and those that only this rule removes.

    ``failed`` holds one row per text with its failure bits. The texts are first counted
    per pattern of bits, so the comparison runs over a few rows. Columns: ``policy``,
    ``rule``, ``failing``, ``removed_alone``.
    """
    patterns = failed.groupBy(F.col(column).alias("bits")).count()
    names = list(RULES)
    cases = F.array(*(F.struct(F.lit(version).alias("policy"), F.lit(rule).alias("rule"), F.lit(policy_mask(chosen)).alias(
        "mask"), F.lit(1 << names.index(rule)).alias("bit")) for version, chosen in policies.items() for rule in chosen))
    counted = patterns.select("count", "bits", F.inline(cases))
    hit = F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count"))
    alone = F.when(F.col("bits").bitwiseAND(F.col("mask")) == F.col("bit"), F.col("count"))
    return counted.groupBy("policy", "rule").agg(F.coalesce(F.sum(hit), F.lit(0)).alias("failing"),
                                                 F.coalesce(F.sum(alone), F.lit(0)).alias("removed_alone"))


def run_quality_rules(spark: SparkSession, folder: str, policy: str = "strict") -> DataFrame:
    """Measurements and verdict of every document; ``failed`` holds the bits of the rules it fails."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    judged = documents.select("doc_id", ledger(F.col("text")).alias("ledger"))
    bits = F.col("ledger.failed")
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"ledger.measures.{m}").alias(m) for m in measures),
                         (~passes(bits, "base")).alias("base_failed"),
                         (passes(bits, "base") & passes(bits, policy)).alias("kept"), bits.alias("failed"))
