"""Rule-based quality filter that runs its rules as a short-circuit cascade.

Every rule is a plain Spark expression. A sample of the documents tells how long
each rule takes and how many documents it rejects; rules that reject most for
their cost run first, and a document leaves the cascade at its first failure.
The order changes only the time taken, never which documents are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A named expression over ``text`` and the measured columns that is true for bad documents."""

    name: str
    fails: str


#: Thresholds follow common web-text filters; each is a share of the document's own words or letters.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.5 * (1 + regexp_count(text, '\\n'))"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("capitals", "regexp_count(text, '\\\\p{Lu}') > 0.5 * word_chars"),
    Rule("few_letters", "regexp_count(text, '\\\\p{L}') < 0.6 * word_chars"),
)


def _repeated_positions(words: Column, hashes: Column, bits: Column, keys: Column) -> Column:
    """Starts of windows that occur twice or more.

    ``keys`` are sorted numbers holding the upper bits of a window's hash and its
    position, so equal windows are neighbours. Neighbours are then compared by
    their whole hash.
    """
    high = lambda x: F.call_function("shiftright", x, bits)
    near = F.filter(
        keys,
        lambda x, k: F.coalesce(high(x) == high(F.get(keys, k - 1)), F.lit(False))
        | F.coalesce(high(x) == high(F.get(keys, k + 1)), F.lit(False)),
    )
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1
    return F.sort_array(
        F.transform(
            near,
            lambda x: F.struct(
                F.get(hashes, x.bitwiseAND(low).cast("int")).alias("hash"), x.bitwiseAND(low).alias("at")
            ),
        )
    )


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return doc_id, text and the counts that rules use, one row for each row of ``docs``.

    n_words; word_chars: characters in words; n_symbols: characters of
    ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words inside a three-word window that occurs twice or more in
    the text. A null text counts as empty; other columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    rows = rows.withColumn("lines", lines).select(
        "doc_id",
        "text",
        "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    starts = F.when(F.size("words") > 2, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    rows = rows.withColumn("hashes", F.transform(starts, window))
    rows = rows.withColumn("bits", F.length(F.bin(F.size("words"))))
    high = lambda h: F.call_function("shiftleft", F.call_function("shiftright", h, F.col("bits")), F.col("bits"))
    rows = rows.withColumn("keys", F.sort_array(F.transform("hashes", lambda h, i: high(h).bitwiseOR(i.cast("bigint")))))
    rows = rows.withColumn("near", _repeated_positions(F.col("words"), F.col("hashes"), F.col("bits"), F.col("keys")))
    same = lambda x, k: F.coalesce(x["hash"] == F.get("near", k)["hash"], F.lit(False))
    repeated = F.filter("near", lambda x, k: same(x, k - 1) | same(x, k + 1))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return rows.select(
        "doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_repeat_words"),
    )


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000) -> list[Rule]:
    """Rules by documents rejected per second on the first ``sample_rows`` rows, best first.

    ``docs`` has doc_id and text. Spark reads only as many of its partitions as
    the sample needs. Ties and an empty table keep the given order.
    """
    rows = docs.select("doc_id", "text")
    sample = stored(measure(docs.sparkSession.createDataFrame(rows.head(sample_rows), rows.schema)), "rule-sample")

    def run(expression: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(expression))).first()[0]
        return time.perf_counter() - began, rejected

    run("text IS NULL")
    idle = min(run("text IS NULL")[0] for _ in range(2))
    gain = {}
    for rule in rules:
        seconds, rejected = min(run(rule.fails) for _ in range(2))
        gain[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: -gain[r.name])


def apply_cascade(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``failed_rule``: the first rule in the given order that a document fails, or null."""
    failed = F.lit(None).cast("string")
    for rule in reversed(rules):
        failed = F.when(F.expr(rule.fails), F.lit(rule.name)).otherwise(failed)
    return measured.withColumn("failed_rule", failed)


def quality_verdicts(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Measured columns, ``base_failed``, ``failed_rule`` and ``kept`` for every row of ``docs``.

    A document fails the base check with fewer than 50 words, or with more than
    half of its words in repeated windows; only the others enter the cascade.
    """
    measured = measure(docs, id_col, text_col).withColumn(
        "base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    )
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    order = cascade_order(named, rules)
    base = Rule("base", "base_failed")
    return apply_cascade(measured, [base, *order]).withColumn("kept", F.col("failed_rule").isNull()).drop("text")


def document_quality_rules(spark, sf_dir: str) -> DataFrame:
    """Rule measurements and verdict of every document."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
