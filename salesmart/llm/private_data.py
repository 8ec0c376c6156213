"""Find personal data, and the words that give it away, with Spark expressions only.

Identifiers (email and IP addresses, card and phone numbers) are found by
pattern. Removing them alone is not enough where other words reveal them, such
as a name that stands beside the same number in many places. Corpus
co-occurrence measures that: a word next to an identifier discloses
``log2(P(identifier | word) / P(identifier))`` of the ``-log2 P(identifier)`` bits
that name it. A word that discloses most of them in several different
surroundings is replaced wherever it occurs: by a general label, or by nothing
where it all but names the identifier.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Patterns in the order in which spans with the same start are listed. A match starts no later than
#: the run of characters it could begin in, and repeats are possessive, so time stays linear in the text.
#: A card number has 12 digits at least, which its pattern demands at once; shorter runs need no look.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])(?=[0-9](?:[\x20-]?[0-9]){11})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
SPAN = "struct<start:bigint,rank:int,kind:string,end:bigint,value:string>"


@dataclass(frozen=True)
class Disclosure:
    """When a word gives an identifier away.

    ``near``: words on either side of an identifier that are examined.
    ``places``: different surroundings in which word and identifier must meet.
    ``share``: of all the word's occurrences, those beside the identifier.
    ``remove_share``: from this share on the word is removed, not generalised.
    ``told``: of the bits that name the identifier, the share that the word must
    disclose, from 0 to 1. It means the same in tables of every size.
    """

    near: int = 3
    places: int = 3
    share: float = 0.5
    remove_share: float = 0.9
    told: float = 0.8


def _valid(kind: str, hit: Column) -> Column:
    """Whether a match has the numbers that its kind allows."""
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(hit, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of a pattern as spans counted in code points, end exclusive."""
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(
            start.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            pair["hit"].alias("value"),
        )
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, begin, step, lambda state: state["spans"])


def identifier_spans(text: Column) -> Column:
    """Valid identifiers of a text as an array of spans, by start and then by kind."""
    empty = F.array().cast(f"array<{SPAN}>")
    valid = lambda kind: F.filter(_located(text, F.lit(PATTERNS[kind]), kind), lambda s: _valid(kind, s["value"]))
    emails = F.when(F.contains(text, F.lit("@")), valid("email")).otherwise(empty)
    numbers = F.when(text.rlike("[0-9]"), F.concat(*[valid(k) for k in PATTERNS if k != "email"])).otherwise(empty)
    return F.array_sort(F.concat(emails, numbers))


def _bare(word: Column) -> Column:
    """A word in lower case without punctuation at its ends."""
    return F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def _next_words(window: Callable[[str], Column], room: str, near: int) -> Column:
    """At least ``near`` whole words beside an identifier, or all that there are.

    ``window`` gives the text within a distance, ``room`` the characters that there are.
    A short window nearly always does; very long words need a longer one.
    """
    words = lambda size: F.regexp_extract_all(window(size), F.lit(WORD), F.lit(0))
    # the outermost word of a window may be cut
    tries = [F.when((F.size(words(n)) > near) | (F.expr(room) <= int(n)), words(n)) for n in ("200", "5000")]
    return F.coalesce(*tries, words(room))


def revealing_terms(found: DataFrame, limits: Disclosure = Disclosure()) -> DataFrame:
    """Return (term, removed) for the words of the corpus that give an identifier away.

    ``found`` has text and identifiers of each document. Repeated surroundings
    count once, so copies of a document add no evidence. Words without a letter
    are never terms.
    """
    before = lambda n: F.expr(f"substring(text, int(greatest(i.start - {n} + 1, 1)), int(least(i.start, {n})))")
    after = lambda n: F.expr(f"substring(text, int(i.end + 1), int({n}))")
    around = (
        found.where("size(identifiers) > 0")
        .select("text", F.explode("identifiers").alias("i"))
        .select(
            F.col("i.value").alias("identifier"),
            F.slice(F.reverse(_next_words(before, "i.start", limits.near)), 1, limits.near).alias("b"),
            F.slice(_next_words(after, "length(text) - i.end", limits.near), 1, limits.near).alias("a"),
        )
        .select("identifier", F.concat("b", "a").alias("words"))
        .groupBy("identifier", "words")
        .agg(F.count("*").alias("times"))
    )
    around = stored(around, "surroundings")
    beside = (
        around.select("identifier", "times", F.explode(F.array_distinct(F.transform("words", _bare))).alias("term"))
        .where(F.col("term").rlike(r"\p{L}"))
    )
    pairs = stored(
        beside.groupBy("identifier", "term")
        .agg(F.count("*").alias("places"), F.sum("times").alias("together"))
        .where(F.col("places") >= limits.places),
        "disclosures",
    )
    total = around.count()
    names = around.groupBy("identifier").count()
    words = found.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().groupBy(_bare(F.col("word")).alias("term")).agg(F.sum("count").alias("uses"))
    share = F.least(F.col("together") / F.col("uses"), F.lit(1.0))
    named_by = F.log2(F.lit(total) / F.col("count"))
    return (
        pairs.join(counts, "term")
        .join(names, "identifier")
        .withColumn("share", share)
        .where(F.col("share") >= limits.share)
        .where(F.log2("share") + named_by >= limits.told * named_by)
        .groupBy("term")
        .agg((F.max("share") >= limits.remove_share).alias("removed"))
    )


def find_private_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: Disclosure = Disclosure()
) -> DataFrame:
    """Return doc_id, text, ``identifiers``, ``spans`` and ``rest`` for every row of ``docs``.

    ``spans`` adds revealing words that overlap no identifier; their value is
    ``removed`` or ``general``. A null text counts as empty, and repeated rows
    stay repeated, as do rows whose id is null. ``rest`` is a struct of all columns of ``docs`` but the text.
    """
    rest = F.struct(*[docs[c] for c in docs.columns if c != text_col])
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), rest.alias("rest"))
    # tells rows without an id apart; rows with equal texts use the same terms
    own = F.xxhash64("text").alias("own")
    found = rows.withColumn("identifiers", identifier_spans(F.col("text")))
    terms = stored(revealing_terms(found, limits), "terms")
    if terms.isEmpty():
        return found.withColumn("spans", F.col("identifiers"))
    used = (
        rows.select(own, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("w"))
        .withColumn("term", _bare(F.col("w")))
        .join(terms, "term")
        .select("own", "term", "removed")
        .distinct()
        .groupBy("own")
        .agg(F.collect_list(F.struct("term", "removed")).alias("terms"))
    )
    edge = r"[\p{L}\p{N}]"
    pattern = lambda t: F.concat(F.lit(rf"(?iu)(?<!{edge})\Q"), t["term"], F.lit(rf"\E(?!{edge})"))
    label = lambda t: F.when(t["removed"], "removed").otherwise("general")
    named = F.flatten(
        F.transform(
            F.coalesce("terms", F.array().cast("array<struct<term:string,removed:boolean>>")),
            lambda t: F.transform(
                _located(F.col("text"), pattern(t), "term"), lambda s: s.withField("value", label(t))
            ),
        )
    )
    apart = F.filter(
        named, lambda s: ~F.exists("identifiers", lambda i: (i["start"] < s["end"]) & (s["start"] < i["end"]))
    )
    return found.withColumn("own", own).join(stored(used, "term-uses"), "own", "left").select(
        "doc_id", "text", "identifiers", F.array_sort(F.concat("identifiers", apart)).alias("spans"), "rest"
    )


def masked_text(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, or dropped where its value is ``removed``.

    A span that starts inside an earlier one is covered by it.
    """
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        label = F.when((s["kind"] == "term") & (s["value"] == "removed"), F.lit("")).otherwise(
            F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        )
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        moved = F.struct(s["end"].alias("at"), F.array_append(state["parts"], F.concat(gap, label)).alias("parts"))
        inside = F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))
        return F.when(s["start"] >= state["at"], moved).otherwise(inside)

    rest = lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text))
    )
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, begin, step, rest))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark, sf_dir: str) -> DataFrame:
    """Counts of identifiers and all spans of every document."""
    found = find_private_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    of_kind = lambda kind: F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(F.col("identifiers")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
