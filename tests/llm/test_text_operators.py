"""Operators on texts against plain Python versions, on small texts made up for the tests.

The texts include nulls, white space only, very long words, repeated rows, odd
characters and extra columns whose names the operators use themselves.
"""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import pytest
import sentencepiece
import xxhash
import zstandard
from pyspark.sql import functions as F

from salesmart.llm import decontaminate, language_model, passages, private_data, quality_rules, quality_votes, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["the", "Of", "house", "río", "straße", "x,", "|", "###", "end.", " y", "日本"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, base = prose(30), prose(90)
    return [
        None, "", " \n\t ", "one", "two words", prose(400), base, base, base.replace("house", "home", 1),
        f"{prose(40)}\n{shared}\n{prose(25)}", f"{shared}\n{shared} {prose(5)}", "same " * 70, "line one\nline one\r\nline one\n\n x",
        "a" * 5000 + " b", prose(19), prose(20), prose(21), "  two  spaces\tand tab\x0b\n",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "w", 1, "k") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, words string, hashes int, spans string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_fingerprints_and_groups(docs, empty):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in _texts()]
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    assert simhash.near_duplicates(empty).count() == 0
    assert {r.doc_id for r in simhash.keep_one_of_each(docs).collect()} == set(group)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = ["a b c d", "e f g h", "i j k l", "m n o p"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, row string").repartition(3)
    kept = simhash.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted((r.text, r.doc_id, r.row) for r in kept.collect()) == list(zip(texts, [None, None, 5, 5], "xxxx", strict=True))


def test_crowded_and_plain_links_find_the_same_groups(spark):
    rng = random.Random(3)
    prints = {0, 1, 3, 7, 1 << 63}
    for _ in range(300):
        seed = rng.choice(sorted(prints)) if rng.random() < 0.9 else rng.getrandbits(64)
        prints.add(seed ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")

    def groups(crowd):
        parent = {p: p for p in signed}
        def root(x):
            while parent.setdefault(x, x) != x:
                x = parent[x]
            return x
        for a, b in simhash.fingerprint_links(table, crowd).collect():
            parent[root(a)] = root(b)
        found = collections.defaultdict(set)
        for p in signed:
            found[root(p)].add(p)
        return sorted(map(sorted, found.values()))

    assert groups(1) == groups(10_000)


def test_measures_of_quality_rules(docs, empty):
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for i, text in enumerate(_texts()):
        text = text or ""
        words, covered = WORD.findall(text), set()
        seen = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        for k in range(len(words) - 2):
            covered |= {k, k + 1, k + 2} if seen[tuple(words[k : k + 3])] > 1 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert row.kept == (row.failed_rule is None) and not (row.base_failed and row.kept)
    assert quality_rules.quality_verdicts(empty).count() == 0


def test_repeated_passages_are_removed(docs, empty):
    seen = set()
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    for i, text in enumerate(_texts()):
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), len(gone), kept)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_a_line_in_many_documents_fills_no_bucket(spark, monkeypatch):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    line, passage = prose(12), prose(9)
    texts = [f"{prose(22)} {line} {passage if i % 9 == 0 else prose(9)} {prose(15)}" for i in range(600)]
    rows = list(enumerate(texts)) + [(0, texts[0]), (700, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    removed = lambda: sorted((r.doc_id, r.n_removed, r.text) for r in passages.remove_repeated_passages(docs).collect())
    whole = removed()
    monkeypatch.setattr(passages, "BUCKET_BYTES", 10_000)
    plan, held = passages.bucket_plan(docs, 20), collections.Counter()
    for r in passages.packed_windows(docs, 20, *plan).where("bucket >= 0").collect():
        held[r.bucket] += len(zstandard.decompress(r.texts))
    assert plan[1] and max(held.values()) <= passages.CROWDED * passages.BUCKET_BYTES
    assert removed() == whole and {n for _, n, _ in whole} == {0, 21, 58}


def test_rows_with_one_id_are_not_held_against_each_other(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id bigint, text string")
    assert {(r.doc_id, r.n_removed) for r in passages.remove_repeated_passages(rows).collect()} == {(1, 0), (None, 0)}


def test_identifiers_are_found_where_the_patterns_say(spark):
    rng = random.Random(1)
    bits = ["1", "23", ".", "@", "a", "b.c", "-", " ", "+", "(", ")", "_", "é", "\n", "4111111111111111", "1.2.3.4"]
    texts = ["".join(rng.choice(bits) for _ in range(60)) for _ in range(400)] + [None, "", "9" * 5000, "a" * 5000 + "@b.c"]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, hit):
        digits = re.sub("[^0-9]", "", hit)
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
        return {
            "email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in hit.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15,
        }[kind]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in private_data.find_private_data(docs).select("doc_id", "identifiers").collect():
        want = [(m.start(), k, m.end()) for k, p in patterns.items() for m in re.finditer(p, texts[row.doc_id] or "") if valid(k, m[0])]
        order = list(patterns)
        assert [(s.start, s.kind, s.end) for s in row.identifiers] == sorted(want, key=lambda s: (s[0], order.index(s[1])))


def test_words_that_reveal_an_identifier_are_masked(spark):
    beside = [f"{a} Korvath mails k@mail.example {b}" for a, b in ("ab", "cd", "ef", "gh")]
    others = [f"plain {i} mails x{i}@mail.example and more" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate([*beside, *others, "Ask korvath."])), "doc_id int, text string")
    found = private_data.find_private_data(docs).select("doc_id", private_data.masked_text(F.col("text"), F.col("spans")).alias("text"))
    got = {r.doc_id: r.text for r in found.collect()}
    assert got[0].startswith("a [TERM] ") and "[EMAIL]" in got[0] and got[404] == "Ask [TERM]."
    assert got[10] == "plain 6 mails [EMAIL] and more"


def test_long_words_and_missing_ids_hide_no_revealing_word(spark):
    # names and addresses are made up for the test
    apart = ["z" * n for n in (3, 210, 6000, 250, 199)]
    beside = [f"{a} Korvath {a} k@mail.example {a} Zelmire" for a in apart]
    others = [f"plain {i} mails x{i}@mail.example and more" for i in range(20)]
    docs = spark.createDataFrame([(None, t) for t in [*beside, *others]], "doc_id int, text string")
    masked = private_data.masked_text(F.col("text"), F.col("spans"))
    texts = [r[0] for r in private_data.find_private_data(docs).select(masked).collect()]
    assert len(texts) == 25 and not any("Korvath" in t or "Zelmire" in t for t in texts)
    assert sum("and more" in t for t in texts) == 20
    assert private_data.find_private_data(docs.where("false")).count() == 0


def test_frequent_identifiers_and_small_tables_are_masked_too(spark):
    # names and addresses are made up for the test
    beside = [f"{a} Korvath mails k@mail.example {b}" for a, b in ("ab", "cd", "ef", "gh")]
    others = [f"plain {i} mails x{i}@mail.example and more" for i in range(4)]
    masked = private_data.masked_text(F.col("text"), F.col("spans")).alias("text")
    for copies in (1, 50):
        docs = spark.createDataFrame(list(enumerate([*beside * copies, *others])), "doc_id int, text string")
        texts = {r.text for r in private_data.find_private_data(docs).select(masked).collect()}
        assert not any("Korvath" in t for t in texts)
        # in copies, even this word stands beside one address nearly always
        assert copies > 1 or "a  mails [EMAIL] b" in texts and "plain 0 mails [EMAIL] and more" in texts


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(4)
    for _ in range(500):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, n))) for n in (10, 18))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontaminate.best_distance(item, text, 99) == min(row)
    item = "Which of these rivers crosses the old town before it reaches the northern harbour?"
    texts = [f"So: {item} Yes.", f"so {item.upper().replace('RIVERS', 'RIVRS').replace(' ', chr(10))}", item[:40], None, "", item.replace("o", "0")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    items = spark.createDataFrame([(7, item), (8, None), (None, item), (9, "too short")], "item_id int, text string")
    got = sorted((r.doc_id, r.item_id, r.distance) for r in decontaminate.benchmark_matches(docs, items).collect())
    assert got == [(0, 7, 0), (1, 7, 1)]
    assert {r.doc_id for r in decontaminate.without_benchmark(docs, items).collect()} == {2, 3, 4, 5}
    assert decontaminate.benchmark_matches(docs, items.where("false")).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["Name the red planet!", "So, name the RED planet: Mars", "rename the red planets", "name the rod planet", "two words", None, ""]
    docs = spark.createDataFrame([(None if i == 1 else i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, hit string")
    items = spark.createDataFrame([(1, "Name the red planet"), (2, "two words"), (3, "")], "item_id int, text string")
    assert {tuple(r) for r in decontaminate.benchmark_matches(docs, items).collect()} == {(0, 1, 0), (None, 1, 0)}
    assert decontaminate.without_benchmark(docs, items).columns == docs.columns
    assert decontaminate.without_benchmark(docs, items).count() == 5


def test_language_model_scores(docs, empty):
    part = F.expr("CASE WHEN crc32(cast(doc_id AS string)) % 7 = 2 THEN 0 WHEN doc_id % 4 = 0 THEN 2 ELSE 1 END")
    words = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for t in _texts()]
    uses = collections.Counter(w for i, x in enumerate(words) if zlib.crc32(str(i).encode()) % 7 != 2 for w in x)
    total = sum(uses.values())
    rows = {r.doc_id: r for r in language_model.score_texts(docs, part).collect()}
    for i, own in enumerate(words):
        base = sum(math.log10((uses[w] + 1) / (total + len(uses) + 1)) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in uses for w in own), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert language_model.score_texts(empty, part).count() == 0


def test_votes_tell_clean_from_noisy_held_out_texts(spark):
    rng = random.Random(6)
    syllables = ["ba", "ne", "to", "ri", "lu", "san"]
    prose = lambda: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(60))
    texts = [prose() if i % 3 else re.sub(r"(\w) ", r"\1$$$ ", prose()) for i in range(300)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(201, None)], "doc_id int, quality int")
    score = quality_votes.quality_score(quality_votes.fit_votes(docs, labels))
    got = {r.doc_id: r.score for r in docs.select("doc_id", score("text").alias("score")).collect()}
    assert all((got[i] >= 0.7) == (i % 3 > 0) for i in range(200, 300)) and 0 <= got[300] == got[301] <= 1
    blank = quality_votes.quality_score(quality_votes.fit_votes(docs, labels.where("false")))
    assert {r[0] for r in docs.select(blank("text")).collect()} == {0.5}
