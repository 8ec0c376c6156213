"""Find passwords, tokens and keys in texts.

Known forms are found by pattern. Every other run of characters that could be a
secret is judged, with the text around it, by a character network. The network
learns from labelled findings: what the patterns find in the corpus beside what
they leave, and made-up examples of forms that a corpus may lack.
"""

from __future__ import annotations

import bisect
import random
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.char_network import AFTER, BEFORE, CharacterNetwork, calibrated, train, views
from salesmart.llm.store import stored

#: Pattern of each known form, the group that holds the secret, and its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
#: The kind of what only the network finds.
LEARNED = "learned"
#: A candidate has a digit or follows a colon or an equals sign.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{8,}={0,2}")
ASSIGNED = re.compile(r"""[:=]\x20{0,3}["']?$""")
SPAN = "array<struct<start:bigint,end:bigint,kind:string,probability:double>>"


def known_secrets(text: str) -> list[tuple[int, int, str]]:
    """Matches of the known forms as (start, end, kind), by start and then in the order of the forms."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        found += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def candidates(text: str) -> Iterator[tuple[int, int, bool]]:
    """(start, end, assigned) of every run that could be a secret."""
    for m in CANDIDATE.finditer(text):
        assigned = bool(ASSIGNED.search(text, max(0, m.start() - 5), m.start()))
        if assigned or any(c in string.digits for c in m[0]):
            yield m.start(), m.end(), assigned


def apart_from(known: list[tuple[int, int, str]]) -> Callable[[int, int], bool]:
    """A test whether a span overlaps none of ``known``, which are sorted by start."""
    starts, ends = [], []
    for start, end, _ in known:
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def apart(start: int, end: int) -> bool:
        after = bisect.bisect_right(ends, start)
        return after == len(ends) or end <= starts[after]

    return apart


# ---------------------------------------------------------------- labelled findings


def corpus_findings(docs: DataFrame, rows: int, text_col: str = "text") -> list[tuple[str, str, str, int]]:
    """Up to ``rows`` different candidates with the text around them, half of them known secrets (label 1).

    Others have the label 0. Those that might be secrets of an unknown form tell nothing
    and are left out: assigned ones, and long ones with both letters and digits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch[text_col]:
                text, found = text.as_py() or "", []
                apart = apart_from(known_secrets(text))
                for start, end, assigned in candidates(text):
                    around = text[max(0, start - BEFORE) : start], text[start:end], text[end : end + AFTER]
                    other = apart(start, end)
                    if other and (assigned or end - start >= 16 and re.search("[A-Za-z]", around[1])):
                        continue
                    found.append((*around, int(not other)))
                    if len(found) == 10_000:
                        yield _findings(found)
                        found = []
                if found:
                    yield _findings(found)

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "before string, value string, after string, label int")
    found = stored(found.distinct(), "secret-findings")
    pick = lambda label: found.where(F.col("label") == label).orderBy(F.xxhash64("value", "before", "after"), "value", "before").limit(rows // 2)
    return [tuple(r) for r in pick(1).unionByName(pick(0)).collect()]


def _findings(rows: list[tuple]) -> pa.RecordBatch:
    before, value, after, label = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(before), pa.array(value), pa.array(after), pa.array(label, pa.int32())], names=["before", "value", "after", "label"])


def example_findings(rows: int, seed: int = 11) -> list[tuple[str, str, str, int]]:
    """Made-up findings, half of them secrets; none is a real credential."""
    rng = random.Random(seed)
    of = lambda alphabet, low, high: "".join(rng.choices(alphabet, k=rng.randint(low, high)))
    digits, lower, letters = string.digits, string.ascii_lowercase, string.ascii_letters
    mixed = letters + digits
    word = lambda: of(lower, 2, 9)
    secrets = [
        lambda: of("0123456789abcdef", 24, 64), lambda: of(mixed, 20, 44), lambda: of(mixed + "+/", 24, 70) + rng.choice(["", "=", "=="]),
        lambda: f"{of(lower, 2, 4)}_{of(mixed, 24, 40)}", lambda: f"eyJ{of(mixed, 20, 40)}.{of(mixed + '_-', 30, 60)}",
    ]
    password = lambda: f"{word()}{of(digits, 2, 4)}{of(mixed, 3, 8)}"
    keys = ["pwd", "pass", "auth", "bearer", "client_secret", "private_key", "credential", "access_key", "Authorization", "passphrase", "TOKEN", "key"]
    plain = [
        lambda: f"{rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: f"v{of(digits, 1, 2)}.{of(digits, 1, 2)}.{of(digits, 1, 2)}-{word()}",
        lambda: ".".join(str(rng.randint(10, 255)) for _ in range(4)), lambda: of(digits, 8, 19), lambda: f"{of(digits, 3, 4)}-{of(digits, 4, 6)}",
        lambda: f"{word()}_{of(digits, 4, 8)}.{rng.choice(['pdf', 'png', 'csv', 'html'])}", lambda: f"{word()}/{word()}/{of(digits, 1, 5)}/{word()}",
        lambda: f"{word()}.{word()}{of(digits, 1, 4)}", lambda: f"{word()}-{word()}-{word()}", lambda: f"{word()}{word()}{word()}", lambda: f"{of(letters, 2, 4).upper()}-{of(digits, 5, 8)}",
    ]
    labels = ["see", "date", "file", "version", "call", "name", "order", "id", "at", "from", "Title", "width", "page", "href"]
    out = []
    for i in range(rows):
        secret, quote = i % 2, rng.choice(["", "", '"', "'"])
        joint = rng.choice([": ", "=", " = ", ":", " "]) if secret or rng.random() < 0.5 else " "
        name = rng.choice(keys) if secret else rng.choice(labels)
        before = f"{word()} {word()}{rng.choice([' ', chr(10), ', '])}{name}{joint}{quote}"
        # without a colon or an equals sign, a password looks like any word with a number
        forms = (secrets if joint == " " else [*secrets, password]) if secret else plain
        out.append((before, rng.choice(forms)(), f"{quote}{rng.choice([' ', chr(10), ', ', '.'])}{word()}", secret))
    return out


# ---------------------------------------------------------------- model


@dataclass(frozen=True)
class SecretModel:
    """A trained network and the least probability of a secret, for candidates that are assigned and for others."""

    network: CharacterNetwork
    least: dict[bool, float]

    def probabilities(self, found: list[tuple[str, str, str]]) -> np.ndarray:
        """Of each (before, value, after); a long value counts as its most suspicious stretch."""
        out = []
        for at in range(0, len(found), 1000):
            seen = [views(*f) for f in found[at : at + 1000]]
            first = np.cumsum([0, *map(len, seen[:-1])])
            out.append(np.maximum.reduceat(self.network.probabilities(np.concatenate(seen)), first))
        return np.concatenate([np.zeros(0), *out])


def fit_secrets(docs: DataFrame, sample_rows: int = 4000, recall: float = 0.98, text_col: str = "text") -> SecretModel:
    """Learn from at most ``sample_rows`` findings of the corpus and as many made-up ones.

    Every fourth finding is held out from training. On those the probabilities are
    calibrated, and each threshold keeps ``recall`` of the secrets.
    """
    found = sorted(corpus_findings(docs, sample_rows, text_col)) + example_findings(sample_rows)
    order = np.random.default_rng(3).permutation(len(found))
    held = [found[i] for i in order[::4]]
    learned = [(v, f[3]) for i, k in enumerate(order) if i % 4 for f in (found[k],) for v in views(*f[:3])]
    labels = lambda rows: np.array([r[-1] for r in rows], dtype=np.float32)
    network = train(np.stack([v for v, _ in learned]), labels(learned))
    network = calibrated(network, np.stack([views(*f[:3])[0] for f in held]), labels(held))
    scores = SecretModel(network, {}).probabilities([f[:3] for f in held])
    secret, assigned = labels(held) > 0, np.array([bool(ASSIGNED.search(f[0])) for f in held])
    return SecretModel(network, {kind: least_probability(scores[assigned == kind], secret[assigned == kind], recall) for kind in (True, False)})


def least_probability(scores: np.ndarray, secret: np.ndarray, recall: float) -> float:
    """The threshold that keeps ``recall`` of the secrets with the fewest others, as far from both as can be."""
    highest = float(np.quantile(scores[secret], 1 - recall, method="lower"))
    below = scores[~secret & (scores < highest)]
    return (highest + float(below.max(initial=0.0))) / 2


def secret_spans(model: SecretModel) -> Callable[[str | Column], Column]:
    """A column function that gives the secrets of a text as spans in code points, end exclusive.

    Known forms have the probability 1; what only the network finds overlaps none of
    them. A null text has no secrets. With a field ``value`` added, the spans fit
    :func:`salesmart.llm.private_data.masked_text`.
    """

    def spans(text: str) -> list[dict]:
        known = known_secrets(text)
        found = [(start, end, 1.0, kind) for start, end, kind in known]
        apart = apart_from(known)
        others = [c for c in candidates(text) if apart(*c[:2])]
        for at in range(0, len(others), 1000):
            some = others[at : at + 1000]
            around = [(text[max(0, a - BEFORE) : a], text[a:b], text[b : b + AFTER]) for a, b, _ in some]
            judged = zip(some, model.probabilities(around).tolist(), strict=True)
            found += [(a, b, p, LEARNED) for (a, b, assigned), p in judged if p >= model.least[assigned]]
        found.sort(key=lambda s: s[0])
        return [{"start": a, "end": b, "kind": kind, "probability": p} for a, b, p, kind in found]

    @F.arrow_udf(SPAN)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("probability", pa.float64())]
        for texts in batches:
            yield pa.array([spans(t.as_py() or "") for t in texts], pa.list_(pa.struct(fields)))

    return scan


def document_secrets(spark, sf_dir: str) -> DataFrame:
    """Counts of known forms and all secrets of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans(fit_secrets(docs))("text").alias("spans"))
    known = F.filter("spans", lambda s: s["kind"] != LEARNED)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in FORMS],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
