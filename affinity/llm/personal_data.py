"""Personal data and credentials in texts: fixed patterns plus a learned finder.

Emails, IP addresses, payment cards and phone numbers have fixed patterns, whose
matches always count.  Credentials (access keys, tokens, passwords), names,
postal addresses and phone numbers without country code have no single pattern.
Strings that might be one are proposed and judged by four labelers for each
kind, which may abstain.  Those for credentials are a list of known key shapes,
a gazetteer of words that announce a credential, the punctuation around the
string, and its mix of characters; ``personal_hints`` has the others.
Expectation-maximisation over the vote patterns of the whole corpus estimates
how reliable each labeler is, without labelled data.  The votes so weighed
train the classifier of each kind, which makes the decisions.

Vote patterns are counted over every text; a classifier is fitted on at most
``MAX_FIT`` candidates, drawn by hash.  Null and empty texts hold no spans.
Offsets are in code points, ends exclusive.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm import personal_hints
from affinity.session import materialize

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("credential", "name", "address", "local_phone")
MAX_FIT = 20_000

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Looking back for a digit saves trying a long number again from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Words that announce a credential.
CUES = ("password", "passwd", "pwd", "passphrase", "passcode", "secret", "token", "api_key", "apikey", "api key",
        "access_key", "auth", "mot de passe", "passwort", "kennwort", "contraseña")
# Shapes of well-known keys: cloud access keys, code host tokens, service keys, long hex digests.
SHAPES = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,}|[0-9a-f]{32,}")
_VALUE = re.compile(r"[A-Za-z0-9_+/-]{12,}+")
_LEAD = re.compile(r"(?i)(?:(" + "|".join(CUES) + r")\s{0,3})?([=:]\s{0,3})?([\"'])?\Z")
# Any value that such a word and a sign lead up to, in quotes or up to the next space.
# Signs are rarer than letters, so the search starts from them.
_SIGN = re.compile(r"[=:]")
_CUE = re.compile(r"(?i)(?:" + "|".join(CUES) + r")[\"']?\s{0,3}\Z")
_ANNOUNCED = re.compile(r"[=:]\s{0,3}(?:\"(?P<double>[^\"\n]++)\"|'(?P<single>[^'\n]++)'|(?P<bare>[^\s\"']\S*+))")
# Calls, look-ups and placeholders stand for a value that is elsewhere.
_ELSEWHERE = re.compile(r"[$<{%*].*|[\w.]+[(\[].*", re.S)
_RUNS = re.compile(r"[0-9]+|[A-Z]+|[a-z]+")
_LABELERS = 4


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of ``local@domain.tld``, found from each ``@`` outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part is what is left of the run before the sign.
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(double)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns, by kind and start."""
    spans = [("email", *s) for s in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def features_of(value: str, votes: tuple) -> list[float]:
    """What the classifier sees: the votes, and the length and mix of the characters."""
    counts = np.array(list(Counter(value).values())) / len(value)
    return [1.0, *((0.0, 1.0, -1.0)[v] for v in votes), sum("0" <= c <= "9" for c in value) / len(value),
            float(-(counts * np.log2(counts)).sum()) / 4, math.log(len(value)) / 4, len(_RUNS.findall(value)) / len(value)]


def mix_vote(value: str) -> int:
    """For well-mixed characters, against plain words and long strings of one or two runs."""
    runs, has_digits = len(_RUNS.findall(value)), any("0" <= c <= "9" for c in value)
    if runs >= 4 and has_digits:
        counts = np.array(list(Counter(value).values())) / len(value)
        return 1 if -(counts * np.log2(counts)).sum() > 2.5 else 0
    plain = not has_digits and (value.isalpha() or value == value.lower())
    return 2 if plain or (runs <= 2 and len(value) >= 12) else 0


def credentials(text: str) -> Iterator[tuple[int, int, tuple, str]]:
    """``(start, end, votes, value)`` of announced values and of long strings with digits.

    The span takes in the words and signs that lead up to the value.
    """
    done = []
    for sign in _SIGN.finditer(text):
        if done and sign.start() < done[-1][1]:
            continue
        cue = _CUE.search(text, max(done[-1][1] if done else 0, sign.start() - 24), sign.start())
        m = _ANNOUNCED.match(text, sign.start()) if cue else None
        if not m:
            continue
        value, start, end = m[m.lastgroup], cue.start(), m.end()
        if m.lastgroup == "bare":
            value = value.rstrip(".,;" if "(" in value else ".,;)") or value
            end = m.start("bare") + len(value)
        tight = m.lastgroup != "bare" or sign.group() == "="
        # "Password: required for all" is a sentence that goes on.
        prose = not tight and value.isalpha() and text[end:end + 1] == " " and text[end + 1:end + 2].isalpha()
        done.append((start, end))
        yield start, end, (1 if SHAPES.fullmatch(value) else 0, 1, 2 if prose or _ELSEWHERE.fullmatch(value)
                               else 1 if tight else 0, mix_vote(value)), value
    at = 0
    for m in _VALUE.finditer(text):
        value, (start, end) = m.group(), m.span()
        while at < len(done) and done[at][1] <= start:
            at += 1
        if sum("0" <= c <= "9" for c in value) < 2 or (at < len(done) and done[at][0] < end):
            continue
        cue, sign, quote = (lead := _LEAD.search(text, max(0, start - 24), start)).groups()
        if quote and text[end:end + 1] == quote:
            end += 1
        shape = SHAPES.fullmatch(value)
        votes = (1 if shape else 0, 1 if cue else 2 if not (sign or quote or shape) else 0,
                 1 if sign and (cue or quote) else 2 if text[start - 1:start] in ("/", ".", "#") else 0, mix_vote(value))
        yield (start if not cue else lead.start()), end, votes, value


def candidates(text: str, base: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, tuple, list]]:
    """``(kind, start, end, votes, features)`` of strings that might be of a learned kind.

    A vote is 1 for, 2 against and 0 for none.  What a fixed pattern matched is left out.
    """
    taken = bytearray(len(text))
    for _, start, end in base:
        taken[start:end] = b"\1" * (end - start)
    for start, end, votes, value in credentials(text):
        if taken.find(1, end - len(value), end) < 0 or votes[1] == 1:
            yield "credential", start, end, votes, features_of(value, votes)
    for kind, propose in (("name", personal_hints.names), ("address", personal_hints.addresses),
                          ("local_phone", personal_hints.phones)):
        for start, end, votes in propose(text):
            if taken.find(1, start, end) < 0:
                yield kind, start, end, votes, features_of(text[start:end], votes)


def reliabilities(patterns: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability that a candidate with each vote pattern is of its kind.

    Labelers are taken to err independently.  They start out, and with few
    candidates stay, somewhat better than chance.
    """
    votes = np.array(list(patterns)).reshape(-1, _LABELERS)
    n = np.array(list(patterns.values()), float)
    prior = np.array([[0.5, 0.1, 0.4], [0.4, 0.5, 0.1]]) * 10
    truth = 1 / (1 + np.exp(-2.0 * ((votes == 1).sum(axis=1) - (votes == 2).sum(axis=1))))
    for _ in range(rounds):
        score = np.zeros((2, len(n)))
        for y, weight in enumerate(((1 - truth) * n, truth * n)):
            score[y] = np.log(weight.sum() + 1)
            for j in range(_LABELERS):
                rate = np.bincount(votes[:, j], weight, 3) + prior[y]
                score[y] += np.log(rate / rate.sum())[votes[:, j]]
        truth = 1 / (1 + np.exp(np.clip(score[0] - score[1], -50, 50)))
    return dict(zip(patterns, truth.tolist()))


def fit_classifier(features: np.ndarray, truth: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Logistic regression on uncertain labels by Newton's method, with a ridge."""
    w = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + np.eye(len(w))
        w += np.linalg.solve(curve, features.T @ (truth - p) - w)
    return w


def train(docs: DataFrame, text: str = "text", max_fit: int = MAX_FIT) -> dict[str, list[float]]:
    """Weights of the span classifier of each kind that has candidates in the corpus."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            found = [(kind, list(votes), features, t[start:end]) for t in batch.column(0).to_pylist()
                     for kind, start, end, votes, features in candidates(t, base_spans(t))]
            yield pa.RecordBatch.from_arrays([
                pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.list_(pa.int32())),
                pa.array([f[2] for f in found], pa.list_(pa.float64())),
                pa.array([f[3] for f in found], pa.string())], names=["kind", "votes", "features", "span"])

    found = materialize(docs.select(text).where(F.col(text).isNotNull()).mapInArrow(
        run, "kind string, votes array<int>, features array<double>, span string"), "span-candidates")
    # At most three votes for each of four labelers: 81 rows a kind.
    counted = found.groupBy("kind", "votes").agg(F.count("*").alias("n")).orderBy("kind", "votes").collect()
    weights = {}
    for kind in LEARNED_KINDS:
        patterns = {tuple(r.votes): r.n for r in counted if r.kind == kind}
        if patterns:
            truth = reliabilities(patterns)
            sample = found.where(F.col("kind") == kind).orderBy(
                F.xxhash64("span"), "span", "features").limit(max_fit).select("votes", "features").collect()
            weights[kind] = fit_classifier(np.array([r.features for r in sample]),
                                           np.array([truth[tuple(r.votes)] for r in sample])).tolist()
    return weights


def all_spans(text: str, weights: dict[str, list[float]] | None) -> list[tuple[str, int, int]]:
    """Fixed matches, then learned ones, each by kind and start."""
    spans = base_spans(text)
    if weights:
        spans += sorted(((kind, start, end) for kind, start, end, _, features in candidates(text, spans)
                         if kind in weights and np.dot(weights[kind], features) > 0),
                        key=lambda s: (LEARNED_KINDS.index(s[0]), s[1]))
    return spans


def find(docs: DataFrame, weights: dict[str, list[float]] | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, spans)`` of every row: structs of kind, start and end."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t or "", weights)]
                    for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))],
                                             names=["id", "spans"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(
        run, f"id {kind}, spans array<struct<kind: string, start: int, end: int>>").withColumnRenamed("id", id)


def redacted(text: str, weights: dict[str, list[float]] | None) -> str:
    """``text`` with each span, overlapping ones together, replaced by its kind in angle brackets."""
    out, done = [], 0
    for kind, start, end in sorted(all_spans(text, weights), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(docs: DataFrame, weights: dict[str, list[float]] | None, text: str = "text",
           n_chars: str | None = None) -> DataFrame:
    """The rows of ``docs`` with all spans of ``text`` replaced; nulls stay null.

    ``n_chars`` names a column that holds the text's length, to be kept true.
    """
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa
        for batch in batches:
            clean = [None if t is None else redacted(t, weights) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(clean, pa.string()), batch.column(1)],
                                             names=["text", "doc"])

    others = [c for c in docs.columns if c != text]
    packed = docs.select(F.col(text).alias("text"), F.struct(F.lit(0).alias("_"), *others).alias("doc"))
    done = packed.mapInArrow(run, f"text string, doc {packed.schema['doc'].dataType.simpleString()}")
    new = {text: F.col("text")}
    if n_chars:
        new[n_chars] = F.length("text").cast(docs.schema[n_chars].dataType)
    return done.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
