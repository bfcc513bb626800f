"""Fixed patterns against the plain expressions, and the learned finder on planted keys."""

import hashlib
import os
import random
import re
from collections import Counter

from affinity.llm import personal_data as pd
from affinity.llm import queries

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "email" or (kind == "ip" and all(int(p) < 256 for p in m.group().split("."))) or (
                    kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)) or (
                    kind == "phone" and 9 <= len(digits) <= 15):
                yield kind, *m.span()


def test_fixed_patterns_on_made_up_strings():
    rng = random.Random(7)  # strings invented for this test
    parts = ["a", "b.c", "@", "@@", ".", "1", "25", "256", "0001", "-", " ", "+", "(", ")", "4111111111111111",
             "mail.example", "x@y.z", "1.2.3.4", "+1 (201) 555-0100", "é", "%", "4111-1111 1111-1111"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert pd.base_spans(text) == list(plain_spans(text)), text


def test_long_runs_take_little_time():
    for unit in ("a", "1", "@", "a@", "1.", "+1", "1 ", "-", "1.1.1.", "a1", "A", "A ", "Anna ", "1 A ",
                 "pwd=", "pwd='", "pwd=\"a\n", "address: 1 ", "(1", "Mr "):
        pd.redacted(unit * (200_000 // len(unit)), dict.fromkeys(pd.LEARNED_KINDS, [1.0] * 9))


def test_table_spans(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = os.path.join(data_root, folder)
        docs = queries.read(spark, data, "documents").collect()
        want = sorted((r.doc_id, hashlib.sha256(",".join(
            f"{k}:{a}:{b}" for k, a, b in plain_spans(r.text or "")).encode()).hexdigest()) for r in docs)
        got = queries.personal_data_spans(spark, data).collect()
        assert sorted((r.doc_id, r.base_sha256) for r in got) == want
        # The table plants keys after these words; nothing else in it is a credential.
        keys = re.compile(r"AKIA[0-9A-Z]{16}|password=[0-9a-f]+|token = \"[0-9a-f]+\"")
        texts = {r.doc_id: r.text or "" for r in docs}
        planted, found = Counter(), Counter()
        for r in got:
            planted.update((r.doc_id, m.start(), m.end()) for m in keys.finditer(texts[r.doc_id]))
            found.update((r.doc_id, int(a), int(b)) for k, a, b in (
                s.split(":") for s in r.spans.split(",") if s) if k == "credential")
        assert planted and planted == found


def test_short_passwords_and_personal_data(spark, data_root):
    # Credentials and people invented for this test.
    hidden = {"password=Summer2024": "credential", "pwd=hunter2": "credential", "password: P@ssw0rd!2024": "credential",
              "secret = 'two words 7'": "credential", "Anna Müller": "name", "12 Baker Street": "address",
              "Hauptstraße 5": "address", "(201) 555-0100": "local_phone", "01 23 45 67 89": "local_phone"}
    plain = ["The password: required for all", "We met in Paris on 2024-05-17 at noon", "token = get_token(user)",
             "It cost 1 250 000 in total", "The 12 Monkeys came back"]
    texts = [f"then they saw {h} in the note" for h in hidden] + plain
    own = spark.createDataFrame([(t,) for t in texts], "text string")
    table = queries.read(spark, os.path.join(data_root, "sf0.01"), "documents").select("text")
    weights = pd.train(table.union(own))
    assert [pd.redacted(t, weights) for t in texts] == [
        f"then they saw <{k.upper()}> in the note" for k in hidden.values()] + plain


def test_redaction_keeps_other_columns(spark):
    rows = [("write to a.b@c.de, or call +1 (201) 555-0100.", "x", 1), (None, None, 2), ("", "y", 3)]
    df = spark.createDataFrame(rows, "text string, doc string, n_chars int")
    got = sorted(map(tuple, pd.redact(df, pd.train(df), n_chars="n_chars").collect()), key=str)
    assert got == sorted([("write to <EMAIL>, or call <PHONE>.", "x", 34), (None, None, None), ("", "y", 0)], key=str)
    assert pd.find(df.limit(0), None, "n_chars").count() == 0
