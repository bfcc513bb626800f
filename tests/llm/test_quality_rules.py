"""Line cleaning against a plain Python reading of the counts, and its verdicts."""

import os
import re
from collections import Counter

from affinity.llm import quality_rules, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = """The river rose in the night and nobody in the lower village had seen it coming.
By morning the bridge was gone, and with it the only road that led to the mill.
Carts stood in a long row on the far bank while their drivers argued about fords.
An old woman brought soup, refused payment, and told them which winters had been worse."""


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i:i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup,
            len(covered), failed)


def measured(df):
    return df.select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     "base_failed")


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "a b c a b c", "a a a a", "x y z\x0bq", "é# <b>|\n\n\n",
             "same line\nsame line\nsame line ", "a b c d a b c e b c d f", "\U0001f600 ok " * 70]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                               "id long, text string, n_words string")
    got = [tuple(r) for r in measured(quality_rules.measure(df).orderBy("doc.id")).collect()]
    assert got == [counts(t) for t in texts]


def test_counts_of_a_table(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data = os.path.join(data_root, folder)
        texts = {r.doc_id: r.text for r in queries.read(spark, data, "documents").collect()}
        rows = queries.line_quality(spark, data).collect()
        assert len(rows) == queries.read(spark, data, "documents").count()
        for r in rows:
            if list(texts).count(r.doc_id) == 1:
                assert tuple(r)[1:7] == (*(counts(texts[r.doc_id])[i] for i in range(6)),)


def test_failing_lines_go_and_gutted_documents_too(spark):
    menu = "\n".join(f"Home{i} | Shop{i} | News{i} | Cart{i} | Help{i}" for i in range(12))
    rows = [(1, PROSE, 0), (2, f"Home\nAll rights reserved.\n{PROSE}", 0), (3, f"{menu}\n{PROSE}", 0)]
    df = spark.createDataFrame(rows, "doc long, text string, size int")
    got = {r.doc: (r.text, r["size"]) for r in quality_rules.clean(df, n_chars="size").collect()}
    assert got == {1: (PROSE, len(PROSE)), 2: (PROSE, len(PROSE))}


def test_long_lines_may_quote_and_mention(spark):
    prose = PROSE.replace("\n", " ")
    kept = [f"{prose} « Oui », dit-il, « non », puis « peut-être ».",
            f"{prose} »Ja«, sagte er, »nein«, dann »vielleicht«.",
            f"{prose} La col·lecció és al·lucinant i il·lustrada.",
            f"{prose} The mill's owner later wrote a privacy policy for its guests.",
            f"{prose} The route was mill → ford → bridge → village."]
    gone = [" | ".join(["About us", "Our shop", "Latest news"] * 12) + ".",
            "Home » Shop » News » Cart » Help and contact.",
            "By browsing on you accept cookies as set out in our privacy policy."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(kept + [f"{g}\n{prose}\n{prose[::-1]}." for g in gone])],
                               "doc long, text string")
    got = {r.doc: r.text for r in quality_rules.clean(df, max_loss=1.0).collect()}
    assert [got.get(i) for i in range(len(kept))] == kept
    assert [got[len(kept) + i] for i in range(len(gone))] == [f"{prose}\n{prose[::-1]}."] * len(gone)


def test_verdicts_agree_with_labels(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    judged = queries.line_quality(spark, data).join(queries.read(spark, data, "labels"), "doc_id")
    rates = {r.quality: r["avg(k)"] for r in judged.where("n_words >= 50").selectExpr(
        "quality", "double(kept) k").groupBy("quality").agg({"k": "avg"}).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.1
