"""The normalised word counts equal a plain-Python count over the whole text table.

The Python side translates the two Java regex features the patterns rely on
(ASCII ``\\s`` and ``$`` before a final line terminator) so both sides apply
the same expressions.
"""

import collections
import os
import re

import duckdb
import pytest

from affinity.plans import text


def java_like(pattern):
    return pattern.replace(r"\s", r"[ \t\n\x0b\f\r]").replace(
        "$", r"(?=(?:\r\n|[\n\r\x85  ])?\Z)")


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def brute(data_dir):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line FROM '{data_dir}/text_lines.parquet'").fetchall()
    patterns = sorted({r[0] for r in con.execute(
        f"SELECT pattern FROM '{data_dir}/skip_patterns.parquet'").fetchall()})
    compiled = [re.compile(java_like(p)) for p in patterns if p]
    per_file = collections.Counter()
    tokens_per_line = []
    for file_name, line in rows:
        s = line.lower()
        for c in compiled:
            s = c.sub("", s)
        tokens = [t for t in re.split(r"[ \t\n\r\f]+", s) if t]
        tokens_per_line.append(len(tokens))
        per_file.update((file_name, t) for t in tokens)
    totals = collections.Counter()
    for (_, word), n in per_file.items():
        totals[word] += n
    return totals, per_file, tokens_per_line


def test_counts(spark, data_dir, brute):
    totals, _, _ = brute
    assert {r.word: r.n for r in text.word_count_normalized(spark, data_dir).collect()} == totals


def test_counts_by_file(spark, data_dir, brute):
    _, per_file, _ = brute
    got = {(r.file_name, r.word): r.n for r in text.word_count_by_file(spark, data_dir).collect()}
    assert got == per_file


def test_token_total(spark, data_dir, brute):
    _, _, per_line = brute
    r = text.word_token_total(spark, data_dir).first()
    assert (r.input_words, r.n_lines, r.n_empty_lines) == (
        sum(per_line), len(per_line), sum(1 for k in per_line if k == 0))


def test_top_words(spark, data_dir, brute):
    totals, _, _ = brute
    expected = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = [(r.word, r.n) for r in text.top_words(spark, data_dir).collect()]
    assert got == expected
