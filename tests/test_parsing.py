"""Record validation of raw rating and catalogue lines, and file round trips."""

import os

import pytest

from affinity.operators.parsing import parse_movie_lines, parse_rating_lines, rating_line_errors
from affinity.sources.files import read_line_files, write_counts

# Made-up raw lines for the test, including deliberately malformed ones.
RATING_CASES = [
    ("1 2 3 4 ", None),
    ("1\t2\t3.5\t4", None),
    ("1  2 +3e0 -4\r", None),
    (" 1 2 3 4", "field_count"),
    (" 1 2 3", "bad_number"),
    ("", "field_count"),
    ("   ", "field_count"),
    ("1::2::3::4", "field_count"),
    ("3.5 2 3 4", "bad_number"),
    ("2147483648 2 3 4", "bad_number"),
    ("1 2 three 4", "bad_number"),
    ("1 2 3 2025-01-01", "bad_number"),
    ("1 2 3 4 5", "field_count"),
    ("1\x0b2\x0c3\x0b4", None),
    ("1 2 NaN 4", "bad_number"),
]


def test_rating_line_validation(spark):
    df = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(RATING_CASES)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in parse_rating_lines(df).collect()}
    for i, (line, error) in enumerate(RATING_CASES):
        assert got[i].error == error, (line, got[i])
        assert (got[i].user_id is None) == (error is not None)
    assert got[2].rating == 3.0 and got[2].ts == -4


FLAGS = "|".join(["0"] * 18 + ["1"])
MOVIE_CASES = [
    (f"1|T|d||u|{FLAGS}", None),
    (f"1|T|d||u|{FLAGS}|||", None),
    (f"1|T|d||u|{FLAGS}\r", None),
    (f"x|T|d||u|{FLAGS}", "bad_id"),
    (f"1|T|d||u|{FLAGS}|1", "field_count"),
    ("1|T|d", "field_count"),
    ("", "field_count"),
    ("|||", "field_count"),
    (f"1|A|B|d||u|{FLAGS}", "field_count"),
]


def test_movie_line_validation(spark):
    df = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(MOVIE_CASES)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in parse_movie_lines(df).collect()}
    for i, (line, error) in enumerate(MOVIE_CASES):
        assert got[i].error == error, (line, got[i])
    assert got[0].video_release_date == "" and len(got[0].genre_flags) == 19
    assert got[2].genre_flags[-1] == "1\r"


def test_read_line_files_numbers_lines(spark, scratch):
    root = os.path.join(scratch, "ratings")
    os.makedirs(os.path.join(root, "p0"))
    body = ["1 2 3 4", "bad", "", "5 6 7 8\r", "9 9 9 9"]
    with open(os.path.join(root, "p0", "a.tsv"), "w", newline="") as f:
        f.write("\n".join(body) + "\n")
    with open(os.path.join(root, "b.tsv"), "w", newline="") as f:
        f.write("1 1 1 1\n")
    rows = read_line_files(spark, root).collect()
    got = sorted((r.file_name, r.line_no, r.line) for r in rows)
    assert got == sorted([("p0/a.tsv", i + 1, line) for i, line in enumerate(body)]
                         + [("b.tsv", 1, "1 1 1 1")])
    errors = rating_line_errors(parse_rating_lines(read_line_files(spark, root))).collect()
    assert sorted((e.file_name, e.error, e.n_lines, e.first_line_no, e.n_file_lines)
                  for e in errors) == [("p0/a.tsv", "field_count", 2, 2, 5)]


def test_read_line_files_across_splits(spark, scratch):
    """Line numbers stay exact when one file is read as several splits."""
    root = os.path.join(scratch, "big")
    os.makedirs(root)
    body = [f"{i} {i} 1 {i}" for i in range(60000)]
    with open(os.path.join(root, "big.tsv"), "w") as f:
        f.write("\n".join(body) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = read_line_files(spark, root)
        rows = df.select("line_no", "line").collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan  # lines stay where they are read
    assert len(rows) == len(body)
    assert all(body[r.line_no - 1] == r.line for r in rows)


@pytest.mark.parametrize("style,expected", [("tsv", "a\t2"), ("tuple", "(a,2)")])
def test_write_counts(spark, scratch, style, expected):
    counts = spark.createDataFrame([("a", 2)], "word string, n bigint")
    out = os.path.join(scratch, style)
    write_counts(counts, out, style)
    text = "".join(open(os.path.join(out, p)).read() for p in os.listdir(out) if p.startswith("part-"))
    assert text == expected + "\n"


def test_strict_loaders(spark, scratch):
    from affinity.sources.files import load_items, load_ratings, load_skip_pattern_files
    root = os.path.join(scratch, "r")
    os.makedirs(root)
    with open(os.path.join(root, "u.data"), "w") as f:
        f.write("1 2 3 4\n5\t6\t7\t8\n")
    got = sorted(tuple(r) for r in load_ratings(spark, root).collect())
    assert got == [(1, 2, 3.0, 4), (5, 6, 7.0, 8)]
    with open(os.path.join(root, "bad.data"), "w") as f:
        f.write("1::2::3::4\n")
    with pytest.raises(Exception, match="bad.data:1"):
        load_ratings(spark, root).collect()
    assert load_ratings(spark, root, strict=False).count() == 2
    items = os.path.join(scratch, "i")
    os.makedirs(items)
    with open(os.path.join(items, "u.item"), "w") as f:
        f.write(MOVIE_CASES[0][0] + "\n")
    assert [r.movie_id for r in load_items(spark, items).collect()] == [1]
    pats = os.path.join(scratch, "p")
    os.makedirs(pats)
    with open(os.path.join(pats, "a.txt"), "w") as f:
        f.write("\\.\n,\n")
    assert sorted(r.pattern for r in load_skip_pattern_files(spark, pats).collect()) == [",", "\\."]


def test_word_total_observed_in_the_same_pass(spark):
    from affinity.operators.text import word_count_with_total
    lines = spark.createDataFrame([("f", 1, "a b  a "), ("f", 2, " A,\tb."), ("f", 3, "")],
                                  "file_name string, line_no bigint, line string")
    counts, observed = word_count_with_total(lines, [",", r"\."])
    assert {r.word: r.n for r in counts.collect()} == {"a": 3, "b": 2}
    assert observed.get["input_words"] == 5


def test_line_terminators_are_no_part_of_a_number(spark):
    flags = "|".join(["0"] * 18 + ["1"])
    lines = [f"12{end}|t|01-Jan-1990||u|{flags}" for end in ("", "\r", "\n")]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = [r.movie_id for r in parse_movie_lines(df).orderBy("line_no").collect()]
    assert got == [12, None, None]


def test_long_blank_runs_take_linear_time(spark):
    import time
    line = "1\t2" + " " * 100_000 + "3 4" + " " * 100_000
    df = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    start = time.time()
    assert parse_rating_lines(df).first().user_id == 1
    assert time.time() - start < 5
