"""Word counts on hand-sized lines, including the white-space and case edge cases."""

import pytest

from affinity.operators import text as T

# Lines made up for the test: doubled, leading and trailing blanks, tabs, empty lines.
LINES = ["a b  a ", " A,\tb.", "", "   "]


def df(spark, lines):
    return spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def as_dict(counts):
    return {r.word: r.n for r in counts.collect()}


def test_split_space_keeps_empty_words(spark):
    assert as_dict(T.word_count_split_space(df(spark, LINES))) == {
        "a": 2, "b": 1, "": 3, "A,\tb.": 1}


def test_tokens_default(spark):
    assert as_dict(T.word_count_normalized(df(spark, LINES), [], case_sensitive=True)) == {
        "a": 2, "b": 1, "A,": 1, "b.": 1}
    assert as_dict(T.word_count_tokens(df(spark, LINES))) == {"a": 2, "b": 1, "A,": 1, "b.": 1}


def test_case_folding_and_patterns(spark):
    lines = df(spark, LINES)
    assert as_dict(T.word_count_normalized(lines, [",", r"\."])) == {"a": 3, "b": 2}
    total = T.word_token_total(lines, [",", r"\."]).first()
    assert (total.input_words, total.n_lines, total.n_empty_lines) == (5, 4, 2)


def test_separators_and_unicode(spark):
    # Vertical tab and no-break space belong to tokens; lower-casing is locale independent.
    lines = df(spark, ["x\x0by z\fw\rv", "İSTANBUL Straße ﬁ"])
    words = as_dict(T.word_count_normalized(lines, []))
    assert words == {"x\x0by z": 1, "w": 1, "v": 1, "i̇stanbul": 1, "straße": 1, "ﬁ": 1}


def test_deletion_can_join_words(spark):
    assert as_dict(T.word_count_normalized(df(spark, ["foo<b> </b>bar"]), ["<[^>]*>", " "])) == {
        "foobar": 1}


def test_pattern_order_is_code_point_order(spark):
    patterns = T.skip_pattern_list(spark.createDataFrame(
        [("p", 1, "b"), ("p", 2, "B"), ("q", 1, "a"), ("q", 2, "b"), ("q", 3, "")],
        "file_name string, line_no bigint, pattern string"))
    assert patterns == ["", "B", "a", "b"]


def test_invalid_pattern_is_named(spark):
    bad = spark.createDataFrame([("p", 1, "(unclosed")],
                                "file_name string, line_no bigint, pattern string")
    with pytest.raises(ValueError, match="unclosed"):
        T.skip_pattern_list(bad)


def test_top_words_ties_by_code_point(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("é", 2), ("z", 1)], "word string, n bigint")
    rows = T.top_words(counts, 3).collect()
    assert [(r.rank, r.word) for r in rows] == [(1, "a"), (2, "b"), (3, "é")]


def test_thousands_of_skip_patterns(spark):
    patterns = [f"word{i}x" for i in range(5000)]
    got = T.word_count_normalized(df(spark, ["a word7x word4999xb c", "word5000x"]), patterns)
    assert as_dict(got) == {"a": 1, "b": 1, "c": 1, "word5000x": 1}
