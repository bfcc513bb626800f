"""Word counts over text lines.

Lines are normalised with native string functions, exploded into tokens and
counted with a partial (map-side) aggregation, so a very frequent word
reaches the shuffle as one row per task.  Before the regex-heavy
normalisation, an input that arrives as fewer splits than the session's
parallelism is spread round-robin (large inputs are left as they are).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.frames import ensure_parallelism
from affinity.functions.text import fold_case, space_split_words, strip_patterns, tokens


def skip_pattern_list(patterns: DataFrame) -> list[str]:
    """Distinct pattern strings in ascending code-point order, checked as regexes.

    Patterns are a small side input (a few configuration files); they are
    brought to the driver so each becomes a literal of the plan.  A pattern
    that is not a valid regular expression fails, naming it.
    """
    distinct = patterns.select("pattern").distinct().collect()
    values = [row["pattern"] for row in distinct if row["pattern"] is not None]
    ordered = sorted(values)  # Python orders strings by code point
    validate_patterns(patterns.sparkSession, ordered)
    return ordered


def validate_patterns(spark, patterns: Sequence[str]) -> None:
    """Compile every pattern with ``java.util.regex.Pattern`` -- the engine behind
    ``regexp_replace`` -- on the driver's JVM; fail naming the first bad one."""
    compile_pattern = spark.sparkContext._jvm.java.util.regex.Pattern.compile
    for p in patterns:
        try:
            compile_pattern(p)
        except Exception as err:
            raise ValueError(f"invalid skip pattern {p!r}") from err


def normalized_tokens(lines: DataFrame, patterns: Sequence[str], case_sensitive: bool = False,
                      keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., word): one row per token after case folding and pattern deletion."""
    line = strip_patterns(fold_case(F.col("line"), case_sensitive), patterns)
    if patterns and not lines.isStreaming:
        lines = ensure_parallelism(lines.select("line", *keep))
    return lines.select(*keep, F.explode(tokens(line)).alias("word"))


def count_words(words: DataFrame, *keys: str) -> DataFrame:
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count_split_space(lines: DataFrame) -> DataFrame:
    """(word, n): split on single spaces only; empty words count."""
    words = lines.select(F.explode(space_split_words(F.col("line"))).alias("word"))
    return count_words(words)


def word_count_tokens(lines: DataFrame) -> DataFrame:
    """(word, n): standard tokens, case and punctuation kept."""
    return count_words(lines.select(F.explode(tokens(F.col("line"))).alias("word")))


def word_count_normalized(lines: DataFrame, patterns: Sequence[str],
                          case_sensitive: bool = False) -> DataFrame:
    """(word, n) after lower-casing (unless case-sensitive) and deleting skip patterns."""
    return count_words(normalized_tokens(lines, patterns, case_sensitive))


def word_count_with_total(lines: DataFrame, patterns: Sequence[str],
                          case_sensitive: bool = False):
    """(counts, observation): normalised counts, and the token total gathered in the
    same pass through a named observation (read it after an action on ``counts``)."""
    from pyspark.sql import Observation
    observation = Observation("tokens")
    words = normalized_tokens(lines, patterns, case_sensitive).observe(
        observation, F.count(F.lit(1)).alias("input_words"))
    return count_words(words), observation


def word_count_by_file(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """(file_name, word, n): normalised counts per source file."""
    return count_words(normalized_tokens(lines, patterns, keep=["file_name"]), "file_name")


def word_token_total(lines: DataFrame, patterns: Sequence[str],
                     case_sensitive: bool = False) -> DataFrame:
    """One row: (input_words, n_lines, n_empty_lines) of the normalised word count."""
    line = strip_patterns(fold_case(F.col("line"), case_sensitive), patterns)
    if patterns:
        lines = ensure_parallelism(lines.select("line"))
    per_line = lines.select(F.size(tokens(line)).alias("k"))
    return per_line.agg(
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("input_words"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("k") == 0, 1)).alias("n_empty_lines"),
    )


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """(rank, word, n): the k most frequent words, ties in code-point order.

    Spark compares strings by their UTF-8 bytes, which orders them exactly as
    code points do.
    """
    from pyspark.sql import Window
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("int").alias("rank"),
        "word", "n")


def approx_distinct_words(lines: DataFrame, patterns: Sequence[str],
                          rsd: float = 0.01) -> DataFrame:
    """One row: exact token total and a HyperLogLog++ estimate of distinct tokens.

    ``rsd`` 0.01 keeps the estimate well inside 5% with a few KB of state per
    task and no shuffle of the vocabulary.
    """
    words = normalized_tokens(lines, patterns)
    return words.agg(
        F.count(F.lit(1)).alias("input_words"),
        F.approx_count_distinct("word", rsd).alias("n_words_est"),
    )
