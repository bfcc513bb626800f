"""Line-first cleaning of documents with native column expressions.

Every line of a text is judged on its own by three rules:

* punctuation: a line crowded with marks (more than ``MARKS_FREE`` plus one
  for every two words) is shouting, a table or symbol noise;
* navigation: a short line that does not end like a sentence, or a line split
  every few words by menu separators, is a menu entry or heading;
* boilerplate: a line of which known legal, cookie or sign-up phrases make up
  a good part.

Separators and phrases count against the line's length, so a paragraph on one
line may quote, list or mention them.

Failing lines are removed.  A document is then rejected when it is too short,
repeats itself, or lost more than ``max_loss`` of its characters.

Everything runs inside the scan's own stage: no shuffle, no Python.

Null and empty texts count zero of everything and are rejected as too short.
Repeated rows are judged independently and alike; input columns keep their
values whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOSS = 0.5

# Marks a line may hold whatever its length, beside one for every two words.
MARKS_FREE = 3
# Lines with fewer words must end like a sentence.
HEADING_WORDS = 8
SENTENCE_END = r"[.!?:;,…。！？।؟][\"'”’»)\]]*\s*$"
MENU = r"([|»›·•→].*){3}"
# A menu has a separator for every so many words, or more.
MENU_WORDS = 5
# Quotations in angle marks, and the dot within a Catalan double l, separate nothing.
NO_SEPARATOR = r"«[^«»]*+»|»[^«»]*+«|‹[^‹›]*+›|›[^‹›]*+‹|(?<=[lL])·(?=[lL])"

BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "copyright ©",
    "terms of (use|service)",
    "privacy policy",
    "(use|uses|accept) cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our",
    "sign (in|up) (to|for)",
    "click here",
)
# Boilerplate lines are at most so many times as long as the phrases in them.
PHRASE_SHARE = 10


def words(text: Column) -> Column:
    """Array of the maximal runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE, -1), "")


def line_passes(line: Column) -> Column:
    """Whether a line survives the punctuation, navigation and boilerplate rules.

    Lines without any word pass: they separate paragraphs.
    """
    n_words = F.size(F.split(F.trim(line), " ", -1))
    n_marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]++", ""))
    crowded = n_marks > F.lit(MARKS_FREE) + n_words / F.lit(2)
    heading = (n_words < HEADING_WORDS) & ~line.rlike(SENTENCE_END)
    # The first test of each pair is cheap and fails on most lines.
    separators = F.regexp_replace(F.regexp_replace(line, NO_SEPARATOR, ""), "[^|»›·•→]++", "")
    menu = line.rlike(MENU) & (F.length(separators) >= F.greatest(F.lit(3), n_words / F.lit(MENU_WORDS)))
    phrases = "(?i)" + "|".join(BOILERPLATE)
    n_phrase = F.length(line) - F.length(F.regexp_replace(line, phrases, ""))
    boilerplate = line.rlike(phrases) & (n_phrase * PHRASE_SHARE >= F.length(line))
    return ~line.rlike(NOT_SPACE) | ~(crowded | heading | menu | boilerplate)


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the words of array ``w`` (``n_words`` long) that lie
    in a three-word window found twice or more.

    Each window becomes one BIGINT, its hash above its position.  Sorting these
    puts equal windows side by side, so a long text costs one primitive sort
    and not a search per window.  At 20,000 words the hash keeps 49 bits.
    """
    bits = F.length(F.bin("n_words")).cast("int")
    df = df.withColumn("bits", bits).withColumn("windows", F.sort_array(F.transform(
        F.slice("w", 1, F.greatest(F.col("n_words") - 2, F.lit(0))),
        lambda word, i: F.call_function(
            "shiftleft", F.xxhash64(word, F.get("w", i + 1), F.get("w", i + 2)), F.col("bits"))
        .bitwiseOR(i.cast("bigint")))))

    def same(a: Column, b: Column) -> Column:
        return F.call_function("shiftrightunsigned", a.bitwiseXOR(b), F.col("bits")) == 0

    repeated = F.filter("windows", lambda key, i: same(key, F.get("windows", i - 1))
                        | same(key, F.get("windows", i + 1)))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bits")) - 1
    df = df.withColumn("starts", F.sort_array(F.transform(
        repeated, lambda key: key.bitwiseAND(mask))))
    fresh = F.transform("starts", lambda start, i: F.least(
        F.lit(3).cast("bigint"), F.coalesce(F.get("starts", i + 1) - start, F.lit(3).cast("bigint"))))
    return df.withColumn("n_repeat_words",
                         F.aggregate(fresh, F.lit(0).cast("bigint"), lambda a, b: a + b)).drop(
        "bits", "windows", "starts")


def measure(docs: DataFrame, text: str = "text", max_loss: float = MAX_LOSS) -> DataFrame:
    """Clean every text and judge it; the input row is kept whole in ``doc``.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (``#*$%&|<>``), ``n_dup_lines`` (lines with a word equal to an earlier one),
    ``n_repeat_words``, ``base_failed`` (too short or repetitive), ``clean_text``
    (the lines that pass), ``lost`` (share of characters removed) and ``kept``.
    """
    # One struct holds the caller's columns, so no name can clash with those below.
    df = docs.select(F.struct("*").alias("doc"),
                     F.coalesce(F.col(text), F.lit("")).alias("t"))
    df = df.withColumn("w", words(F.col("t"))).withColumn("n_words", F.size("w").cast("bigint"))
    df = with_repeated_words(df)
    df = df.withColumn("lines", F.split("t", "\n", -1))
    df = df.withColumn("worded", F.filter("lines", lambda line: line.rlike(NOT_SPACE)))
    df = df.withColumn("clean_text", F.array_join(F.filter("lines", line_passes), "\n"))
    df = df.withColumn("lost", 1 - F.length("clean_text") / F.greatest(F.length("t"), F.lit(1)))
    df = df.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                       | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return df.select(
        "doc", "n_words",
        F.length(F.array_join("w", "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("t", r"[^#*$%&|<>]++", "")).cast("bigint").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words", "base_failed", "clean_text", "lost",
        (~F.col("base_failed") & (F.col("lost") <= max_loss)).alias("kept"))


def clean(docs: DataFrame, text: str = "text", n_chars: str | None = None,
          max_loss: float = MAX_LOSS) -> DataFrame:
    """The kept documents, same columns, with failing lines removed from ``text``.

    ``n_chars`` names a column that holds the text's length, to be kept true.
    """
    judged = measure(docs, text, max_loss)
    new = {text: F.col("clean_text")}
    if n_chars:
        new[n_chars] = F.length("clean_text").cast(docs.schema[n_chars].dataType)
    row = F.struct(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
    # A filter on ``kept`` would be pushed below the steps of ``measure`` and work
    # them out anew for every word; exploding no row or one keeps it above them.
    return judged.select(F.explode(F.when(F.col("kept"), F.array(row))).alias("row")).select("row.*")
