"""Parsing and validating raw rating and catalogue lines.

Ratings: fields are separated by runs of white space (space, tab, VT, FF, CR,
LF); trailing white space is ignored, leading white space gives an empty
first field.  A good line has 4 fields: two signed 32-bit integers, a decimal
number and a signed 64-bit integer.

Catalogue: fields are the pieces between single "|" characters with trailing
empty fields dropped.  A good line has 24 fields and a signed 32-bit integer
first; the last 19 fields are the genre flags, kept exactly as written.

Each parser keeps one output row per input row, with ``error`` null on good
lines and a reason otherwise, so the same pass feeds the typed table and the
quarantine.  Everything is a native column expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.fields import (
    PIPE, WHITESPACE_RUN, field, once, parse_decimal_float, parse_int, parse_long, split_fields,
)
from affinity.operators.graph import check

RATING_FIELDS = 4
CATALOGUE_FIELDS = 24
GENRE_FLAGS = 19


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, user_id, movie_id, rating, ts, error) per input line.

    The split and all typed fields are built in one expression over a single
    evaluation of the split (see ``once``), so validity filters pushed down
    by the optimizer do not repeat the regex work per field.
    """
    def typed(f):
        u = parse_int(field(f, 0))
        m = parse_int(field(f, 1))
        r = parse_decimal_float(field(f, 2))
        t = parse_long(field(f, 3))
        return once(F.struct(u.alias("u"), m.alias("m"), r.alias("r"), t.alias("t")), lambda v: (
            F.when(F.size(f) != RATING_FIELDS, F.struct(
                *[F.lit(None).cast(c).alias(n) for n, c in RATING_TYPES], F.lit("field_count").alias("error")))
            .when(v["u"].isNull() | v["m"].isNull() | v["r"].isNull() | v["t"].isNull(), F.struct(
                *[F.lit(None).cast(c).alias(n) for n, c in RATING_TYPES], F.lit("bad_number").alias("error")))
            .otherwise(F.struct(v["u"].alias("user_id"), v["m"].alias("movie_id"),
                                v["r"].alias("rating"), v["t"].alias("ts"),
                                F.lit(None).cast("string").alias("error")))))

    parsed = once(split_fields(F.col("line"), WHITESPACE_RUN), typed)
    return lines.select("file_name", "line_no", parsed.alias("p")).select(
        "file_name", "line_no", "p.user_id", "p.movie_id", "p.rating", "p.ts", "p.error")


RATING_TYPES = [("user_id", "int"), ("movie_id", "int"), ("rating", "float"), ("ts", "bigint")]
MOVIE_TYPES = [("movie_id", "int"), ("title", "string"), ("release_date", "string"),
               ("video_release_date", "string"), ("url", "string"), ("genre_flags", "array<string>")]


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, movie_id, title, release_date, video_release_date, url,
    genre_flags, error) per input line, built over a single evaluation of the split."""
    def typed(f):
        def bad(reason):
            return F.struct(*[F.lit(None).cast(c).alias(n) for n, c in MOVIE_TYPES],
                            F.lit(reason).alias("error"))
        return once(parse_int(field(f, 0)), lambda movie_id: (
            F.when(F.size(f) != CATALOGUE_FIELDS, bad("field_count"))
            .when(movie_id.isNull(), bad("bad_id"))
            .otherwise(F.struct(
                movie_id.alias("movie_id"), field(f, 1).alias("title"),
                field(f, 2).alias("release_date"), field(f, 3).alias("video_release_date"),
                field(f, 4).alias("url"),
                F.slice(f, CATALOGUE_FIELDS - GENRE_FLAGS + 1, GENRE_FLAGS).alias("genre_flags"),
                F.lit(None).cast("string").alias("error")))))

    parsed = once(split_fields(F.col("line"), PIPE), typed)
    return lines.select("file_name", "line_no", parsed.alias("p")).select(
        "file_name", "line_no", *[f"p.{n}" for n, _ in MOVIE_TYPES], "p.error")


def strict(parsed: DataFrame) -> DataFrame:
    """Pass parsed rows through, failing the job at the first invalid line."""
    message = F.concat(F.lit("invalid line "), F.col("file_name"), F.lit(":"),
                       F.col("line_no").cast("string"), F.lit(" ("), F.col("error"), F.lit(")"))
    return parsed.where(check(F.col("error").isNull(), message))


def accepted(parsed: DataFrame, strict_mode: bool = False) -> DataFrame:
    """The typed rows a loader passes on, without the ``error`` column.

    Strict mode fails on the first invalid line; otherwise invalid lines are
    dropped (and reported through ``invalid_rows``).  The two filters are
    never combined: the optimizer could let ``error IS NULL`` short-circuit
    the failing check.
    """
    kept = strict(parsed) if strict_mode else parsed.where(F.col("error").isNull())
    return kept.drop("error")


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).drop("error")


def invalid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("file_name", "line_no", "error")


def rating_line_errors(parsed: DataFrame) -> DataFrame:
    """(file_name, error, n_lines, first_line_no, n_file_lines) per file and reason.

    One grouping by (file, reason) with partial aggregation, joined to the
    per-file totals; a file's rows are never gathered in one place.
    """
    per_reason = parsed.groupBy("file_name", "error").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no"))
    totals = per_reason.groupBy("file_name").agg(F.sum("n_lines").alias("n_file_lines"))
    return per_reason.where(F.col("error").isNotNull()).join(totals, "file_name").select(
        "file_name", "error", "n_lines", "first_line_no", "n_file_lines")


VERSION_COLUMNS = ["title", "release_date", "video_release_date", "url", "genre_flags"]


def catalogue_id_conflicts(parsed_movies: DataFrame) -> DataFrame:
    """(movie_id, n_lines, n_versions, conflicting) for ids on two or more valid lines."""
    good = valid_rows(parsed_movies)
    versions = good.groupBy("movie_id", *VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("movie_id").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"))
    return per_id.where(F.col("n_lines") > 1).select(
        "movie_id", "n_lines", "n_versions", (F.col("n_versions") > 1).alias("conflicting"))


def catalogue_versions(good: DataFrame) -> DataFrame:
    """One catalogue row per movie id of accepted lines, identical repeats merged.

    ``n_lines`` counts an id's lines.  Ids listed with two different versions carry
    ``n_versions`` > 1; the graph job fails when such an id is among its nodes.
    """
    versions = good.groupBy("movie_id", *VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("movie_id").agg(
        F.first(F.struct(*VERSION_COLUMNS)).alias("v"),
        F.count(F.lit(1)).alias("n_versions"), F.sum("n").alias("n_lines"),
    ).select("movie_id", *[F.col(f"v.{c}").alias(c) for c in VERSION_COLUMNS], "n_versions", "n_lines")


def catalogue_export_diff(parsed_movies: DataFrame, movies: DataFrame) -> DataFrame:
    """(movie_id, status, n_lines, changed_fields) for ids that a load of the export would touch.

    The first status that applies: "conflict" (valid lines disagree), "added",
    "missing" (on no valid line) or "changed", which lists the differing columns.
    A null url equals an empty one, as a text export cannot tell them apart.
    """
    export = catalogue_versions(valid_rows(parsed_movies)).withColumn("movie_id", F.col("movie_id").cast("bigint"))
    stored = movies.select("movie_id", F.struct(
        *[F.coalesce(c, F.lit("")).alias(c) if c == "url" else F.col(c) for c in VERSION_COLUMNS]).alias("old"))
    changed = F.filter(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in VERSION_COLUMNS]),
        lambda name: name.isNotNull())
    status = (F.when(F.col("n_versions") > 1, "conflict").when(F.col("old").isNull(), "added")
              .when(F.col("n_versions").isNull(), "missing").when(F.size("changed") > 0, "changed"))
    return export.join(stored, "movie_id", "full_outer").withColumn("changed", changed).select(
        "movie_id", status.alias("status"), F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(status == "changed", F.col("changed")).otherwise(
            F.array().cast("array<string>")).alias("changed_fields")).where(F.col("status").isNotNull())


def skip_pattern_counts(patterns: DataFrame) -> DataFrame:
    """(pattern, n_lines, n_files) per distinct pattern string, empty one included."""
    per_file = patterns.groupBy("pattern", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("pattern").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files"))
