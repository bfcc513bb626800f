"""Schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("ts", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("video_release_date", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("genre_flags", T.ArrayType(T.StringType())),
    T.StructField("added_at", T.TimestampNTZType()),
])

MOVIE_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("video_release_date", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("genre_flags", T.ArrayType(T.StringType())),
])

# Raw text files as (file, 1-based line number, line): ratings, catalogue and reviews.
RAW_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SKIP_PATTERNS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("pattern", T.StringType()),
])

FEATURE_COLUMNS = ["f0", "f1", "f2", "f3", "f4", "f5"]

FEATURE_POINTS = T.StructType(
    [T.StructField("point_id", T.LongType()), T.StructField("recorded_at", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
)

TABLE_SCHEMAS = {
    "rating_events": RATING_EVENTS,
    "movies": MOVIES,
    "movie_changes": MOVIE_CHANGES,
    "rating_lines": RAW_LINES,
    "movie_lines": RAW_LINES,
    "text_lines": RAW_LINES,
    "skip_patterns": SKIP_PATTERNS,
    "feature_points": FEATURE_POINTS,
}
