"""Rating-log operators: de-duplication, counts, rankings and summaries.

The log is delivered at least once: an event can appear several times, as an
exact copy or as a later redelivery with the same ``event_id`` and payload.
A *rating* is therefore one distinct ``event_id``.  Repeat ratings of a movie
by one user are different events and each counts.

Skew: one movie (or user) may hold a large share of all rows.  Counting is
therefore done in two levels -- first per event or per (user, movie), where
keys are spread evenly, then per movie or user with partial (map-side)
aggregation, which collapses a hot key to one row per task before the shuffle.
No operator here shuffles raw rows on a single hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.fields import primary_genre

N_GENRES = 19


# Columns every delivery of an event carries unchanged.
STABLE_PAYLOAD = {"user_id", "movie_id", "ts"}


def distinct_events(events: DataFrame, *payload: str) -> DataFrame:
    """One row per event_id with the given payload columns.

    An event's payload is that of its earliest delivery.  User, movie and
    event time are the same in every delivery, so when only those are asked
    for a plain ``distinct`` suffices; nullable columns (rating, source) may
    have been filled in or dropped by a redelivery, so they are taken from the
    first delivery with ``min_by``.  Either way the shuffle is keyed on the
    event id, which spreads evenly.
    """
    # Nearly every event is delivered once, so tasks would fill their memory with groups
    # of one row before the shuffle.  Dealt out first, only rows of one partition are held.
    dealt = events.select("event_id", *payload, *({"received_at"} if set(payload) - STABLE_PAYLOAD else ())).repartition("event_id")
    if set(payload) <= STABLE_PAYLOAD:
        return dealt.distinct()
    # Column by column: values of fixed width keep the aggregation on hashes, unsorted.
    return dealt.groupBy("event_id").agg(*[
        (F.first(c) if c in STABLE_PAYLOAD else F.min_by(c, "received_at")).alias(c) for c in payload])


def dedup_rating_events(events: DataFrame) -> DataFrame:
    """One row per event: its first delivery's payload, first arrival and delivery count."""
    payload = ["user_id", "movie_id", "rating", "ts", "source"]
    return (
        # Dealing the rows out first leaves one sort, not one on either side of the shuffle.
        events.repartition("event_id").groupBy("event_id")
        .agg(
            F.min_by(F.struct(*payload), F.col("received_at")).alias("p"),
            F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).cast("int").alias("n_deliveries"),
        )
        .select("event_id", *[F.col(f"p.{c}").alias(c) for c in payload[:4]],
                "received_at", F.col("p.source").alias("source"), "n_deliveries")
    )


def user_movie_counts(events: DataFrame) -> DataFrame:
    """(user_id, movie_id, n): distinct events per user and movie.

    This is the shared base of the popularity, basket and co-rating jobs.  A
    hot user or movie never meets a single-key shuffle here: the shuffle keys
    are (event, user, movie) and then (user, movie).
    """
    # movie_id is never null in the log; stating it keeps every consumer's
    # plan identical (joins on movie_id infer the same filter), so the
    # de-duplicating shuffle is computed once and reused.
    rated = events.where(F.col("movie_id").isNotNull())
    return (
        distinct_events(rated, "user_id", "movie_id")
        .groupBy("user_id", "movie_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def movie_rating_counts(events: DataFrame) -> DataFrame:
    """(movie_id, n_ratings, n_users) for every rated movie, catalogued or not."""
    return (
        user_movie_counts(events)
        .groupBy("movie_id")
        .agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"))
    )


def movie_event_counts(events: DataFrame) -> DataFrame:
    """(movie_id, n_ratings): distinct events per movie, partial-aggregated per task."""
    return (
        distinct_events(events, "movie_id")
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
    )


def top_movies(events: DataFrame, k: int = 50) -> DataFrame:
    """(rank, movie_id, n_ratings): the k most-rated movies, ties to the lower id."""
    return rank_top(movie_event_counts(events), k)


def rank_top(counts: DataFrame, k: int) -> DataFrame:
    """Rank a (movie_id, n_ratings) table and keep the first k.

    ``orderBy`` followed by ``limit`` plans as TakeOrderedAndProject, a per-task
    top-k merged on one task, so no full sort of the counts takes place.  The
    ranking window then runs over at most k rows.
    """
    top = counts.select("movie_id", "n_ratings").orderBy(
        F.desc("n_ratings"), F.asc("movie_id")).limit(k)
    order = Window.orderBy(F.desc("n_ratings"), F.asc("movie_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "movie_id", "n_ratings"
    )


def ratings_summary(events: DataFrame) -> DataFrame:
    """One row: rows, distinct ratings, users, movies and null-rating events."""
    per_event = events.groupBy("event_id").agg(
        F.first("user_id").alias("user_id"),
        F.first("movie_id").alias("movie_id"),
        F.count(F.lit(1)).alias("rows"),
        F.min_by(F.col("rating").isNull().cast("int"), F.col("received_at")).alias("null_rating"),
    )
    per_user_movie = per_event.groupBy("user_id", "movie_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.sum("null_rating").alias("null_events"),
    )
    # One aggregation: the two distinct counts are expanded over the
    # (user, movie) table, which is already far smaller than the log.
    return per_user_movie.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.coalesce(F.sum("null_events"), F.lit(0)).cast("bigint").alias("n_null_ratings"),
    )


def user_baskets(events: DataFrame) -> DataFrame:
    """(user_id, movie_ids, n_ratings, n_movies): each user's rated movies.

    The list repeats a movie once per distinct event.  It is gathered from the
    (user, movie, n) counts, so a user's group holds at most one entry per
    catalogue movie however many events they produced.
    """
    entries = user_movie_counts(events)
    grouped = entries.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("movie_id", "n"))).alias("entries"),
        F.sum("n").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
    )
    return grouped.select(
        "user_id",
        F.flatten(F.transform("entries", lambda e: F.array_repeat(e["movie_id"], e["n"].cast("int"))))
        .alias("movie_ids"),
        "n_ratings",
        "n_movies",
    )


def rating_value_profile(events: DataFrame) -> DataFrame:
    """(source, rating, n): distinct events per client and stored rating value."""
    return (
        distinct_events(events, "source", "rating")
        .groupBy("source", "rating")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def orphan_rated_movies(events: DataFrame, movies: DataFrame) -> DataFrame:
    """(movie_id, n_ratings, first_ts, last_ts) for rated movies missing from the catalogue.

    Ratings are counted first, so that the catalogue meets one row per movie and
    a blockbuster's ratings never gather in one task.
    """
    per_event = events.groupBy("event_id", "movie_id").agg(
        F.min("ts").alias("ts_min"), F.max("ts").alias("ts_max")
    )
    per_movie = per_event.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min("ts_min").alias("first_ts"),
        F.max("ts_max").alias("last_ts"),
    )
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")


def latest_user_movie_rating(events: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: their latest non-null rating event.

    ``max_by`` over a (ts, event_id) struct picks the latest event inside a
    partial aggregation, so no window sorts whole (user, movie) groups.
    """
    rated = distinct_events(events, "user_id", "movie_id", "rating", "ts").where(
        F.col("rating").isNotNull()
    )
    latest = rated.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "event_id", "rating")).alias("last"),
        F.count(F.lit(1)).cast("int").alias("n_events"),
    )
    return latest.select(
        "user_id", "movie_id",
        F.col("last.rating").alias("rating"),
        F.col("last.ts").alias("ts"),
        F.col("last.event_id").alias("event_id"),
        "n_events",
    )


def genre_rating_counts(events: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre, n_movies, n_ratings, n_primary_ratings) for genres -1..18.

    Ratings are first counted per movie (two-level, skew-safe), joined to the
    catalogue, and only then spread over genre flags, so the explode touches
    one row per movie rather than one per rating.
    """
    per_movie = movie_event_counts(events)
    catalogue = movies.select(
        "movie_id",
        F.col("genre_flags"),
        primary_genre(F.col("genre_flags")).alias("primary"),
    )
    joined = catalogue.join(per_movie, "movie_id", "left").fillna(0, subset=["n_ratings"])
    genres = F.when(
        F.array_contains("genre_flags", "1"),
        F.filter(F.sequence(F.lit(0), F.lit(N_GENRES - 1)),
                 lambda g: F.get(F.col("genre_flags"), g) == "1"),
    ).otherwise(F.array(F.lit(-1)))
    per_flag = joined.select(
        F.explode(genres).alias("genre"),
        "n_ratings",
        "primary",
    ).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum(F.when(F.col("primary") == F.col("genre"), F.col("n_ratings")).otherwise(0))
        .alias("n_primary_ratings"),
    )
    spark = events.sparkSession
    all_genres = spark.range(-1, N_GENRES).select(F.col("id").cast("int").alias("genre"))
    return all_genres.join(per_flag, "genre", "left").select(
        "genre",
        F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"),
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        F.coalesce("n_primary_ratings", F.lit(0)).cast("bigint").alias("n_primary_ratings"),
    )


def rating_arrival_lag(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(source, n_events, n_over_1h, n_over_24h, lag_p50, lag_p99, lag_max) per client.

    The lag of an event is the time from its event time (``ts``) to its first
    delivery, in whole seconds (fractions truncated).  It shows how much lateness a streaming count must
    allow for each client.  Percentiles are Greenwald-Khanna estimates with
    rank error at most n / ``accuracy``; counts and the maximum are exact.
    """
    first = events.groupBy("event_id").agg(
        F.min_by(F.struct("source", "ts"), F.col("received_at")).alias("p"),
        F.min("received_at").alias("received_at"))
    lag = first.select(
        F.col("p.source").alias("source"),
        (F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
         - F.col("p.ts")).alias("lag"))
    return lag.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("lag") > 3600, 1)).alias("n_over_1h"),
        F.count(F.when(F.col("lag") > 86400, 1)).alias("n_over_24h"),
        F.percentile_approx("lag", 0.5, accuracy).alias("lag_p50"),
        F.percentile_approx("lag", 0.99, accuracy).alias("lag_p99"),
        F.max("lag").alias("lag_max"),
    )


def delivery_conflicts(events: DataFrame) -> DataFrame:
    """(event_id, n_deliveries, n_versions, rating_differs, source_differs) for events
    whose deliveries do not all carry the same payload.

    A data-quality check on the at-least-once log: deliveries of one event
    should be identical apart from ``received_at``.  All deliveries of an event
    meet in one task after a single shuffle.  They are counted per payload
    version, then per source, then per event, so that no step holds more of an
    event than one row of counts for each of its versions.
    """
    payload = ["user_id", "movie_id", "rating", "ts", "source"]
    versions = events.select("event_id", *payload).repartition("event_id").groupBy("event_id", *payload).agg(
        F.count(F.lit(1)).alias("n"))
    sources = versions.groupBy("event_id", "source").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"), F.count("rating").alias("rated"),
        F.min("rating").alias("low"), F.max("rating").alias("high"))
    per_event = sources.groupBy("event_id").agg(
        F.sum("n").alias("n_deliveries"), F.sum("versions").alias("n_versions"), F.sum("rated").alias("rated"),
        F.min("low").alias("low"), F.max("high").alias("high"), F.count(F.lit(1)).alias("n_sources"))
    return per_event.where(F.col("n_versions") > 1).select(
        "event_id", "n_deliveries", "n_versions",
        ((F.col("rated") > 0) & ((F.col("rated") < F.col("n_versions")) | (F.col("low") < F.col("high"))))
        .alias("rating_differs"),
        (F.col("n_sources") > 1).alias("source_differs"))
