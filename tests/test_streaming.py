"""Streaming jobs over files landing in several batches, with a stop and restart.

The rows are made up for the test: copies, late redeliveries and a rating
that a redelivery drops.
"""

import datetime as dt
import os

import pytest


from affinity.operators import catalogue as CAT
from affinity.operators import text as T
from affinity.schemas import MOVIE_CHANGES, RAW_LINES, RATING_EVENTS
from affinity.streaming import catalogue as SC
from affinity.streaming import events as SE
from affinity.streaming import lines as SL
from affinity.streaming import words as SW
from helpers import normalized

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def epoch(t):
    return int((t - dt.datetime(1970, 1, 1)).total_seconds())


# (event_id, user, movie, rating, ts, received_at, source)
BATCHES = [
    [(1, 1, 7, 4.0, epoch(at(0)), at(0.1), "web"),
     (1, 1, 7, 4.0, epoch(at(0)), at(0.1), "web"),          # exact copy
     (2, 2, 7, None, epoch(at(0.5)), at(0.6), "ios"),
     (3, 1, 8, 3.0, epoch(at(0.7)), at(0.8), None),
     (3, 1, 8, 3.0, epoch(at(0.7)), at(0.9), None)],          # redelivery, same batch
    [(4, 3, 7, 5.0, epoch(at(1.2)), at(1.3), "web"),
     (2, 2, 7, 2.0, epoch(at(0.5)), at(2.0), "ios"),          # redelivery fills the rating
     (5, 3, 9, 1.0, epoch(at(-30)), at(1.5), "import")],      # more than a day late
    [(1, 1, 7, 4.0, epoch(at(0)), at(200), "web"),            # redelivery days later
     (6, 4, 8, 2.5, epoch(at(100)), at(100.2), "android")],
]


def land(spark, folder, rows, index):
    df = spark.createDataFrame(rows, RATING_EVENTS)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"b{index}"))


def all_rows():
    return [r for batch in BATCHES for r in batch]


def run_in_two_parts(spark, scratch, job):
    landing = os.path.join(scratch, "landing")
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for i, rows in enumerate(BATCHES[:2]):
        land(spark, landing, rows, i)
    stream = spark.readStream.schema(RATING_EVENTS).option("maxFilesPerTrigger", 1).parquet(
        landing + "/*")
    job(stream, out, cp)
    land(spark, landing, BATCHES[2], 2)
    stream = spark.readStream.schema(RATING_EVENTS).option("maxFilesPerTrigger", 1).parquet(
        landing + "/*")
    job(stream, out, cp)
    return out


def test_movie_counts_stream(spark, scratch):
    out = run_in_two_parts(spark, scratch, SE.movie_counts)
    got = {r.movie_id: (r.n_ratings, r.last_received_at)
           for r in SE.read_movie_counts(spark, out).collect()}
    assert got == {7: (3, at(200)), 8: (2, at(100.2)), 9: (1, at(1.5))}


def test_hourly_stream(spark, scratch):
    out = run_in_two_parts(spark, scratch, SE.hourly_counts)
    got = {(r.window_start, r.movie_id): (r.n_ratings, r.n_late)
           for r in SE.read_hourly_counts(spark, out).collect()}
    assert got == {(at(0), 7): (2, 0), (at(0), 8): (1, 0), (at(1), 7): (1, 0),
                   (at(100), 8): (1, 0)}
    late = spark.read.parquet(os.path.join(out, "late")).collect()
    assert [r.event_id for r in late] == [5]
    closed = spark.read.parquet(os.path.join(out, "final")).collect()
    assert {(r.window_start, r.movie_id) for r in closed} >= {(at(0), 7), (at(0), 8), (at(1), 7)}


def test_line_ingestion_from_landing_files(spark, scratch):
    landing = os.path.join(scratch, "files")
    os.makedirs(landing)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    with open(os.path.join(landing, "a.tsv"), "w") as f:
        f.write("1\t2\t3\t4\nbad line\n5 6 7 8\n")
    SL.ingest_landing_folder(spark, landing, out, cp, max_files_per_trigger=1)
    with open(os.path.join(landing, "b.tsv"), "w") as f:
        f.write("\n9 9 9 9\n")
    SL.ingest_landing_folder(spark, landing, out, cp, max_files_per_trigger=1)
    SL.ingest_landing_folder(spark, landing, out, cp, max_files_per_trigger=1)
    valid, rejected = SL.read_ingested(spark, out)
    assert sorted((r.file_name, r.line_no, r.user_id) for r in valid.collect()) == [
        ("a.tsv", 1, 1), ("a.tsv", 3, 5), ("b.tsv", 2, 9)]
    assert sorted((r.file_name, r.line_no, r.error) for r in rejected.collect()) == [
        ("a.tsv", 2, "field_count"), ("b.tsv", 1, "field_count")]


def test_word_count_stream_equals_batch(spark, scratch):
    lines = [("f1", 1, "The cat, the hat."), ("f1", 2, ""), ("f2", 1, "A cat\tsat")]
    landing = os.path.join(scratch, "text")
    for i, row in enumerate(lines):
        spark.createDataFrame([row], RAW_LINES).write.parquet(os.path.join(landing, f"p{i}"))
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    patterns = [r"\bthe\b", ","]
    stream = spark.readStream.schema(RAW_LINES).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
    SW.word_counts(stream, patterns, out, cp)
    got = {r.word: r.n for r in SW.read_word_counts(spark, out).collect()}
    expected = {r.word: r.n for r in T.word_count_normalized(
        spark.createDataFrame(lines, RAW_LINES), patterns).collect()}
    assert got == expected and got["cat"] == 2


def test_change_stream_out_of_order(spark, scratch):
    movies = spark.createDataFrame(
        [(1, "One", "", "", None, ["0"] * 19, at(-100)), (2, "Two", "", "", None, ["1"] * 19, at(-100))],
        "movie_id bigint, title string, release_date string, video_release_date string, url string, "
        "genre_flags array<string>, added_at timestamp_ntz")
    flags = ["0"] * 19
    changes = [
        [(11, 1, "upsert", at(5), "One v2", "", "", None, flags)],
        [(10, 1, "upsert", at(3), "One old", "", "", None, flags),      # older, arrives later
         (12, 2, "delete", at(4), None, None, None, None, None),
         (13, 3, "upsert", at(1), "Three", "x", "", "u", flags)],
        [(12, 2, "delete", at(4), None, None, None, None, None)],       # copy of a change
    ]
    landing = os.path.join(scratch, "changes")
    for i, rows in enumerate(changes):
        spark.createDataFrame(rows, MOVIE_CHANGES).write.parquet(os.path.join(landing, f"b{i}"))
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    stream = spark.readStream.schema(MOVIE_CHANGES).option("maxFilesPerTrigger", 1).parquet(
        landing + "/*")
    SC.apply_change_stream(stream, movies, out, cp)
    got = SC.read_catalogue(spark, out, movies)
    batch = CAT.apply_movie_changes(movies, spark.createDataFrame(
        [r for b in changes for r in b], MOVIE_CHANGES))
    assert normalized(got.collect()) == normalized(batch.collect())
    assert {r.movie_id: r.title for r in got.collect()} == {1: "One v2", 3: "Three"}
    again = CAT.catalogue_view(CAT.merge_changes(
        CAT.merge_changes(CAT.catalogue_state(movies), spark.createDataFrame(
            [r for b in changes for r in b], MOVIE_CHANGES)),
        spark.createDataFrame([r for b in reversed(changes) for r in b], MOVIE_CHANGES)))
    assert normalized(again.collect()) == normalized(batch.collect())


def test_stored_catalogue_merge_is_repeatable(spark, scratch):
    from affinity.plans.catalogue import merge_into_catalogue, read_catalogue
    movies = spark.createDataFrame(
        [(1, "One", "", "", None, ["0"] * 19, at(-100))],
        "movie_id bigint, title string, release_date string, video_release_date string, url string, "
        "genre_flags array<string>, added_at timestamp_ntz")
    changes = spark.createDataFrame(
        [(20, 1, "upsert", at(2), "One b", "", "", "u", ["1"] * 19),
         (21, 2, "upsert", at(3), "Two", "", "", None, ["0"] * 19)], MOVIE_CHANGES)
    store = os.path.join(scratch, "catalogue")
    assert merge_into_catalogue(spark, store, changes, movies) == 0
    first = normalized(read_catalogue(spark, store).collect())
    assert merge_into_catalogue(spark, store, changes) == 1
    assert normalized(read_catalogue(spark, store).collect()) == first
    assert {r[1] for r in first} == {"One b", "Two"}


def test_write_clusters_replaces_only_its_run(spark, scratch):
    from affinity.plans.explore import write_clusters
    out = os.path.join(scratch, "clusters")
    a = spark.createDataFrame([(1, 0), (2, 1)], "point_id bigint, cluster int")
    c = spark.createDataFrame([(0, [0.0]), (1, [1.0])], "cluster int, center array<double>")
    write_clusters(a, c, out, "r1")
    write_clusters(a.limit(1), c, out, "r2")
    write_clusters(a.limit(1), c, out, "r1")
    got = spark.read.parquet(os.path.join(out, "assignments")).groupBy("run_id").count().collect()
    assert sorted((r.run_id, r["count"]) for r in got) == [("r1", 1), ("r2", 1)]


def test_arrival_lag_against_brute_force(spark):
    from affinity.operators.ratings import rating_arrival_lag
    got = {r.source: r for r in rating_arrival_lag(spark.createDataFrame(all_rows(), RATING_EVENTS)).collect()}
    first = {}
    for event_id, _, _, _, ts, received, source in sorted(all_rows(), key=lambda r: r[5]):
        first.setdefault(event_id, (source, epoch(received) - ts))
    by_source = {}
    for source, lag in first.values():
        by_source.setdefault(source, []).append(lag)
    assert set(got) == set(by_source)
    for source, lags in by_source.items():
        r = got[source]
        assert r.n_events == len(lags) and r.lag_max == max(lags)
        assert r.n_over_24h == sum(lag > 86400 for lag in lags)
        assert r.lag_p50 in lags


def test_a_run_keeps_only_its_two_newest_versions(spark, scratch):
    out = run_in_two_parts(spark, scratch, SE.movie_counts)
    versions = sorted(n for n in os.listdir(out) if n.startswith("v="))
    # Each of the two runs removes its own older versions and leaves the rest alone.
    assert 2 <= len(versions) <= 4
    got = {r.movie_id: r.n_ratings for r in SE.read_movie_counts(spark, out).collect()}
    assert got == {7: 3, 8: 2, 9: 1}
