"""The daily-merged count table: repeatable batches and independence from batch cuts."""

import datetime as dt

from affinity.operators.ratings import movie_rating_counts
from affinity.plans import incremental as I
from affinity.schemas import RATING_EVENTS

D0 = dt.datetime(2025, 5, 1, 12)


def day(n, hours=0.0):
    return D0 + dt.timedelta(days=n, hours=hours)


# Made-up log: event 1 is redelivered two days later, event 3 is an exact copy.
ROWS = [
    (1, 1, 7, 4.0, 100, day(0), "web"),
    (2, 2, 7, 3.0, 200, day(0, 3), "ios"),
    (3, 1, 8, None, 300, day(1), None),
    (3, 1, 8, None, 300, day(1), None),
    (1, 1, 7, 4.0, 100, day(2), "web"),
    (4, 3, 8, 5.0, 50, day(2, 1), "web"),
]


def counts(spark, store):
    return {r.movie_id: (r.n_ratings, r.last_ts) for r in I.read_counts(spark, store).collect()}


def test_any_cut_into_batches_gives_the_same_counts(spark, scratch):
    events = spark.createDataFrame(ROWS, RATING_EVENTS)
    daily, late, once = scratch + "/daily", scratch + "/late", scratch + "/once"
    for n in range(3):
        assert I.merge_new_days(spark, events, daily, day(n).date()) == 1
    assert I.merge_new_days(spark, events, daily, day(1).date()) == 0
    assert I.merge_new_days(spark, events, late, day(2).date()) == 1
    assert I.merge_new_days(spark, events, late) == 2
    assert I.merge_new_days(spark, events, once) == 3
    want = {7: (2, 200), 8: (2, 300)}
    assert counts(spark, daily) == counts(spark, late) == counts(spark, once) == want
    assert {m: n for m, (n, _) in want.items()} == {
        r.movie_id: r.n_ratings for r in movie_rating_counts(events).collect()}


def test_an_unfinished_merge_is_not_read(spark, scratch):
    events = spark.createDataFrame(ROWS, RATING_EVENTS)
    I.merge_new_days(spark, events, scratch + "/s", day(0).date())
    left = spark.createDataFrame([(2, 7, 999, "broken", day(1).date())], I.COUNTED)
    left.write.mode("append").partitionBy("merge", "day").parquet(scratch + "/s/counted")
    I.merge_new_days(spark, events, scratch + "/s")
    assert counts(spark, scratch + "/s") == {7: (2, 200), 8: (2, 300)}
