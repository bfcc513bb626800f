"""Command-line entry for the jobs that take input and output locations.

Run with ``spark-submit affinity/cli.py <job> ...`` (or ``python -m affinity.cli``).
Each sub-command reads its inputs, runs the job on the cluster and writes its
outputs; summaries are logged.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import os
import sys

from pyspark.sql import functions as F

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

log = logging.getLogger("affinity")


def _graph(spark, a):
    from affinity.operators import graph as G
    from affinity.plans.graph import write_graph
    from affinity.plans.ingest import graph_from_lines
    from affinity.sources.files import read_line_files
    if a.input_format == "lines":
        rating_lines = read_line_files(spark, a.ratings)
        catalogue_lines = read_line_files(spark, a.catalogue)
        if a.quarantine:
            from affinity.operators import parsing as P
            P.invalid_rows(P.parse_rating_lines(rating_lines)).write.mode("overwrite").parquet(
                os.path.join(a.quarantine, "ratings"))
            P.invalid_rows(P.parse_movie_lines(catalogue_lines)).write.mode("overwrite").parquet(
                os.path.join(a.quarantine, "catalogue"))
        nodes, links = graph_from_lines(rating_lines, catalogue_lines, a.k, a.strict)
        for row in G.uncatalogued(nodes).toLocalIterator():  # at most k
            log.warning("linked movie %s has no valid catalogue line", row["movie_id"])
    else:
        nodes, links = G.graph_from_events(spark.read.parquet(a.ratings),
                                           spark.read.parquet(a.catalogue), a.k)
    log.info("graph document written to %s", write_graph(nodes, links, a.out))


def _edges(spark, a):
    from affinity.operators import graph as G
    from affinity.operators.cooccurrence import co_rating_weights
    from affinity.operators.ratings import user_movie_counts
    counts = user_movie_counts(spark.read.parquet(a.events))
    top = G.top_with_counts(counts, a.k)
    top.write.mode("overwrite").parquet(os.path.join(a.out, "top_movies"))
    co_rating_weights(counts, top, a.k).write.mode("overwrite").parquet(
        os.path.join(a.out, "pair_counts"))


def _merge_changes(spark, a):
    from affinity.plans.catalogue import merge_into_catalogue
    movies = spark.read.parquet(a.seed_catalogue) if a.seed_catalogue else None
    version = merge_into_catalogue(spark, a.store, spark.read.parquet(a.changes), movies)
    log.info("catalogue version %s written", version)


def _stream(spark, a):
    from affinity.operators.text import skip_pattern_list
    from affinity.schemas import MOVIE_CHANGES, RAW_LINES, RATING_EVENTS
    from affinity.sources.files import load_skip_pattern_files
    from affinity.streaming import catalogue as SC
    from affinity.streaming import events as SE
    from affinity.streaming import lines as SL
    from affinity.streaming import words as SW
    from affinity.streaming.runner import set_trigger_interval, stream_table
    set_trigger_interval(a.every)
    if a.job_name == "ingest-lines":
        SL.ingest_landing_folder(spark, a.input, a.out, a.checkpoint, a.max_files)
        return
    if a.job_name == "word-count":
        patterns = skip_pattern_list(load_skip_pattern_files(spark, *a.patterns.split(","))) \
            if a.patterns else []
        SW.word_counts(stream_table(spark, a.input, RAW_LINES, a.max_files), patterns,
                       a.out, a.checkpoint)
        return
    if a.job_name == "changes":
        SC.apply_change_stream(stream_table(spark, a.input, MOVIE_CHANGES, a.max_files),
                               spark.read.parquet(a.catalogue), a.out, a.checkpoint)
        return
    events = stream_table(spark, a.input, RATING_EVENTS, a.max_files)
    {"dedup": SE.dedup_events, "counts": SE.movie_counts,
     "hourly": SE.hourly_counts}[a.job_name](events, a.out, a.checkpoint)


def _dedup(spark, a):
    from affinity.plans.ratings import store_dedup_events
    store_dedup_events(spark, a.events, a.out)


def _split(spark, a):
    from affinity.operators.sampling import train_test_split
    from affinity.plans.modelling import store_split
    from affinity.schemas import RATING_EVENTS
    store_split(train_test_split(spark.read.schema(RATING_EVENTS).parquet(a.events), a.seed), a.out)


def _ingest(spark, a):
    from affinity.plans.ingest import ingest_files
    ingest_files(spark, a.ratings, a.catalogue, a.out, a.strict)


def _als(spark, a):
    from affinity.operators import parsing as P
    from affinity.operators import recommend as M
    from affinity.operators import sampling as S
    from affinity.plans.modelling import holdout_report
    from affinity.sources.files import read_line_files
    if a.input_format == "lines":
        parsed = P.parse_rating_lines(read_line_files(spark, a.ratings))
        if a.quarantine:
            P.invalid_rows(parsed).write.mode("overwrite").parquet(a.quarantine)
        split = S.assign_split(P.accepted(parsed, a.strict), a.seed)
    else:
        split = S.train_test_split(spark.read.parquet(a.ratings), a.seed)
    params = M.ALSParams(rank=a.rank, iterations=a.iterations, reg=a.reg,
                         user_blocks=a.user_blocks, item_blocks=a.item_blocks, seed=a.seed)
    print(holdout_report(split, params, a.model_out).first().asDict())


def _wordcount(spark, a):
    from affinity.operators import text as T
    from affinity.sources.files import read_line_files, write_counts
    lines = read_line_files(spark, a.text)
    patterns = []
    if a.patterns:
        from affinity.sources.files import load_skip_pattern_files
        patterns = T.skip_pattern_list(load_skip_pattern_files(spark, *a.patterns.split(",")))
    if a.mode == "split-space":
        counts = T.word_count_split_space(lines)
    elif a.mode == "tokens":
        counts = T.word_count_tokens(lines)
    else:
        counts, observed = T.word_count_with_total(lines, patterns, a.case_sensitive)
        write_counts(counts, a.out, a.style)
        log.info("input words: %s", observed.get["input_words"])
        print({"input_words": observed.get["input_words"]})
        return
    write_counts(counts, a.out, a.style)


def _kmeans(spark, a):
    from affinity.operators import clustering as C
    from affinity.plans.explore import write_clusters
    from affinity.schemas import FEATURE_COLUMNS
    cols = a.columns.split(",") if a.columns else FEATURE_COLUMNS
    data = C.clustering_input(spark.read.parquet(a.points), cols)
    fitted = C.kmeans_runs(data, k=a.k, runs=a.runs, seed=a.seed, partitions=a.partitions)
    centers = fitted.centers[fitted.best]
    write_clusters(C.assign_clusters(centers, fitted.points), C.cluster_centers(centers, fitted.points), a.out, a.run_id)
    fitted.report.show()


def _sample(spark, a):
    from affinity.operators.sampling import resample
    from affinity.plans.explore import store_sample
    store_sample(resample(spark.read.parquet(a.points), "point_id", a.n, a.seed),
                 a.out)


def _scatter(spark, a):
    from affinity.plans.explore import draw_stored_clusters, store_sample
    from affinity.schemas import FEATURE_COLUMNS
    store_sample(draw_stored_clusters(
        spark.read.parquet(a.points), a.clusters, a.run_id,
        a.columns.split(",") if a.columns else FEATURE_COLUMNS,
        a.n, [int(s) for s in a.seeds.split(",")]), a.out)


def _daily_counts(spark, a):
    from affinity.plans.incremental import merge_new_days
    day = dt.date.fromisoformat(a.day) if a.day else None
    merged = merge_new_days(spark, spark.read.parquet(a.events), a.store, day)
    log.info("%d arrival days merged", merged)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="affinity")
    sub = parser.add_subparsers(dest="job", required=True)

    g = sub.add_parser("graph", help="co-rating graph document of the top-k movies")
    g.add_argument("--ratings", required=True)
    g.add_argument("--catalogue", required=True)
    g.add_argument("--out", required=True)
    g.add_argument("--k", type=int, default=50)
    g.add_argument("--input-format", choices=["lines", "events"], default="lines")
    g.add_argument("--strict", action="store_true")
    g.add_argument("--quarantine", help="folder for invalid raw lines with their reasons")
    g.set_defaults(run=_graph)

    dd = sub.add_parser("dedup", help="store the rating log with each event once")
    dd.add_argument("--events", required=True)
    dd.add_argument("--out", required=True)
    dd.set_defaults(run=_dedup)

    sp = sub.add_parser("split", help="store the seeded train/test split partitioned by side")
    sp.add_argument("--events", required=True)
    sp.add_argument("--out", required=True)
    sp.add_argument("--seed", type=int, default=42)
    sp.set_defaults(run=_split)

    e = sub.add_parser("edges", help="top-k movie table and its co-rating edge table")
    e.add_argument("--events", required=True)
    e.add_argument("--out", required=True)
    e.add_argument("--k", type=int, default=1000)
    e.set_defaults(run=_edges)

    c = sub.add_parser("merge-changes", help="merge a change batch into the stored catalogue")
    c.add_argument("--store", required=True)
    c.add_argument("--changes", required=True)
    c.add_argument("--seed-catalogue")
    c.set_defaults(run=_merge_changes)

    t = sub.add_parser("stream", help="run a streaming job once over new input or continuously")
    t.add_argument("job_name", choices=["dedup", "counts", "hourly", "ingest-lines",
                                        "word-count", "changes"])
    t.add_argument("--input", required=True)
    t.add_argument("--out", required=True)
    t.add_argument("--checkpoint", required=True)
    t.add_argument("--patterns")
    t.add_argument("--catalogue")
    t.add_argument("--max-files", type=int)
    t.add_argument("--every", help='trigger interval such as "1 minute"; omit to run once')
    t.set_defaults(run=_stream)

    i = sub.add_parser("ingest", help="typed tables and quarantines from raw files")
    i.add_argument("--ratings", required=True)
    i.add_argument("--catalogue", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--strict", action="store_true")
    i.set_defaults(run=_ingest)

    m = sub.add_parser("als", help="split, fit ALS and report held-out RMSE")
    m.add_argument("--ratings", required=True)
    m.add_argument("--input-format", choices=["lines", "events"], default="lines")
    m.add_argument("--rank", type=int, default=10)
    m.add_argument("--iterations", type=int, default=20)
    m.add_argument("--reg", type=float, default=1.0)
    m.add_argument("--user-blocks", type=int, default=-1)
    m.add_argument("--item-blocks", type=int, default=-1)
    m.add_argument("--seed", type=int, default=42)
    m.add_argument("--strict", action="store_true")
    m.add_argument("--quarantine")
    m.add_argument("--model-out")
    m.set_defaults(run=_als)

    w = sub.add_parser("wordcount", help="normalised word counts as text part files")
    w.add_argument("--text", required=True)
    w.add_argument("--patterns")
    w.add_argument("--out", required=True)
    w.add_argument("--style", choices=["tsv", "tuple"], default="tsv")
    w.add_argument("--case-sensitive", action="store_true")
    w.add_argument("--mode", choices=["normalized", "tokens", "split-space"], default="normalized")
    w.set_defaults(run=_wordcount)

    k = sub.add_parser("kmeans", help="k-means labels and centres stored under a run id")
    k.add_argument("--points", required=True)
    k.add_argument("--out", required=True)
    k.add_argument("--run-id", required=True)
    k.add_argument("--k", type=int, default=10)
    k.add_argument("--runs", type=int, default=10)
    k.add_argument("--partitions", type=int, help="tasks to deal the points out to; by default, their size decides")
    k.add_argument("--seed", type=int, default=42)
    k.add_argument("--columns")
    k.set_defaults(run=_kmeans)

    s = sub.add_parser("sample", help="store a repeatable sample of points")
    s.add_argument("--points", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--n", type=int, default=1000)
    s.add_argument("--seed", type=int, default=42)
    s.set_defaults(run=_sample)

    r = sub.add_parser("scatter", help="scatterplot-matrix samples coloured by a stored clustering")
    r.add_argument("--points", required=True)
    r.add_argument("--clusters", required=True, help="folder that the kmeans job wrote")
    r.add_argument("--run-id", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--columns", help="features to draw, comma-separated; all by default")
    r.add_argument("--n", type=int, default=1000)
    r.add_argument("--seeds", default="42", help="one sample for each, comma-separated")
    r.set_defaults(run=_scatter)

    d = sub.add_parser("daily-counts", help="merge new arrival days into the stored counts")
    d.add_argument("--events", required=True)
    d.add_argument("--store", required=True)
    d.add_argument("--day", help="this day only; omit to merge every day not merged yet")
    d.set_defaults(run=_daily_counts)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    from affinity.session import build_session
    spark = build_session()
    args.run(spark, args)


if __name__ == "__main__":
    main()
