"""The command-line jobs on small files the test writes."""

import json
import os

from affinity import cli
from test_graph_small import CATALOGUE, EXPECTED, RATINGS


# Files written by these tests hold made-up lines only.
def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")


def test_graph_and_wordcount_jobs(spark, scratch):
    write(os.path.join(scratch, "ratings", "u.data"), RATINGS)
    write(os.path.join(scratch, "items", "u.item"), CATALOGUE)
    out = os.path.join(scratch, "graph")
    cli.main(["graph", "--ratings", os.path.join(scratch, "ratings"),
              "--catalogue", os.path.join(scratch, "items"), "--out", out, "--k", "3"])
    part = [p for p in os.listdir(out) if p.startswith("part-")][0]
    assert json.loads(open(os.path.join(out, part)).read()) == EXPECTED

    write(os.path.join(scratch, "text", "a.txt"), ["a b  a ", " A,\tb.", "", "   "])
    write(os.path.join(scratch, "skip", "p.txt"), [",", r"\."])
    counts = os.path.join(scratch, "counts")
    cli.main(["wordcount", "--text", os.path.join(scratch, "text"),
              "--patterns", os.path.join(scratch, "skip"), "--out", counts])
    text = "".join(open(os.path.join(counts, p)).read()
                   for p in os.listdir(counts) if p.startswith("part-"))
    assert sorted(text.split("\n")[:-1]) == ["a\t3", "b\t2"]


def test_ingest_job(spark, scratch):
    write(os.path.join(scratch, "ratings", "u.data"), RATINGS + [" 1 2 3 4"])
    write(os.path.join(scratch, "items", "u.item"), CATALOGUE + CATALOGUE[:1])
    out = os.path.join(scratch, "out")
    cli.main(["ingest", "--ratings", os.path.join(scratch, "ratings"),
              "--catalogue", os.path.join(scratch, "items"), "--out", out])
    assert spark.read.parquet(os.path.join(out, "ratings")).count() == 10
    rejected = spark.read.parquet(os.path.join(out, "ratings_rejected")).collect()
    assert [(r.file_name, r.line_no, r.error) for r in rejected] == [("u.data", 11, "field_count")]
    conflicts = spark.read.parquet(os.path.join(out, "catalogue_id_conflicts")).collect()
    assert [(r.movie_id, r.n_lines, r.conflicting) for r in conflicts] == [(10, 2, False)]


def test_dedup_and_split_jobs(spark, data_root, scratch):
    events = os.path.join(data_root, "sf0.001", "rating_events.parquet")
    cli.main(["dedup", "--events", events, "--out", os.path.join(scratch, "dedup")])
    dedup = spark.read.parquet(os.path.join(scratch, "dedup"))
    assert dedup.count() == dedup.select("event_id").distinct().count()
    cli.main(["split", "--events", events, "--out", os.path.join(scratch, "split")])
    sides = {r.split for r in spark.read.parquet(os.path.join(scratch, "split")).select("split")
             .distinct().collect()}
    assert sides == {"train", "test"}
    assert {"split=test", "split=train"} <= set(os.listdir(os.path.join(scratch, "split")))
