"""The co-rating graph: the k most-rated movies linked by shared raters.

Nodes are the top movies that have a catalogue row, numbered from 0 in
ascending movie id; a link joins two nodes with their co-rating weight.  A top
movie without a catalogue row is left out if it has no link.  If it has one, the
job fails, or with ``keep_uncatalogued`` the movie is a node without name and
group (raw catalogue files often lack a few lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.fields import primary_genre
from affinity.functions.frames import bounded_broadcast
from affinity.operators.cooccurrence import co_rating_weights
from affinity.operators.ratings import rank_top, user_movie_counts


def check(ok: Column, message: Column) -> Column:
    """A filter predicate that is true when ``ok`` holds and fails the job otherwise.

    Used inside ``where`` so the optimizer cannot prune the check away.
    """
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))


def top_with_counts(counts: DataFrame, k: int) -> DataFrame:
    """(rank, movie_id, n_ratings) from (user_id, movie_id, n) counts."""
    per_movie = counts.groupBy("movie_id").agg(F.sum("n").alias("n_ratings"))
    return rank_top(per_movie, k)


def top_item_details(catalogue: DataFrame, top: DataFrame, k: int) -> DataFrame:
    """Catalogue rows of the top movies (a semi join on the k-row ``top`` table)."""
    return catalogue.join(bounded_broadcast(top.select("movie_id"), k), "movie_id", "left_semi")


def graph_nodes(top: DataFrame, catalogue: DataFrame, k: int) -> DataFrame:
    """(node_index, id, name, group, n_ratings) for top movies with a catalogue row.

    ``catalogue`` is (movie_id, title, genre_flags[, n_versions]); a top movie
    with two catalogue rows, or one row built from conflicting versions, fails
    the job.  The join broadcasts ``top``, which holds at most k rows.
    """
    rows = catalogue.join(bounded_broadcast(top.select("movie_id", "n_ratings"), k), "movie_id")
    per_id = Window.partitionBy("movie_id")
    copies = F.count(F.lit(1)).over(per_id)
    if "n_versions" in catalogue.columns:
        copies = copies * F.col("n_versions")
    rows = rows.withColumn("copies", copies).where(check(
        F.col("copies") == 1,
        F.concat(F.lit("catalogue holds conflicting rows for top movie "),
                 F.col("movie_id").cast("string")),
    ))
    return rows.select(
        (F.row_number().over(Window.orderBy("movie_id")) - 1).cast("int").alias("node_index"),
        F.col("movie_id").alias("id"),
        F.col("title").alias("name"),
        primary_genre(F.col("genre_flags")).alias("group"),
        "n_ratings",
    )


def add_uncatalogued(nodes: DataFrame, weights: DataFrame, top: DataFrame, k: int) -> DataFrame:
    """``nodes`` and the linked movies that are missing there, numbered anew.

    The added nodes have a null name and group.  All tables hold at most k rows
    but ``weights``, which the ends of its links are drawn from.
    """
    linked = weights.select(F.explode(F.array("movie_a", "movie_b")).alias("id")).distinct()
    missing = linked.join(bounded_broadcast(nodes.select("id"), k), "id", "left_anti").join(
        bounded_broadcast(top.select(F.col("movie_id").alias("id"), "n_ratings"), k), "id")
    bare = missing.select("id", F.lit(None).cast("string").alias("name"),
                          F.lit(None).cast("int").alias("group"), "n_ratings")
    return nodes.drop("node_index").unionByName(bare).select(
        (F.row_number().over(Window.orderBy("id")) - 1).cast("int").alias("node_index"),
        "id", "name", "group", "n_ratings")


def uncatalogued(nodes: DataFrame) -> DataFrame:
    """(movie_id, n_ratings) of the nodes that have no catalogue row."""
    return nodes.where(F.col("name").isNull() & F.col("group").isNull()).select(
        F.col("id").alias("movie_id"), "n_ratings")


def graph_links(weights: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """Links between node positions; fails naming a linked movie that has no node."""
    s = nodes.select(F.col("id").alias("movie_a"), F.col("node_index").alias("source"),
                     F.col("name").alias("source_name"), F.col("group").alias("source_group"))
    t = nodes.select(F.col("id").alias("movie_b"), F.col("node_index").alias("target"),
                     F.col("name").alias("target_name"), F.col("group").alias("target_group"))
    linked = weights.join(bounded_broadcast(s, k), "movie_a", "left").join(
        bounded_broadcast(t, k), "movie_b", "left")
    missing = F.when(F.col("source").isNull(), F.col("movie_a")).otherwise(F.col("movie_b"))
    linked = linked.where(check(
        F.col("source").isNotNull() & F.col("target").isNotNull(),
        F.concat(F.lit("linked top movie missing from the catalogue: "), missing.cast("string")),
    ))
    return linked.select(
        "source", "target", F.col("weight").alias("value"),
        F.col("movie_a").alias("source_id"), F.col("movie_b").alias("target_id"),
        "source_name", "target_name", "source_group", "target_group",
    )


def checked_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes``, evaluated together with the link check.

    The nodes are filtered on a scalar subquery over the links (whose own
    filter fails on a linked movie without a catalogue row); a filter cannot
    be pruned, so reading the nodes always runs the check.
    """
    checked = links.agg((F.count(F.lit(1)) >= 0).alias("ok"))
    return nodes.where(checked.scalar())


def co_rating_graph(counts: DataFrame, catalogue: DataFrame, k: int = 50,
                    keep_uncatalogued: bool = False) -> tuple[DataFrame, DataFrame]:
    """(nodes, links) of the top-k co-rating graph from (user_id, movie_id, n) counts."""
    # The joins on movie_id infer this filter on one branch only; stating it
    # for both keeps the two uses of ``counts`` identical, so the shuffle
    # that builds them runs once and is reused.
    counts = counts.where(F.col("movie_id").isNotNull())
    top = top_with_counts(counts, k)
    weights = co_rating_weights(counts, top, k)
    nodes = graph_nodes(top, catalogue, k)
    if keep_uncatalogued:
        nodes = add_uncatalogued(nodes, weights, top, k)
    return nodes, graph_links(weights, nodes, k)


def graph_from_events(events: DataFrame, movies: DataFrame, k: int = 50
                      ) -> tuple[DataFrame, DataFrame]:
    """The graph of a rating log, where each distinct event is one rating."""
    return co_rating_graph(
        user_movie_counts(events), movies.select("movie_id", "title", "genre_flags"), k)


NODE = "struct<id:bigint,name:string,group:int>"
LINK = "struct<source:int,target:int,value:bigint>"


def graph_document(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """One row, ``doc``: compact JSON {"nodes": [...], "links": [...]} for the viewer.

    Nodes are ordered by id and links by (source, target).  Both lists are
    gathered by one aggregation over the union of node and link rows (no
    subqueries); they hold at most k and k(k-1)/2 entries, so the single
    document is bounded by k.
    """
    node_rows = nodes.select(
        F.struct(F.col("id").cast("bigint").alias("id"), "name", "group").alias("node"),
        F.lit(None).cast(LINK).alias("link"))
    link_rows = links.select(
        F.lit(None).cast(NODE).alias("node"),
        F.struct("source", "target", "value").cast(LINK).alias("link"))
    lists = node_rows.unionByName(link_rows).agg(
        F.sort_array(F.collect_list("node")).alias("nodes"),
        F.sort_array(F.collect_list("link")).alias("links"))
    return lists.select(F.to_json(F.struct(
        F.transform("nodes", lambda x: F.struct(
            x["name"].alias("name"), x["id"].alias("id"), x["group"].alias("group"))).alias("nodes"),
        F.col("links").alias("links"),
    )).alias("doc"))


def movie_neighbors(weights: DataFrame) -> DataFrame:
    """(movie_id, neighbor_id, weight, n_partners): each movie's strongest partner.

    Ties go to the lower partner id; ``weights`` is the bounded top-k edge table.
    """
    both = weights.select(
        F.col("movie_a").alias("movie_id"), F.col("movie_b").alias("other"), "weight"
    ).unionByName(weights.select(
        F.col("movie_b").alias("movie_id"), F.col("movie_a").alias("other"), "weight"))
    best = both.groupBy("movie_id").agg(
        F.max(F.struct("weight", (-F.col("other")).alias("neg_other"))).alias("best"),
        F.count(F.lit(1)).cast("int").alias("n_partners"),
    )
    return best.select(
        "movie_id", (-F.col("best.neg_other")).alias("neighbor_id"),
        F.col("best.weight").alias("weight"), "n_partners")


def genre_co_rating(counts: DataFrame, catalogue: DataFrame, n_genres: int = 19) -> DataFrame:
    """(genre_a, genre_b, weight, n_users): the co-rating graph at primary-genre level.

    Each catalogued movie maps to its primary genre (-1 when it has none);
    ``weight`` of genres a < b is the sum over users of their rating counts
    of a times those of b, and ``n_users`` counts users who rated both.  The
    catalogue side is one row per movie and left to adaptive execution; the
    pair weights come from the same Gram fold as the movie graph, over the
    n_genres + 1 genre ids.
    """
    genres = catalogue.select("movie_id", primary_genre(F.col("genre_flags")).alias("genre"))
    per_genre = counts.join(genres, "movie_id").groupBy("user_id", "genre").agg(
        F.sum("n").alias("n")).select("user_id", F.col("genre").cast("bigint").alias("movie_id"), "n")
    spark = counts.sparkSession
    all_genres = spark.range(-1, n_genres).select(F.col("id").alias("movie_id"))
    weights = co_rating_weights(per_genre, all_genres, n_genres + 1)
    return weights.select(F.col("movie_a").cast("int").alias("genre_a"),
                          F.col("movie_b").cast("int").alias("genre_b"), "weight", "n_users")
