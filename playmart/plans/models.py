"""Learned models over listening behaviour: segments, recommendations, churn, artist rank.

Features are per-user aggregations computed by Spark; models are Spark ML
estimators trained on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import checkpoint_root
from playmart.functions import clean_name
from playmart.operators.overlaps import shared_members
from playmart.operators.pagerank import pagerank
from playmart.operators.restarted_ranks import restarted_ranks
from playmart.plans.reports import song_transitions
from playmart.plans.star import song_lookup

# ---------------------------------------------------------------- artist rank


def _artist_transitions(listens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Artists in any session-to-session song transition, and the weighted edges between different ones."""
    # Artist-level transitions, self ones included, computed once and checkpointed:
    # the nodes, the edges and every iteration read them.
    checkpoint_root(listens.sparkSession)
    pairs = (song_transitions(listens)
             .groupBy(F.col("from_artist").alias("src"), F.col("to_artist").alias("dst"))
             .agg(F.sum("count").cast("double").alias("weight"))
             .checkpoint())
    nodes = (pairs.select(F.col("src").alias("node"))
             .unionByName(pairs.select(F.col("dst").alias("node"))).distinct())
    return nodes, pairs.where(F.col("src") != F.col("dst"))


def artist_transition_rank(listens: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of artists over session-to-session song transitions, taken at artist level."""
    nodes, edges = _artist_transitions(listens)
    ranks = pagerank(edges, nodes, damping=damping)
    return ranks.select(F.col("node").alias("artist"), "rank")


def artists_to_try(listens: DataFrame, k: int = 10) -> DataFrame:
    """For each listener, the ``k`` artists that listening sessions most often lead to from the artists they already play."""
    nodes, edges = _artist_transitions(listens)
    own = (listens.where(F.col("user_id").isNotNull()).select("user_id", F.col("artist").alias("node")).distinct()
           .join(nodes, "node", "left_semi"))
    return restarted_ranks(edges, own, k).select("user_id", "position", F.col("node").alias("artist"), "rank")


def related_artists(listens: DataFrame, k: int = 10) -> DataFrame:
    """For each artist, the ``k`` others whose listeners overlap most with its own: those of both, out of those of either."""
    audience = listens.select(F.col("user_id").alias("member"), F.col("artist").alias("set")).dropna().distinct()
    shared = F.col("shared")
    pairs = shared_members(audience, closest=k).withColumn("similarity", shared / (F.col("size") + F.col("other_size") - shared))
    order = Window.partitionBy("set").orderBy(F.desc("similarity"), "other")
    return (pairs.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select(F.col("set").alias("artist"), "position", F.col("other").alias("related_artist"), "similarity", shared.alias("shared_listeners")))


# ---------------------------------------------------------------- segments

SEGMENT_PAGES = ("NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
                 "Error", "Help", "Settings", "Upgrade", "Downgrade", "Home", "Logout")


def _page_rates(page_views: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Per user: page views, sessions, active days and the share of views of each page."""
    # Sessions are grouped first and their days carried along, so no row is multiplied for a distinct count.
    per_session = (page_views.where(F.col("user_id").isNotNull())
                   .groupBy("user_id", "session_id")
                   .agg(F.count(F.lit(1)).alias("views"), F.collect_set(F.to_date("ts")).alias("days"),
                        *[F.count(F.when(F.col("page") == p, 1)).alias(f"n_{i}") for i, p in enumerate(pages)]))
    counts = (per_session.groupBy("user_id")
              .agg(F.sum("views").alias("views"), F.count("session_id").alias("sessions"),
                   F.size(F.array_distinct(F.flatten(F.collect_set("days")))).alias("active_days"),
                   *[F.sum(f"n_{i}").alias(f"n_{i}") for i in range(len(pages))]))
    return counts.select("user_id", "views", "sessions", "active_days",
                         *[(F.col(f"n_{i}") / F.col("views")).alias(f"rate_{i}") for i in range(len(pages))])


def listener_features(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """What tells listeners apart: how much, how varied and when they play, and which pages they view.

    Plays are counted per song, then per artist, then per user, so distinct songs and artists are plain counts; hours of the day are bits of a number.
    """
    songs = (listens.where(F.col("user_id").isNotNull())
             .groupBy("user_id", "artist", "song")
             .agg(F.count(F.lit(1)).alias("plays"), F.sum("duration").alias("seconds"), F.count(F.when(F.col("level") == "paid", 1)).alias("paid"),
                  F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour("ts"))).alias("hours")))
    artists = (songs.groupBy("user_id", "artist")
               .agg(F.count("song").alias("songs"), *[F.sum(c).alias(c) for c in ("plays", "seconds", "paid")], F.bit_or("hours").alias("hours")))
    plays = (artists.groupBy("user_id")
             .agg(F.sum("plays").alias("plays"),
                  F.coalesce(F.sum(F.when(F.col("artist").isNotNull(), F.col("songs"))), F.lit(0)).alias("distinct_songs"),
                  F.count("artist").alias("distinct_artists"),
                  F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("seconds"),
                  (F.sum("paid") / F.sum("plays")).alias("paid_share"),
                  F.bit_count(F.bit_or("hours")).alias("hours_of_day")))
    return plays.join(_page_rates(page_views, SEGMENT_PAGES), "user_id", "left").fillna(0)


def user_segments(listens: DataFrame, page_views: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster listeners by listening and browsing habits with k-means on scaled features."""
    feats = listener_features(listens, page_views)
    cols = [c for c in feats.columns if c != "user_id"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(feats)
    return model.transform(feats).select("user_id", F.col("segment").cast("int"), "plays", "distinct_songs",
                                         "seconds", "paid_share", "views", "sessions", "active_days")


# ---------------------------------------------------------------- recommendations


def play_matrix(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Implicit feedback: plays per (user, catalogue song), songs resolved as in the fact table."""
    lookup = song_lookup(songs).select(F.col("artist_name").alias("_a"), F.col("title").alias("_t"), "song_id")
    plays = (listens.where(F.col("user_id").isNotNull())
             .groupBy("user_id", clean_name("artist").alias("_artist"), F.col("song").alias("_song"))
             .agg(F.count(F.lit(1)).alias("plays")))
    return (plays.join(lookup, (plays["_artist"] == lookup["_a"]) & (plays["_song"] == lookup["_t"]))
            .groupBy("user_id", "song_id").agg(F.sum("plays").alias("plays")))


def song_recommendations(listens: DataFrame, songs: DataFrame, n: int = 10, rank: int = 16,
                         iterations: int = 10, seed: int = 7) -> DataFrame:
    """``n`` catalogue songs per listener that they have not played, by implicit-feedback ALS.

    A user who played p distinct catalogue songs is scored against the top
    n + p items, which must hold at least n unplayed ones, so the result is
    exact without scoring every (user, song) pair. Users are grouped in tiers
    of that size rounded up to a power of four, one scoring pass per tier, so
    the work grows with the plays rather than with the heaviest listener.
    """
    checkpoint_root(listens.sparkSession)   # lets ALS cut its lineage every few iterations
    matrix = play_matrix(listens, songs)
    catalogue = songs.select("song_id").where(F.col("song_id").isNotNull())
    song_index = StringIndexer(inputCol="song_id", outputCol="item").fit(catalogue)
    users = listens.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    bounds = users.agg(F.min("user_id"), F.max("user_id")).first()
    if bounds[0] is None:
        return listens.sparkSession.createDataFrame([], "user_id long, position int, song_id string, score double")
    if -(2 ** 31) <= bounds[0] and bounds[1] < 2 ** 31:
        ids = users.select("user_id", F.col("user_id").cast("int").alias("user")).persist()
    else:
        indexer = StringIndexer(inputCol="_uid", outputCol="_u").fit(
            users.select(F.col("user_id").cast("string").alias("_uid")))
        ids = indexer.transform(users.withColumn("_uid", F.col("user_id").cast("string"))) \
            .select("user_id", F.col("_u").cast("int").alias("user")).persist()
    # Read by training, by the played-song filter and by every tier: kept once.
    ratings = (song_index.transform(matrix).join(ids, "user_id")
               .select("user", F.col("item").cast("int"), F.col("plays").cast("float"))).persist()
    # Factor blocks follow the cluster's parallelism, within ALS's useful range.
    blocks = max(2, min(listens.sparkSession.sparkContext.defaultParallelism, 100))
    model = ALS(userCol="user", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank,
                maxIter=iterations, seed=seed, coldStartStrategy="drop", nonnegative=True,
                numUserBlocks=blocks, numItemBlocks=blocks).fit(ratings)
    played = ratings.select("user", "item")
    n_items = len(song_index.labels)
    need = (ids.join(played.groupBy("user").agg(F.count(F.lit(1)).alias("p")), "user", "left")
            .select("user", F.least(F.lit(n_items), F.lit(n) + F.coalesce("p", F.lit(0))).alias("need"))
            .persist())
    tier = F.least(F.lit(n_items), F.pow(F.lit(4), F.ceil(F.log(4.0, "need"))).cast("int"))
    tiers = sorted(r[0] for r in need.select(tier.alias("t")).distinct().collect())
    found = None
    for size in tiers:
        members = need.where(tier == size).select("user")
        recs = (model.recommendForUserSubset(members, int(size))
                .select("user", F.explode("recommendations").alias("r"))
                .select("user", F.col("r.item").alias("item"), F.col("r.rating").alias("score")))
        found = recs if found is None else found.unionByName(recs)
    unplayed = found.join(played, ["user", "item"], "left_anti")
    ranked = unplayed.withColumn("position", F.row_number().over(
        Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("item"))))
    items = song_index.transform(catalogue.distinct()).select("song_id", F.col("item").cast("int"))
    top = ranked.where(F.col("position") <= n).join(items, "item")
    return (top.join(ids, "user")
            .select("user_id", F.col("position").cast("int"), "song_id", F.col("score").cast("double")))


# ---------------------------------------------------------------- churn

CHURN_PAGES = ("NextSong", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
               "Error", "Help", "Settings", "Upgrade", "Downgrade", "Submit Downgrade", "Home", "Logout",
               "About", "Save Settings")
CANCEL_PAGES = ("Cancel", "Cancellation Confirmation")


def churn_dataset(page_views: DataFrame, excluded_users=(0,)) -> DataFrame:
    """One row per user with behaviour features and the churn label.

    Features use only rows before the user's first 'Cancel' and never the
    cancellation pages or rows of a cancelled account.
    """
    rows = page_views.where(F.col("user_id").isNotNull() & ~F.col("user_id").isin(list(excluded_users)))
    label = rows.groupBy("user_id").agg(
        F.max(F.when(F.col("page") == "Cancellation Confirmation", 1.0).otherwise(0.0)).alias("label"),
        F.min(F.when(F.col("page") == "Cancel", F.col("ts"))).alias("_cancel_at"))
    usable = (rows.join(label.select("user_id", "_cancel_at"), "user_id")
              .where(~F.col("page").isin(*CANCEL_PAGES) & ~F.coalesce(F.col("auth") == "Cancelled", F.lit(False))
                     & (F.col("_cancel_at").isNull() | (F.col("ts") < F.col("_cancel_at")))))
    span = usable.groupBy("user_id").agg(
        ((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))) / 86400.0).alias("span_days"),
        F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"))
    rates = _page_rates(usable, CHURN_PAGES)
    return (label.select("user_id", "label").join(rates, "user_id", "left").join(span, "user_id", "left")
            .fillna(0.0))


def churn_prediction(page_views: DataFrame, model_path: str | None = None, holdout_mod: int = 5) -> DataFrame:
    """Train on users whose id is not a multiple of ``holdout_mod``; score the held-out users."""
    data = churn_dataset(page_views)
    cols = [c for c in data.columns if c not in ("user_id", "label")]
    held = (F.col("user_id") % holdout_mod) == 0
    train, test = data.where(~held), data.where(held)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=200),
    ])
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test)
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_probability"))
