"""Behaviour and data-quality reports over the staged event tables.

Every report is a grouped aggregation (combined map-side) or a window over a
naturally small partition (one listening session), with distinct counts taken
from pre-aggregated (group, user) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import checkpoint_root
from playmart.functions import clean_name, platform, row_digest
from playmart.operators.joins import broadcast_if_bounded
from playmart.operators.running import running_totals
from playmart.plans.star import trim_state_codes


# ---------------------------------------------------------------- sessions and paths

def session_summary(page_views: DataFrame) -> DataFrame:
    """One row per session: user, span, page views, plays and distinct pages."""
    return (page_views.where(F.col("session_id").isNotNull())
            .groupBy("session_id")
            .agg(F.max("user_id").alias("user_id"),
                 F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("page_views"),
                 F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"),
                 F.count_distinct("page").alias("distinct_pages"))
            .withColumn("length_ms", F.unix_millis("end_ts") - F.unix_millis("start_ts"))
            .select("session_id", "user_id", "start_ts", "end_ts", "length_ms", "page_views", "plays",
                    "distinct_pages"))


def song_transitions(listens: DataFrame) -> DataFrame:
    """How often one song directly follows another within a session.

    Exact repeated rows count once. Plays are ordered by time, then position
    in the session; the remaining columns only break exact ties. Repeats sit
    next to each other in that order, so one shuffle by session serves both
    the repeat removal and the pairing.
    """
    rows = listens.where(F.col("session_id").isNotNull())
    order = ["ts", "item_in_session"] + [c for c in rows.columns if c not in ("ts", "item_in_session", "session_id")]
    w = Window.partitionBy("session_id").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    whole = F.struct(*[F.col(c) for c in order])
    distinct = rows.withColumn("_repeat", F.lag(whole).over(w).eqNullSafe(whole)).where(~F.col("_repeat"))
    pairs = distinct.select(
        F.col("artist").alias("from_artist"), F.col("song").alias("from_song"),
        F.lead("artist").over(w).alias("to_artist"), F.lead("song").over(w).alias("to_song"))
    return (pairs.dropna(subset=["from_artist", "from_song", "to_artist", "to_song"])
            .groupBy("from_artist", "from_song", "to_artist", "to_song").agg(F.count(F.lit(1)).alias("count")))


FUNNEL_PAGES = ("Home", "NextSong", "Upgrade", "Submit Upgrade")


def page_funnel(page_views: DataFrame, pages: Sequence[str] = FUNNEL_PAGES) -> DataFrame:
    """Users reaching each funnel step in order, each step at or after the previous.

    Each step is one join of that page's views to the users who reached the
    step before, then a per-user minimum, which is checkpointed: the next step reads it instead of
    computing all steps before it again. Only funnel pages are read.
    """
    checkpoint_root(page_views.sparkSession)
    rows = (page_views.where(F.col("user_id").isNotNull() & F.col("page").isin(list(pages)))
            .select("user_id", "ts", "page"))
    reached = rows.where(F.col("page") == pages[0]).groupBy("user_id").agg(F.min("ts").alias("at")).checkpoint()
    counts = [reached.agg(F.count(F.lit(1)).alias("users")).select(F.lit(1).alias("step"),
                                                                     F.lit(pages[0]).alias("page"), "users")]
    for i, page in enumerate(pages[1:], start=2):
        step_rows = rows.where(F.col("page") == page).select("user_id", F.col("ts").alias("_ts"))
        reached = (step_rows.join(reached, "user_id").where(F.col("_ts") >= F.col("at"))
                   .groupBy("user_id").agg(F.min("_ts").alias("at")).checkpoint())
        counts.append(reached.agg(F.count(F.lit(1)).alias("users"))
                      .select(F.lit(i).alias("step"), F.lit(page).alias("page"), "users"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select(F.col("step").cast("int"), "page", F.col("users").cast("long"))


def page_status_summary(page_views: DataFrame) -> DataFrame:
    """Requests and distinct users per page, method and status, with the page's share."""
    per_user = (page_views.groupBy("page", "method", "status", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    groups = per_user.groupBy("page", "method", "status").agg(
        F.sum("n").cast("long").alias("requests"), F.count("user_id").alias("users"))
    page_total = F.sum("requests").over(Window.partitionBy("page"))
    return groups.withColumn("page_share", F.col("requests") / page_total)


def auth_failure_summary(auth: DataFrame) -> DataFrame:
    """Daily login attempts, successes, failures, success rate and failing users."""
    per_user = (auth.groupBy(F.to_date("ts").alias("attempt_date"), "user_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col("success"), 1)).alias("ok"),
                     F.count(F.when(~F.col("success"), 1)).alias("bad")))
    return (per_user.groupBy("attempt_date")
            .agg(F.sum("n").cast("long").alias("attempts"), F.sum("ok").cast("long").alias("successes"),
                 F.sum("bad").cast("long").alias("failures"),
                 F.count(F.when((F.col("bad") > 0) & F.col("user_id").isNotNull(), 1)).alias("failing_users"))
            .withColumn("success_rate", F.col("successes") / F.col("attempts"))
            .select("attempt_date", "attempts", "successes", "failures", "success_rate", "failing_users"))


CANCEL_PAGE = "Cancellation Confirmation"


def churn_points(page_views: DataFrame) -> DataFrame:
    """Each cancelling user's first cancellation time and the level at that time."""
    cancels = page_views.where(F.col("user_id").isNotNull() & (F.col("page") == CANCEL_PAGE))
    at_ts = cancels.groupBy("user_id", "ts").agg(F.max("level").alias("level"))
    first = at_ts.groupBy("user_id").agg(F.min(F.struct("ts", "level")).alias("_f"))
    return first.select("user_id", F.col("_f.ts").alias("churn_ts"), F.col("_f.level").alias("churn_level"))


def churned_users(page_views: DataFrame, listens: DataFrame) -> DataFrame:
    """Users who cancelled, when, at which level, and their activity before it."""
    # Small (one row per cancelling user) and read three times: computed once.
    churn = churn_points(page_views).cache()
    plays = (listens.select("user_id", F.col("ts").alias("_ts")).join(churn, "user_id")
             .where(F.col("_ts") < F.col("churn_ts")).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("plays_before")))
    days = (page_views.select("user_id", F.col("ts").alias("_ts")).join(churn, "user_id")
            .where(F.col("_ts") < F.col("churn_ts"))
            .groupBy("user_id").agg(F.count_distinct(F.to_date("_ts")).alias("active_days")))
    return (churn.join(plays, "user_id", "left").join(days, "user_id", "left")
            .select("user_id", "churn_ts", "churn_level",
                    F.coalesce("plays_before", F.lit(0)).cast("long").alias("plays_before"),
                    F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days")))


def platform_breakdown(listens: DataFrame) -> DataFrame:
    """Plays and distinct listeners per client platform."""
    per_user = (listens.groupBy(platform("user_agent").alias("platform"), "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("platform").agg(F.sum("n").cast("long").alias("plays"),
                                            F.count("user_id").alias("users"))


# ---------------------------------------------------------------- data quality

# Dimension name and its key column in the fact.
DIMENSION_KEYS = {"user": "user_key", "artist": "artist_key", "song": "song_key",
                  "location": "location_key", "date": "date_key"}
DIMENSIONS = tuple(DIMENSION_KEYS)


def unresolved_plays(fact: DataFrame) -> DataFrame:
    """Plays missing each dimension's key, out of all plays; one pass over the fact."""
    counts = fact.agg(F.count(F.lit(1)).alias("total_plays"),
                      *[F.count(F.when(F.col(k).isNull(), 1)).alias(d) for d, k in DIMENSION_KEYS.items()])
    stacked = ", ".join(f"'{d}', {d}" for d in DIMENSIONS)
    return (counts.selectExpr(f"stack({len(DIMENSIONS)}, {stacked}) AS (dimension, unresolved)", "total_plays")
            .select("dimension", F.col("unresolved").cast("long"), "total_plays",
                    F.when(F.col("total_plays") > 0, F.col("unresolved") / F.col("total_plays"))
                    .otherwise(F.lit(0.0)).alias("unresolved_share")))


def unknown_states_report(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Region codes in plays that the lookup lacks (NULL included), with plays, users, cities."""
    codes = trim_state_codes(state_codes).select(F.col("state_code").alias("_code")).distinct()
    misses = listens.join(broadcast_if_bounded(codes), listens["state"] == codes["_code"], "left_anti")
    return (misses.groupBy("state")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("users"),
                 F.count_distinct("city").alias("cities")))


def catalogue_conflicts(songs: DataFrame) -> DataFrame:
    """Catalogue entries that would multiply or merge plays."""
    s = songs.select("song_id", "title", "artist_id", "artist_name",
                     clean_name("artist_name").alias("clean"))
    dup = (s.where(F.col("clean").isNotNull() & F.col("title").isNotNull())
           .groupBy("clean", "title")
           .agg(F.count(F.lit(1)).alias("songs"), F.sort_array(F.collect_set("song_id")).alias("members"))
           .where(F.col("songs") >= 2)
           .select(F.lit("duplicate_song").alias("kind"),
                   F.concat(F.col("clean"), F.lit(" / "), F.col("title")).alias("subject"), "members", "songs"))
    merged = (s.where(F.col("clean").isNotNull()).groupBy("clean")
              .agg(F.count(F.lit(1)).alias("songs"), F.sort_array(F.collect_set("artist_name")).alias("members"))
              .where(F.size("members") >= 2)
              .select(F.lit("merged_artist_names").alias("kind"), F.col("clean").alias("subject"),
                      "members", "songs"))
    shared = (s.where(F.col("artist_id").isNotNull() & F.col("clean").isNotNull()).groupBy("artist_id")
              .agg(F.count(F.lit(1)).alias("songs"), F.sort_array(F.collect_set("clean")).alias("members"))
              .where(F.size("members") >= 2)
              .select(F.lit("shared_artist_id").alias("kind"), F.col("artist_id").alias("subject"),
                      "members", "songs"))
    return dup.unionByName(merged).unionByName(shared)


def duplicate_rows_by_day(table: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and repeats per UTC date of one event table; only dates and digests of rows are shuffled."""
    groups = (table.select(F.to_date("ts").alias("event_date"), row_digest(table).alias("_row"))
              .groupBy("event_date", "_row").agg(F.count(F.lit(1)).alias("_n")))
    return (groups.groupBy("event_date")
            .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"), "event_date", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))


def null_counts(table: DataFrame, table_name: str) -> DataFrame:
    """NULL count and share of every column, from one aggregate pass."""
    cols = table.columns
    counts = table.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return (counts.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, nulls)", "_rows")
            .select(F.lit(table_name).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
                    F.col("nulls").cast("long"),
                    F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows")).otherwise(F.lit(0.0))
                    .alias("null_share")))


def user_level_as_of(users: DataFrame, as_of) -> DataFrame:
    """Each user's version valid on ``as_of``: level, profile and since when."""
    day = F.lit(as_of).cast("date")
    return (users.where((F.col("row_activation_date") <= day) & (day < F.col("row_expiration_date")))
            .select("user_id", "level", "first_name", "last_name", "gender",
                    F.col("row_activation_date").alias("since")))


AD_PAGE = "Roll Advert"


def ad_exposure_daily(page_views: DataFrame) -> DataFrame:
    """Per UTC date and subscription level: ads shown, listeners who saw one, plays, ads per play.

    The ad load on free listeners, against paying ones, is what upgrades are
    sold on. Rows with a NULL user or level are left out.
    """
    rows = page_views.where(F.col("user_id").isNotNull() & F.col("level").isNotNull())
    per_user = (rows.groupBy(F.to_date("ts").alias("view_date"), "level", "user_id")
                .agg(F.count(F.when(F.col("page") == AD_PAGE, 1)).alias("ads"),
                     F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays")))
    return (per_user.groupBy("view_date", "level")
            .agg(F.sum("ads").cast("long").alias("ads"),
                 F.count(F.when(F.col("ads") > 0, 1)).alias("users_with_ads"),
                 F.sum("plays").cast("long").alias("plays"))
            .withColumn("ads_per_play", F.when(F.col("plays") > 0, F.col("ads") / F.col("plays"))))


# ---------------------------------------------------------------- load on the service

# A play recorded as longer than this many seconds (a thousand years) counts as that long.
_LONGEST_PLAY = 3.2e10


def _has_length() -> Column:
    return F.col("duration").isNotNull() & (F.col("duration") > 0) & ~F.isnan("duration") & (F.col("duration") != float("inf"))


def _microseconds() -> Column:
    """Length of a play, to the nearest microsecond."""
    return F.round(F.least(F.col("duration"), F.lit(_LONGEST_PLAY)) * 1_000_000).cast("long")


def _starts_and_ends(spans: DataFrame, *keep: str) -> DataFrame:
    """Two rows for each span ``from`` - ``until``: one more from its start on, one fewer from its end on."""
    return (spans.select(*keep, F.explode(F.array(F.struct(F.col("from").alias("at"), F.lit(1).alias("change")),
                                                  F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("c"))
            .select(*keep, "c.at", "c.change"))


def peak_concurrent_plays(listens: DataFrame) -> DataFrame:
    """Per UTC date, the greatest number of songs playing at a moment when one starts, and the first such moment.

    Repeated rows count once. Each play adds one at its start and takes one away at its end; the running total of these
    changes is the number of songs playing, those from earlier dates included. Plays without a positive, finite duration are left out.
    """
    starts = F.unix_micros("ts")
    plays = (listens.withColumn("_row", row_digest(listens)).where(_has_length())
             .select("_row", starts.alias("from"), (starts + F.greatest(_microseconds(), F.lit(1))).alias("until")).distinct())
    changes = (_starts_and_ends(plays).groupBy("at")
               .agg(F.sum("change").alias("net"), F.max(F.col("change") > 0).alias("starts")).withColumnRenamed("net", "change"))
    at_starts = running_totals(changes).where("starts")
    peak = F.max(F.struct("total", (-F.col("at")).alias("first"))).alias("peak")
    return (at_starts.groupBy(F.to_date(F.timestamp_micros("at")).alias("play_date")).agg(peak)
            .select("play_date", F.col("peak.total").cast("long").alias("peak_plays"), F.timestamp_micros(-F.col("peak.first")).alias("peak_ts")))


def shared_accounts(listens: DataFrame) -> DataFrame:
    """Users with several sessions playing at the same moment: for how long, how many at most, and since when.

    Plays of one session that overlap count as one. A first running total, per session, tells when the session starts and stops playing; a
    second one, per user, how many sessions play. The shared time is the sum of the moments at which sharing stops less those at which it
    starts, so no task has to see all of a busy account's plays. Plays without a positive, finite duration are left out.
    """
    session, starts = ["user_id", "session_id"], F.unix_micros("ts")
    plays = (listens.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & _has_length())
             .select(*session, starts.alias("from"), (starts + _microseconds()).alias("until")))
    net = lambda changes, by: changes.groupBy(*by, "at").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    before = F.col("total") - F.col("change")
    in_session = running_totals(net(_starts_and_ends(plays, *session), session), by=session)
    switches = in_session.where((F.col("total") > 0) != (before > 0)).select("user_id", "at", F.when(F.col("total") > 0, 1).otherwise(-1).alias("change"))
    sessions = running_totals(net(switches, ["user_id"]), by=["user_id"])
    shared, was_shared = F.col("total") > 1, before > 1
    moment = F.col("at").cast("decimal(20,0)")
    return (sessions.where(shared | was_shared).groupBy("user_id")
            .agg(F.sum(F.when(shared & ~was_shared, -moment).when(was_shared & ~shared, moment)).alias("_micros"),
                 F.max("total").cast("int").alias("max_sessions"), F.min(F.when(shared, F.col("at"))).alias("_first"))
            .select("user_id", (F.col("_micros").cast("double") / 1_000_000).alias("shared_seconds"), "max_sessions",
                    F.timestamp_micros("_first").alias("first_shared_ts")))


# ---------------------------------------------------------------- the topics against each other and the catalogue

EVENT_IDENTITY = ("session_id", "item_in_session", "ts")
PLAY_DETAILS = ("user_id", "level", "state", "artist", "song", "duration")


def reconcile_plays(listens: DataFrame, page_views: DataFrame) -> DataFrame:
    """Per UTC date: plays found in both topics, in one alone, and in both but never with the same details.

    An event is a distinct (session_id, item_in_session, ts), NULL equal to NULL. Two groupings of both tables together take the place of
    a full outer join, which would need one task for all rows with a NULL in their identity.
    """
    side = lambda df, name: df.select(*EVENT_IDENTITY, row_digest(df.select(*PLAY_DETAILS)).alias("_details"), F.lit(name == "listens").alias("_listen"))
    both = side(listens, "listens").unionByName(side(page_views.where(F.col("page") == "NextSong"), "page_views"))
    one = lambda wanted: F.max(F.col("_listen") == F.lit(wanted))
    by_details = both.groupBy(*EVENT_IDENTITY, "_details").agg(one(True).alias("_in_listens"), one(False).alias("_in_views"))
    events = by_details.groupBy(*EVENT_IDENTITY).agg(F.max("_in_listens").alias("listen"), F.max("_in_views").alias("view"),
                                                     F.max(F.col("_in_listens") & F.col("_in_views")).alias("agree"))
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    matched = F.col("listen") & F.col("view")
    return events.groupBy(F.to_date("ts").alias("event_date")).agg(
        count(matched, "matched"), count(~F.col("view"), "only_listens"), count(~F.col("listen"), "only_page_views"),
        count(matched & ~F.col("agree"), "conflicting"))


def unlisted_songs(listens: DataFrame, songs: DataFrame) -> DataFrame:
    """Played songs that the catalogue lacks, with the lowest id of an entry that differs only in case or outer spaces.

    Plays are counted per song before they meet the catalogue, so a popular song is one row by then.
    """
    per_user = (listens.where(F.col("artist").isNotNull() & F.col("song").isNotNull())
                .groupBy(clean_name("artist").alias("artist"), "song", "user_id").agg(F.count(F.lit(1)).alias("n")))
    played = per_user.groupBy("artist", "song").agg(F.sum("n").alias("plays"), F.count("user_id").alias("users"))
    loose = lambda c: F.trim(F.lower(c))
    entries = songs.select(clean_name("artist_name").alias("_artist"), F.col("title").alias("_title"), "song_id").dropna(subset=["_artist", "_title"])
    listed = entries.select(F.col("_artist").alias("artist"), F.col("_title").alias("song"))
    near = entries.groupBy(loose("_artist").alias("_artist"), loose("_title").alias("_title")).agg(F.min("song_id").alias("suggested_song_id"))
    missing = played.join(listed, ["artist", "song"], "left_anti")
    return (missing.join(near, (loose("artist") == F.col("_artist")) & (loose("song") == F.col("_title")), "left")
            .select("artist", "song", "plays", "users", "suggested_song_id"))
