"""Listening KPIs over valid plays and the clean catalogue.

The KPIs are defined over the *joined rows*: each valid play joined to every
clean catalogue row of its track (a play of an unknown track gives one row
with NULL catalogue columns in the hourly KPIs, and no row in the genre KPIs).

No KPI here joins the play-sized log to the catalogue. Plays are first
aggregated to a small key (track, hour and track, track and user, ...) with a
map-side partial aggregate, so a hit track or a heavy listener is combined
inside each task before any shuffle, and only those aggregates meet the
catalogue. The closed forms used (for a catalogue row r of track t, with n
plays of t and m clean catalogue rows of t):

* joined rows of r: n; ``listen_count`` adds n * (n * m) per row r;
* duration and score sums add n * d and n * d * p;
* the earliest joined row of r is the track's first play.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.operators.catalogue import catalogue_rows, dealt_by_track, join_tracks, track_plays, with_popularity


def _top_by_count(value: str, count: str) -> Column:
    """The ``value`` with the largest ``count``; ties go to the lowest value
    (binary order of UTF-8 text, which is code point order)."""
    return F.min_by(F.col(value), F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v")))


def enriched_plays(valid: DataFrame, clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each valid play with its catalogue attributes (left join, fan-out kept).

    This is the play-sized row set the KPIs are defined over; it is offered
    for inspection and export. The KPI functions below never build it.
    """
    cat = with_popularity(clean).select(
        "track_id", "track_genre", "artists", "duration_ms", "popularity_value", "engagement_score"
    )
    return join_tracks(dealt_by_track(valid, tasks), cat, "left").select(
        "user_id",
        "track_id",
        "listen_ts",
        "hour",
        "track_genre",
        "artists",
        "duration_ms",
        "popularity_value",
        "engagement_score",
    )


def _grouped_catalogue(clean: DataFrame) -> DataFrame:
    """Clean catalogue rows that matter to genre measures, with ``c``, how many
    identical rows each stands for. Grouping first keeps a track listed very
    many times (exact repeats) from landing on one task in later steps."""
    cat = with_popularity(clean).select("track_id", "track_genre", "duration_ms", "popularity_value")
    return cat.groupBy("track_id", "track_genre", "duration_ms", "popularity_value").agg(
        F.count(F.lit(1)).alias("c")
    )


def genre_kpis(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Per-genre KPIs as the daily job defines them.

    ``plays`` joined rows; ``listen_count`` the sum over joined rows of the
    track's joined-row count (so n plays of a track listed once add n**2);
    ``avg_track_duration`` mean duration over joined rows; ``popularity_index``
    sum of duration * popularity / 100 (0 when no row has a score);
    ``track_id`` the joined row with the largest duration * popularity, ties
    to the earliest play and then the lowest id.
    """
    cat = _grouped_catalogue(clean)
    # m counts clean rows per track across all genres. The window runs over
    # the grouped catalogue (distinct rows per track), never over plays, and
    # leaves it partitioned by track_id for the join that follows.
    cat = cat.withColumn("m", F.sum("c").over(Window.partitionBy("track_id")))
    # A catalogue row without a genre counts in m but forms no genre group.
    rows = cat.where(F.col("track_genre").isNotNull()).join(track_plays(valid), "track_id")

    n, m, c, d = F.col("n"), F.col("m"), F.col("c"), F.col("duration_ms")
    score100 = d.cast("double") * F.col("popularity_value")
    has_d = d.isNotNull()
    # n * n * m can pass 2**63 for a hit track in a very large log; summing
    # in decimal(38, 0) keeps it exact, and the cast below refuses, rather
    # than wraps, a total that does not fit the bigint column.
    wide_n = n.cast("decimal(38,0)")
    out = rows.groupBy("track_genre").agg(
        F.sum(wide_n * wide_n * m * c).alias("listen_count"),
        (F.sum(F.when(has_d, n * c * d)) / F.sum(F.when(has_d, n * c))).alias("avg_track_duration"),
        (F.coalesce(F.sum((n * c).cast("double") * score100), F.lit(0.0)) / F.lit(100.0)).alias("popularity_index"),
        F.min_by(
            F.col("track_id"),
            F.when(
                score100.isNotNull(),
                F.struct((-score100).alias("s"), F.col("first_play").alias("t"), F.col("track_id").alias("k")),
            ),
        ).alias("track_id"),
        F.sum(n * c).alias("plays"),
    )
    fits = F.col("listen_count").between(F.lit(-(2**63)), F.lit(2**63 - 1))
    listen_count = F.when(fits | F.col("listen_count").isNull(), F.col("listen_count").cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("listen_count exceeds bigint for genre "), F.col("track_genre")))
    )
    return out.select(
        "track_genre",
        listen_count.cast("bigint").alias("listen_count"),
        F.col("avg_track_duration").cast("double").alias("avg_track_duration"),
        "popularity_index",
        "track_id",
        F.col("plays").cast("bigint").alias("plays"),
    )


def _hour_track_counts(valid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., track_id, n): valid plays per time bucket and track."""
    return valid.groupBy(*keys, "track_id").agg(F.count(F.lit(1)).alias("n"))


def _bucket_rows(ht: DataFrame, clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per bucket: joined-row count (a play of an unknown track is one row) and
    distinct played tracks."""
    m = catalogue_rows(clean)
    return (
        ht.join(m, "track_id", "left")
        .groupBy(*keys)
        .agg(
            F.sum(F.col("n") * F.coalesce(F.col("m"), F.lit(1))).alias("rows"),
            F.count(F.lit(1)).alias("tracks"),
        )
    )


def _artist_rows(clean: DataFrame) -> DataFrame:
    """(track_id, artists, k): clean catalogue rows per track and artists
    text, with ``first`` marking one row per track."""
    rows = clean.groupBy("track_id", "artists").agg(F.count(F.lit(1)).alias("k"))
    # A window over the catalogue aggregate: one row per distinct artists
    # text of a track, never plays.
    first = F.row_number().over(Window.partitionBy("track_id").orderBy("artists")) == 1
    return rows.withColumn("first", first)


def bucket_counts(valid: DataFrame, keys: Sequence[str] = ("hour",)) -> DataFrame:
    """What the hourly KPIs need of the plays, from one scan and one shuffle.

    Plays ``n`` per bucket and track (``gid`` 1, no ``user_id``) and per bucket
    and user (``gid`` 2, no ``track_id``).
    """
    keys = list(keys)
    return valid.groupingSets([[*keys, "track_id"], [*keys, "user_id"]], *keys, "track_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )


def hourly_kpis_of_counts(sets: DataFrame, clean: DataFrame, keys: Sequence[str] = ("hour",)) -> DataFrame:
    """Hourly KPIs per ``keys`` from :func:`bucket_counts`.

    The counts meet the per-artist catalogue counts once, and two further
    aggregates (by bucket and artist, then by bucket) give the joined-row
    count, distinct tracks, distinct listeners and the top artist.
    """
    keys = list(keys)
    track_row = F.col("gid") == 1
    # User rows have no track and match nothing, but would all be dealt to one
    # task by their NULL; a second key, the row's track or else its user, spreads them.
    spread = sets.withColumn("spread", F.coalesce("track_id", "user_id"))
    artist_rows = _artist_rows(clean).withColumn("spread", F.col("track_id"))
    joined = spread.join(artist_rows, ["track_id", "spread"], "left")
    n, k = F.col("n"), F.col("k")
    per_artist = joined.groupBy(*keys, "artists").agg(
        F.sum(F.when(track_row & F.col("artists").isNotNull(), n * k)).alias("c"),
        F.sum(F.when(track_row, n * F.coalesce(k, F.lit(1)))).alias("rows"),
        F.count_if(track_row & (F.col("first") | F.col("artists").isNull())).alias("tracks"),
        F.count_if(F.col("gid") == 2).alias("listeners"),
    )
    top = F.min_by(
        F.col("artists"),
        F.when(F.col("c").isNotNull(), F.struct((-F.col("c")).alias("neg"), F.col("artists").alias("v"))),
    )
    out = per_artist.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("tracks").alias("tracks"),
        F.sum("listeners").alias("unique_listeners"),
        top.alias("top_artist"),
    )
    return out.select(
        *keys,
        F.col("unique_listeners").cast("bigint").alias("unique_listeners"),
        F.col("top_artist").alias("top_artist_per_hour"),
        (F.col("tracks") / F.col("rows")).cast("double").alias("track_diversity_index"),
    )


def hourly_kpis(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Hour-of-day KPIs (dates pooled): distinct listeners, most played
    artist (ties to the lowest text), distinct tracks over joined rows."""
    return hourly_kpis_of_counts(bucket_counts(valid), clean)


def with_listen_date(valid: DataFrame) -> DataFrame:
    """Add ``listen_date``, the calendar date of the zone-free listen time."""
    return valid.withColumn("listen_date", F.to_date("listen_ts"))


def hourly_kpis_by_date(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Hourly KPIs per calendar date and hour; late plays on their own date."""
    keys = ["listen_date", "hour"]
    return hourly_kpis_of_counts(bucket_counts(with_listen_date(valid), keys), clean, keys)


def genre_kpis_by_date(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Per listen date and genre: joined rows, distinct listeners, mean
    duration and popularity index (inner join: unknown tracks drop out).

    One scan: a grouping-sets aggregate gives (date, track) play counts
    (``gid`` 1) and distinct (date, track, user) triples (``gid`` 0) in one
    shuffle; joined to the grouped catalogue, a first aggregate by (date,
    genre, user) dedups listeners across a genre's tracks while summing the
    measures on the rows without a user, and a second one by (date, genre)
    finishes both.
    """
    dated = with_listen_date(valid)
    keys = ["listen_date", "track_id"]
    sets = dated.groupingSets([keys, [*keys, "user_id"]], *keys, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    cat = _grouped_catalogue(clean).where(F.col("track_genre").isNotNull())
    totals = F.col("gid") == 1
    n, d = F.col("n") * F.col("c"), F.col("duration_ms")
    score100 = d.cast("double") * F.col("popularity_value")
    per_user = (
        sets.join(cat, "track_id")
        .groupBy("listen_date", "track_genre", "user_id")
        .agg(
            F.sum(F.when(totals, n)).alias("plays"),
            F.sum(F.when(totals & d.isNotNull(), n * d)).alias("dur"),
            F.sum(F.when(totals & d.isNotNull(), n)).alias("dur_n"),
            F.sum(F.when(totals, n.cast("double") * score100)).alias("score"),
        )
    )
    out = per_user.groupBy("listen_date", "track_genre").agg(
        F.sum("plays").alias("plays"),
        F.count_if(F.col("user_id").isNotNull()).alias("unique_listeners"),
        (F.sum("dur") / F.sum("dur_n")).alias("avg_track_duration"),
        (F.coalesce(F.sum("score"), F.lit(0.0)) / F.lit(100.0)).alias("popularity_index"),
    )
    return out.select(
        "listen_date",
        "track_genre",
        F.col("plays").cast("bigint").alias("plays"),
        F.col("unique_listeners").cast("bigint").alias("unique_listeners"),
        F.col("avg_track_duration").cast("double").alias("avg_track_duration"),
        "popularity_index",
    )


def _track_user_counts(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """(track_id, part, user_id, n): plays per track and listener, dealt by track and part."""
    return dealt_by_track(valid, tasks).groupBy("track_id", "part", "user_id").agg(F.count(F.lit(1)).alias("n"))


def artist_plays(valid: DataFrame, clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per artists text (never split): joined rows, distinct listeners, distinct tracks.

    Plays and tracks are summed from one row per track. Only listeners need the plays
    per track and listener, dealt once for both.
    """
    artist_rows = clean.groupBy("track_id", "artists").agg(F.count(F.lit(1)).alias("k"))
    counts = _track_user_counts(valid, tasks)
    none = F.lit(0).cast("bigint")
    of_tracks = counts.groupBy("track_id").agg(F.sum("n").alias("n")).join(artist_rows, "track_id")
    sums = of_tracks.select("artists", (F.col("n") * F.col("k")).alias("plays"), none.alias("unique_listeners"), F.lit(1).alias("tracks"))
    heard = join_tracks(counts, artist_rows).select("artists", "user_id")
    by_user = heard.repartition(*([tasks] if tasks else []), "artists", "user_id").distinct()
    listeners = by_user.select("artists", none.alias("plays"), F.lit(1).alias("unique_listeners"), F.lit(0).alias("tracks"))
    columns = ("plays", "unique_listeners", "tracks")
    return sums.unionByName(listeners).groupBy("artists").agg(*[F.sum(c).cast("bigint").alias(c) for c in columns])


def top_artist_per_genre(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Per genre: the artists text on most joined rows (ties to the lowest
    text), its row count and the genre's row count."""
    rows = clean.groupBy("track_id", "track_genre", "artists").agg(F.count(F.lit(1)).alias("k"))
    n = valid.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    per_artist = (
        n.join(rows, "track_id")
        .groupBy("track_genre", "artists")
        .agg(F.sum(F.col("n") * F.col("k")).alias("c"))
    )
    return per_artist.groupBy("track_genre").agg(
        _top_by_count("artists", "c").alias("top_artist"),
        F.max("c").cast("bigint").alias("artist_plays"),
        F.sum("c").cast("bigint").alias("genre_plays"),
    )


def genre_hour_profile(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Per genre and hour of day: joined rows and their share of the genre."""
    ht = _hour_track_counts(valid, ["hour"])
    genre_rows = clean.groupBy("track_id", "track_genre").agg(F.count(F.lit(1)).alias("k"))
    per = (
        ht.join(genre_rows, "track_id")
        .groupBy("track_genre", "hour")
        .agg(F.sum(F.col("n") * F.col("k")).cast("bigint").alias("plays"))
    )
    # The window runs over the genre-by-hour result (at most 24 rows per genre).
    total = F.sum("plays").over(Window.partitionBy("track_genre"))
    return per.select("track_genre", "hour", "plays", (F.col("plays") / total).cast("double").alias("share"))


def unique_listeners_per_genre(valid: DataFrame, clean: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per genre: exact distinct listeners over its joined rows."""
    genres = clean.select("track_id", "track_genre").distinct()
    pairs = dealt_by_track(valid.select("track_id", "user_id"), tasks).distinct()
    return (
        join_tracks(pairs, genres)
        .select("track_genre", "user_id")
        .distinct()
        .groupBy("track_genre")
        .agg(F.count(F.lit(1)).cast("bigint").alias("unique_listeners"))
    )


def user_listening_summary(valid: DataFrame, users: DataFrame) -> DataFrame:
    """Per listener with valid plays: plays, distinct tracks, first and last
    listen, and whether the user table has the account."""
    per_user = valid.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"),
        F.count_distinct("track_id").cast("bigint").alias("distinct_tracks"),
        F.min("listen_ts").alias("first_listen"),
        F.max("listen_ts").alias("last_listen"),
    )
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("known", F.lit(True))
    return per_user.join(known, "user_id", "left").select(
        "user_id",
        "plays",
        "distinct_tracks",
        "first_listen",
        "last_listen",
        F.coalesce(F.col("known"), F.lit(False)).alias("known_user"),
    )


def orphan_plays(
    valid: DataFrame, clean: DataFrame, raw_tracks: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Plays of tracks the clean catalogue lacks, per track: plays, distinct
    listeners, and whether a raw catalogue row (removed by cleaning) has it.

    Plays shrink to one row per track before they meet the catalogue."""
    known = clean.select("track_id").distinct()
    per_track = _track_user_counts(valid, tasks).groupBy("track_id").agg(
        F.sum("n").cast("bigint").alias("plays"), F.count(F.lit(1)).cast("bigint").alias("listeners")
    )
    raw = raw_tracks.select("track_id").where(F.col("track_id").isNotNull()).distinct().withColumn("raw", F.lit(True))
    return per_track.join(known, "track_id", "left_anti").join(raw, "track_id", "left").select(
        "track_id", "plays", "listeners", F.coalesce(F.col("raw"), F.lit(False)).alias("in_catalogue")
    )


def genre_label_variants(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Genre texts that differ only in case or surrounding spaces.

    The KPIs group by the exact genre text, so 'ROCK' and 'rock ' are
    separate genres. One row per spelling of every genre written more than
    one way (key: lower-cased, spaces trimmed): its clean catalogue rows and
    the joined rows its plays give.
    """
    key = F.lower(F.trim(F.col("track_genre")))
    spellings = clean.groupBy(key.alias("genre_key"), "track_genre", "track_id").agg(F.count(F.lit(1)).alias("k"))
    n = valid.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    per_spelling = (
        spellings.join(n, "track_id", "left")
        .groupBy("genre_key", "track_genre")
        .agg(
            F.sum("k").cast("bigint").alias("catalogue_rows"),
            F.coalesce(F.sum(F.col("k") * F.col("n")), F.lit(0)).cast("bigint").alias("plays"),
        )
    )
    # Genre keys are few (one per genre), so this window is small.
    variants = F.count(F.lit(1)).over(Window.partitionBy("genre_key"))
    return per_spelling.withColumn("spellings", variants).where(F.col("spellings") > 1).select(
        "genre_key", "track_genre", "catalogue_rows", "plays"
    )
