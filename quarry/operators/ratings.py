"""Ratings-table operators: cleaning, reproducible splits, profiles and reports.

Every operator here is a declarative plan: filters and projections reach the
parquet scan, aggregations run hash-partial-then-final so a movie holding a
large share of rows is absorbed map-side, and exact distinct counts are planned
by Spark as two-level aggregations rather than collected sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import DEFAULT_SEED, keyed_uniform, split_label
from quarry.operators.running import history_before, sums_before

RATING_COLUMNS = ("user_id", "item_id", "rating")


def valid_rating(rating: Column | None = None) -> Column:
    """A rating that is neither null nor NaN (out-of-range values stay)."""
    r = F.col("rating") if rating is None else rating
    return r.isNotNull() & ~F.isnan(r)


def clean_training_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings that may enter training: null and NaN ratings are rejected.

    Out-of-range values, exact repeats and repeated pairs stay, each as its
    own row, as the training jobs count them.
    """
    return ratings.where(valid_rating()).select(*RATING_COLUMNS)


def pair_key(user: Column | None = None, item: Column | None = None) -> Column:
    u = F.col("user_id") if user is None else user
    i = F.col("item_id") if item is None else item
    return F.concat(u.cast("string"), F.lit(":"), i.cast("string"))


def keyed_split(
    df: DataFrame,
    key: Column,
    train_fraction: float = 0.8,
    seed: int = DEFAULT_SEED,
    split_col: str = "split",
) -> DataFrame:
    """Label each row 'train' or 'test' by a seeded hash of ``key``.

    The label depends only on the key, so it does not change with
    partitioning, row order or engine, and repeated keys share a split.
    A narrow projection: no shuffle.
    """
    return df.withColumn(split_col, split_label(keyed_uniform(key, seed), train_fraction))


def keyed_split_ratings(
    ratings: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Clean ratings with an 80/20 split keyed on ``user_id:item_id``."""
    return keyed_split(clean_training_ratings(ratings), pair_key(), train_fraction, seed)


def random_split(df: DataFrame, train_fraction: float = 0.8, seed: int | None = None) -> DataFrame:
    """Unseeded (or seeded) random 80/20 split: each row in exactly one part.

    One random draw per row inside a single projection, so a row can never
    land in both parts or in neither, even if a task is recomputed.
    """
    u = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("split", split_label(u, train_fraction))


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """n_ratings, exact distinct users and items over valid ratings, one row."""
    return ratings.where(valid_rating()).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"),
    )


def split_sizes(split_df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Named aggregates per split, with both 'train' and 'test' always present.

    The two split names come from a two-row literal table joined on the
    left, so a split with no rows still appears, its counts zero.
    """
    counts = split_df.groupBy("split").agg(*[c.alias(n) for n, c in aggregates.items()])
    names = split_df.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return F.broadcast(names).join(counts, "split", "left").select(
        "split", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in aggregates]
    )


def split_sizes_ratings(split_df: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct items of each split."""
    return split_sizes(split_df, {
        "n_rows": F.count(F.lit(1)),
        "n_users": F.countDistinct("user_id"),
        "n_items": F.countDistinct("item_id"),
    })


def cold_start_counts(split_df: DataFrame) -> DataFrame:
    """Held-out rows whose user or item never appears in training, one row.

    Users seen in training are found with a semi-join-like left join on the
    distinct training ids; items (a catalogue-sized set) likewise.
    """
    train = split_df.where(F.col("split") == "train")
    test = split_df.where(F.col("split") == "test")
    users = train.select("user_id").distinct().withColumn("_seen_user", F.lit(True))
    items = train.select("item_id").distinct().withColumn("_seen_item", F.lit(True))
    flagged = test.join(users, "user_id", "left").join(items, "item_id", "left")
    unseen_user = F.col("_seen_user").isNull()
    unseen_item = F.col("_seen_item").isNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(unseen_user.cast("long")).alias("n_unseen_user"),
        F.sum(unseen_item.cast("long")).alias("n_unseen_item"),
        F.sum((unseen_user | unseen_item).cast("long")).alias("n_unscorable"),
    ).select(
        "n_test",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_unseen_user", "n_unseen_item", "n_unscorable")],
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value, with null and NaN as their own rows."""
    r = F.col("rating")
    is_nan = F.coalesce(F.isnan(r), F.lit(False))
    in_range = (
        r.isNotNull() & ~is_nan & (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2))
    )
    return (
        ratings.groupBy(r.alias("rating"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "rating",
            F.coalesce(F.isnan("rating"), F.lit(False)).alias("is_nan"),
            F.coalesce(in_range, F.lit(False)).alias("in_range"),
            "n_rows",
        )
    )


def in_half_steps(r: Column) -> Column:
    """Non-null, non-NaN rating that is a multiple of 0.5 in 0.5..5.0."""
    return r.isNotNull() & ~F.isnan(r) & (r >= 0.5) & (r <= 5.0) & ((r * 2) == F.floor(r * 2))


def ratings_data_quality(ratings: DataFrame) -> DataFrame:
    """One-row data-quality report over all ratings rows.

    Exact repeats and repeated pairs come from two chained aggregations
    (per row value, then per pair), each partial-aggregated map-side, instead
    of a distinct over the whole table followed by a count.
    """
    r = F.col("rating")
    is_nan = F.coalesce(F.isnan(r), F.lit(False))
    late = (
        F.col("rated_at").isNotNull()
        & ((F.unix_micros("loaded_at") - F.unix_micros("rated_at")) > F.lit(86_400_000_000))
    )
    per_row = ratings.groupBy("user_id", "item_id", "rating", "rated_at", "loaded_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(r.isNull().cast("long")).alias("n_null_rating"),
        F.sum(is_nan.cast("long")).alias("n_nan_rating"),
        F.sum((r.isNotNull() & ~is_nan & ~in_half_steps(r)).cast("long")).alias("n_out_of_range"),
        F.sum(F.col("rated_at").isNull().cast("long")).alias("n_null_rated_at"),
        F.sum(late.cast("long")).alias("n_late"),
    )
    per_pair = per_row.groupBy("user_id", "item_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        *[F.sum(c).alias(c) for c in
          ("n_null_rating", "n_nan_rating", "n_out_of_range", "n_null_rated_at", "n_late")],
    )
    total = per_pair.agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_null_rating").alias("n_null_rating"),
        F.sum("n_nan_rating").alias("n_nan_rating"),
        F.sum("n_out_of_range").alias("n_out_of_range"),
        F.sum("n_null_rated_at").alias("n_null_rated_at"),
        (F.sum("n") - F.sum("n_distinct_rows")).alias("n_exact_repeats"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_repeated_pairs"),
        F.sum("n_late").alias("n_late"),
    )
    cols = ["n_rows", "n_null_rating", "n_nan_rating", "n_out_of_range", "n_null_rated_at",
            "n_exact_repeats", "n_repeated_pairs", "n_late"]
    return total.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def hot_items(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies holding at least ``min_share`` of all rows (invalid rows included).

    Item counts are a partial-aggregated groupBy; the total is a global sum
    over that catalogue-sized result, so nothing data-sized moves twice.
    """
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        counts.withColumn("total", counts.agg(F.sum("n_rows")).scalar())
        .where(F.col("n_rows") >= F.col("total") * F.lit(min_share))
        .select(
            "item_id",
            "n_rows",
            (F.col("n_rows") / F.col("total")).alias("share"),
        )
    )


def item_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie count, distinct users, mean and sample spread, with its title."""
    stats = ratings.where(valid_rating()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )
    titles = movies.select("item_id", "title")
    return stats.join(titles, "item_id", "left").select(
        "item_id", "title", "n_ratings", "n_users", "mean_rating",
        F.when(F.col("n_ratings") > 1, F.col("stddev_rating")).alias("stddev_rating"),
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per-user activity: count, distinct movies, mean, first and last rating time."""
    return ratings.where(valid_rating()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def normalized_genres(movies: DataFrame) -> DataFrame:
    """(item_id, genre) with genres trimmed, lower-cased and listed once per movie."""
    genres = F.array_distinct(
        F.filter(F.transform("genres", lambda g: F.lower(F.trim(g))), lambda g: g.isNotNull())
    )
    return movies.select("item_id", F.explode(genres).alias("genre"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating count, distinct rated movies and mean per normalized genre.

    Ratings are first reduced to per-movie sums (partial aggregation absorbs
    a hot movie), then fanned out to genres: the fan-out touches one row per
    movie, not one row per rating.
    """
    per_item = ratings.where(valid_rating()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    joined = per_item.join(normalized_genres(movies), "item_id")
    return joined.groupBy("genre").agg(
        F.sum("n").alias("n_ratings"),
        F.countDistinct("item_id").alias("n_items"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating time: rows, distinct users, mean rating, late rows."""
    late = (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) > F.lit(86_400_000_000)
    rows = ratings.where(valid_rating() & F.col("rated_at").isNotNull()).select(
        utc_day(F.col("rated_at")).alias("day"), "user_id", "rating", late.alias("late"),
    )
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.sum(F.col("late").cast("long")).alias("n_late"),
    )


def like_examples(ratings: DataFrame, liked: float = 4.0) -> DataFrame:
    """Each timed, valid rating as an example of liking, with what was known before it.

    ``label`` is 1.0 for ``liked`` stars or more.  The user's and the movie's number and mean
    of ratings count rows with a strictly earlier ``rated_at`` only, exact repeats included,
    so ratings made later never change an example.  Without earlier rows the mean is null.
    """
    rows = ratings.where(valid_rating() & F.col("rated_at").isNotNull()).select(*RATING_COLUMNS, "rated_at")
    out = rows
    # Joined on key and time, so a movie with very many ratings is spread over the tasks.
    for side in ("user", "item"):
        before = history_before(rows, f"{side}_id", "rated_at", F.col("rating")).withColumnsRenamed(
            {"n_before": f"n_{side}_before", "sum_before": f"sum_{side}_before"})
        out = out.join(before, [f"{side}_id", "rated_at"])
    mean = lambda side: F.try_divide(f"sum_{side}_before", f"n_{side}_before").alias(f"mean_{side}_before")
    return out.select(
        "user_id", "item_id", "rated_at", (F.col("rating") >= liked).cast("double").alias("label"),
        "n_user_before", mean("user"), "n_item_before", mean("item"))


PIECE_ROWS = 100_000


def even_parts(split_df: DataFrame, parts: int) -> DataFrame:
    """Deal the rows of each ``split`` to ``part`` 0 to ``parts - 1``, equally many to each.

    Rows are numbered by their content through running sums, and each goes to its number
    modulo ``parts``.  The parts so differ by one row at most, whatever one user or movie
    holds, and a repeated task deals its rows as before.  Also adds ``piece``, which cuts
    parts into up to ``PIECE_ROWS`` rows each, to spread their writing.
    """
    row = F.struct(*RATING_COLUMNS)
    copies = split_df.groupBy("split", row.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    numbered = sums_before(copies, ["split"], "row", ["n"])
    # A row with very many copies is first cut into runs of them, which other tasks unfold.
    runs = numbered.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(PIECE_ROWS).cast("long"))))
    number = F.explode(F.sequence(F.col("n_before") + F.col("start"),
                                  F.col("n_before") + F.least("n", F.col("start") + PIECE_ROWS) - 1))
    return (runs.repartition("split", "row", "start").select("split", "row.*", number.alias("_number"))
            .withColumns({"part": (F.col("_number") % parts).cast("int"), "piece": F.floor(F.col("_number") / (parts * PIECE_ROWS))})
            .drop("_number"))
