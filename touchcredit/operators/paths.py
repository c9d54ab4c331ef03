"""Reports over whole channel sequences and stored journey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.channels import strip_space
from touchcredit.operators.journeys import order_key, resolved_touches

DRIFT_STATUSES = ("new", "stale", "same", "changed")
JOURNEY_VALUE_COLUMNS = ("path", "first_interaction", "last_interaction", "conversion", "visiting_order")


def path_conversion_rates(journeys: DataFrame) -> DataFrame:
    """Journeys, conversions and unrounded rate per distinct channel sequence (empty included)."""
    g = journeys.groupBy("channels").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count(F.when(F.col("conversion") == 1, 1)).alias("conversions"))
    return g.withColumn("conversion_rate", (F.col("conversions") / F.col("journeys")).cast("double"))


def top_converting_paths(journeys: DataFrame, k: int = 20) -> DataFrame:
    """The k sequences with most conversions; ties by sequence ascending.

    ``orderBy().limit()`` plans a per-partition top-k and a k-row merge, so no
    single task sees every sequence.
    """
    rates = path_conversion_rates(journeys).where(F.col("conversions") > 0)
    top = rates.orderBy(F.col("conversions").desc(), F.col("channels").asc()).limit(k)
    w = Window.orderBy(F.col("conversions").desc(), F.col("channels").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "channels", "conversions",
                      "journeys")


def channel_pair_cooccurrence(touchpoints: DataFrame) -> DataFrame:
    """Journeys holding both channels of each unordered pair, and how many of them converted.

    A journey's channel set and flag come from one aggregation, NULL uids being one journey; the
    set is bounded by the channel vocabulary however long the journey is.  Journeys are then
    counted per distinct set before pairs are formed, which keeps pair expansion proportional to
    distinct sets, not journeys.
    """
    flag = F.max_by("conversion", F.when(F.col("conversion").isNotNull(), order_key()))
    flagged = resolved_touches(touchpoints).groupBy("uid").agg(
        F.array_sort(F.collect_set("channel")).alias("chset"), flag.alias("conversion"))
    per_set = flagged.groupBy("chset").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count(F.when(F.col("conversion") == 1, 1)).alias("converting"))
    a = per_set.select("chset", "journeys", "converting", F.posexplode("chset").alias("i", "channel_a"))
    pairs = a.select("journeys", "converting", "channel_a", "i",
                     F.posexplode("chset").alias("j", "channel_b")).where(F.col("i") < F.col("j"))
    return pairs.groupBy("channel_a", "channel_b").agg(
        F.sum("journeys").cast("long").alias("journeys"),
        F.sum("converting").cast("long").alias("converting"))


def sample_users(touchpoints: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """Touches of a Bernoulli(rate) sample of users, decided per uid by a seeded hash.

    Every touch of an included user is kept, so journeys built from the
    sample are complete.  The same seed always selects the same users.  The user with
    the smallest hash is always included, so the sample of a log with users is never empty.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("uid")), F.lit(buckets))
    least = touchpoints.agg(F.greatest(F.min(h), F.lit(int(rate * buckets) - 1)).alias("least"))
    return touchpoints.join(F.broadcast(least), h <= F.col("least")).drop("least")


def hop_counts_from_paths(journeys: DataFrame) -> DataFrame:
    """Hop counts parsed from stored path strings (split on '>', parts stripped)."""
    parts = F.transform(F.split(F.col("path"), ">"), lambda p: strip_space(p))
    n = F.size("parts")
    hops = (journeys.where(F.col("path").isNotNull()).select(parts.alias("parts"))
            .where(n > 1)
            .select(F.inline(F.arrays_zip(F.slice("parts", 1, n - 1).alias("start_state"),
                                          F.slice("parts", 2, n - 1).alias("end_state")))))
    return hops.groupBy("start_state", "end_state").agg(F.count(F.lit(1)).alias("cnt"))


def journey_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Users new, stale, same or changed between a stored and a rebuilt journey table."""
    s = stored.where(F.col("uid").isNotNull()).select(
        "uid", *[F.col(c).alias(f"s_{c}") for c in JOURNEY_VALUE_COLUMNS], F.lit(True).alias("in_s"))
    r = rebuilt.where(F.col("uid").isNotNull()).select(
        "uid", *[F.col(c).alias(f"r_{c}") for c in JOURNEY_VALUE_COLUMNS], F.lit(True).alias("in_r"))
    j = s.join(r, "uid", "full_outer")
    same = F.lit(True)
    for c in JOURNEY_VALUE_COLUMNS:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
    status = (F.when(F.col("in_s").isNull(), "new").when(F.col("in_r").isNull(), "stale")
              .when(same, "same").otherwise("changed"))
    counts = j.groupBy(status.alias("status")).agg(F.countDistinct("uid").alias("users"))
    spark = stored.sparkSession
    statuses = spark.createDataFrame([(s,) for s in DRIFT_STATUSES], "status string")
    return (statuses.join(F.broadcast(counts), "status", "left")
            .select("status", F.coalesce("users", F.lit(0)).cast("long").alias("users")))
