"""Stored-table jobs: load, build, merge and report into a TableStore.

Each job takes a store and DataFrames, writes its tables through the store
(which versions every write and records it in the audit history) and
returns the stored result read back from storage, so downstream steps start
from files rather than from a long lineage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators import credit as C
from touchcredit.operators import journeys as J
from touchcredit.operators import markov as M
from touchcredit.operators import paths as P
from touchcredit.operators import reports as R
from touchcredit.operators import spend as S
from touchcredit.operators import touch as TM
from touchcredit.session import settle
from touchcredit.sources import feed as FD
from touchcredit.sources.catalog import TableStore, buckets_for, matched
from touchcredit.sources.csv_files import read_lines, repeated_files
from touchcredit.sources.tables import BRONZE_SCHEMA, CAMPAIGN_SCHEMA, TOUCH_FIELDS, conform, without_origin

BRONZE = "bronze"
QUARANTINE = "touch_quarantine"
INGESTED_FILES = "ingested_files"
GOLD_JOURNEYS = "gold_user_journey"
GOLD_ATTRIBUTION = "gold_attribution"
TRANSITION_COUNTS = "markov_state_transitions"
TRANSITION_MATRIX = "transition_matrix"
AD_SPEND = "gold_ad_spend"
TOUCH_CREDITS = "touch_credits"
JOURNEY_MERGES = "journey_merges"
DAILY_ATTRIBUTION = "daily_attribution"
JOURNEY_TABLE_COLUMNS = ["uid", "path", "first_interaction", "last_interaction", "conversion",
                         "visiting_order"]
DEFAULT_SPLIT = ("Search Ads", "Social Feed", "Display Network", "Video Preroll", "Email Newsletter")


def bronze_touches(store: TableStore) -> DataFrame:
    """The bronze log with its declared columns, without the origin of each touch."""
    return store.table(BRONZE).select(*TOUCH_FIELDS)


def load_bronze(store: TableStore, touchpoints: DataFrame, reset: bool = False) -> DataFrame:
    """Store the raw touchpoint log unchanged as the bronze table, laid out by user.

    Refuses to replace an existing bronze table unless ``reset``, which also removes what feed loads have added.
    """
    if store.exists(BRONZE) and not reset:
        raise FileExistsError(f"{store.database}.{BRONZE} exists; pass reset=True to reload it")
    store.save(without_origin(touchpoints), BRONZE, mode="overwrite", keys=["uid"], buckets=buckets_for(touchpoints.count()))
    return bronze_touches(store)


def store_journeys(store: TableStore, journeys: DataFrame) -> DataFrame:
    """Store a journey table that merges will bring up to date, laid out by user."""
    buckets = buckets_for(store.num_rows(BRONZE)) if store.exists(BRONZE) else 16
    return store.save(journeys.select(*JOURNEY_TABLE_COLUMNS), GOLD_JOURNEYS, keys=["uid"], buckets=buckets)


def build_gold_journeys(store: TableStore, touches: DataFrame | None = None) -> DataFrame:
    """Journeys of all bronze touches, stored range-clustered by uid (created only if absent).

    Touches are clustered before their journeys are built, as a busy user's journey is too large a row to be moved about.
    """
    if store.exists(GOLD_JOURNEYS):
        return store.table(GOLD_JOURNEYS)
    rows = store.num_rows(BRONZE) if touches is None else touches.count()
    touches = bronze_touches(store) if touches is None else touches
    return store.save(J.user_journeys(touches, ranges=J.partitions_for(store.spark, rows)), GOLD_JOURNEYS)


def build_touch_attribution(store: TableStore) -> DataFrame:
    """First- then last-touch shares of the gold journeys, stored as the gold attribution table."""
    journeys = store.table(GOLD_JOURNEYS)
    shares = TM.stack_models(TM.first_touch(journeys), TM.last_touch(journeys))
    return store.save(shares, GOLD_ATTRIBUTION, mode="ignore")


def markov_merge(store: TableStore, touches: DataFrame, method: str = M.DEPTH_FIRST, counts: DataFrame | None = None) -> DataFrame:
    """Fit the matrix to all journeys, store counts and matrix, merge Markov shares into attribution.

    ``counts`` are the stored ``journey_counts`` of the touches, if there are any yet.
    """
    hops = M.transition_counts(touches) if counts is None else M.hops_of(counts)
    counts = store.save(hops, TRANSITION_COUNTS, mode="overwrite")
    matrix = store.save(M.transition_matrix(counts), TRANSITION_MATRIX, mode="overwrite")
    shares = M.markov_shares(M.removal_effects(M.conversion_probability(matrix, method)))
    rows = shares.select("attribution_model", "channel", "attribution_percent")
    return store.upsert(rows, GOLD_ATTRIBUTION, ["attribution_model", "channel"])


def refresh_attribution(store: TableStore, feed: DataFrame) -> DataFrame:
    """One refresh: ingest new files, bring the stored journeys up to date, merge all models' shares.

    Shares come from every row of the refreshed journey table, read as stored.  Without new files
    nothing changes.  All tables change at once, so a stopped refresh can be repeated.
    """
    with store.together():
        refresh_journeys(store, ingest_feed(store, feed))
        journeys = store.table(GOLD_JOURNEYS)
        matrix = M.transition_matrix(P.hop_counts_from_paths(journeys))
        markov = M.markov_shares(M.removal_effects(M.conversion_probability(matrix)))
        shares = TM.stack_models(TM.first_touch(journeys), TM.last_touch(journeys),
                                 markov.select("attribution_model", "channel", "attribution_percent"))
        return store.upsert(shares, GOLD_ATTRIBUTION, ["attribution_model", "channel"])


def spend_report(store: TableStore, campaigns: DataFrame, touches: DataFrame,
                 method: str = M.DEPTH_FIRST, counts: DataFrame | None = None) -> DataFrame:
    """Store spend, attributed conversions, cost per acquisition and budget tables (replaced on rerun).

    ``counts`` are the stored ``journey_counts`` of the touches, if there are any yet.
    """
    counts = settle(M.journey_counts(touches)) if counts is None else counts
    credits = M.credits_of(counts)
    comparison = settle(C.rounded_shares(credits, M.hops_of(counts), method))
    spend = store.save(S.channel_spend(campaigns), "exploded_gold_ad_spend", mode="overwrite")
    attributed = store.save(R.attributed_from_credits(comparison, credits), "attribution_by_model_type",
                            mode="overwrite")
    cpa = store.save(S.cost_per_acquisition(spend, attributed), "cpa_summary", mode="overwrite")
    markov = comparison.where(F.col("attribution_model") == TM.MARKOV_CHAIN)
    proposal = store.save(S.budget_reallocation(spend, markov), "spend_optimization_view", mode="overwrite")
    store.save(S.budget_comparison(spend, proposal), "spend_optimization_final", mode="overwrite")
    return cpa


def insert_campaign(store: TableStore, campaigns: DataFrame | None, campaign_id: str = "cmp-default",
                    budget: float = 10000.0, channels: tuple[str, ...] = DEFAULT_SPLIT,
                    start: _dt.datetime = _dt.datetime(2025, 9, 1, tzinfo=_dt.timezone.utc)) -> DataFrame:
    """Create the typed campaign table, append existing campaigns, then one evenly split campaign."""
    spark = store.spark
    store.create_empty(AD_SPEND, CAMPAIGN_SCHEMA)
    if campaigns is not None:
        store.append(conform(campaigns, CAMPAIGN_SCHEMA), AD_SPEND)
    share = 1.0 / len(channels)
    row = spark.createDataFrame([(campaign_id, float(budget), {c: share for c in channels}, start)],
                                CAMPAIGN_SCHEMA)
    return store.append(row, AD_SPEND)


def ingest_feed(store: TableStore, feed: DataFrame) -> DataFrame:
    """Validate landed files not yet ingested; append good touches to the bronze log, quarantine the rest.

    The log, the quarantine and the list of ingested files change at once, so a rerun after a stop adds no
    touch twice.  Returns the touches that this run accepted, in the columns of the bronze log.
    """
    if store.exists(INGESTED_FILES):
        feed = feed.join(store.table(INGESTED_FILES).select("file_name"), "file_name", "left_anti")
    lines = settle(FD.classify_lines(feed))
    accepted = conform(lines.where(F.col("status") == FD.ACCEPTED), BRONZE_SCHEMA)
    if lines.isEmpty():
        return accepted
    rejected = lines.where(F.col("status") == FD.REJECTED).select("file_name", "line_no", "line", "reason")
    files = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count("*").alias("lines"), F.count_if(F.col("status") == FD.ACCEPTED).alias("accepted"),
        F.count_if(F.col("status") == FD.REJECTED).alias("rejected"), F.min("time").alias("min_time"), F.max("time").alias("max_time"))
    with store.together():
        store.append(accepted, BRONZE, keys=["uid"])
        store.append(rejected, QUARANTINE)
        store.append(files, INGESTED_FILES)
    return accepted


def load_folder(store: TableStore, folder: str, name_column: str | None = None) -> DataFrame:
    """Load the CSV files under ``folder`` that no earlier run has, and report on all files loaded from there.

    One row per file: its lines, how many were accepted and rejected, the span of accepted times, and the first name
    under which the same content came.  Repeated files are loaded all the same.
    """
    lines = read_lines(store.spark, folder, name_column)
    ingest_feed(store, lines)
    return (store.table(INGESTED_FILES).join(repeated_files(lines), "file_name")
            .select("file_name", "lines", "accepted", "rejected", "min_time", "max_time", "repeat_of"))


def refresh_journeys(store: TableStore, new_touches: DataFrame) -> DataFrame:
    """Rebuild the full journeys of users with new touches and merge them into the journey table.

    Affected users are the distinct uids of ``new_touches`` (NULL is one uid); each is rebuilt from all of its
    bronze touches, which must already include the new ones.  Only buckets of the log with such users are
    read.  Other stored journeys are kept as they are.
    """
    return merge_journeys(store, touches_of(store, new_touches))


def touches_of(store: TableStore, new_touches: DataFrame) -> DataFrame:
    """All touches in the log of the users of ``new_touches``, looked up once and stored."""
    return settle(store.touched(BRONZE, settle(new_touches.select("uid").distinct())))


def merge_journeys(store: TableStore, touches: DataFrame) -> DataFrame:
    """Merge the journeys of users into the journey table, from all ``touches`` of theirs."""
    return store.upsert(J.user_journeys(touches).select(*JOURNEY_TABLE_COLUMNS), GOLD_JOURNEYS, ["uid"])


def start_credit(store: TableStore) -> None:
    """Count journeys and hops of the whole bronze log, for ``shift_credit`` to keep up to date."""
    counts = settle(M.journey_counts(bronze_touches(store)))
    with store.together():
        store.save(M.credits_of(counts), TOUCH_CREDITS, mode="overwrite")
        store.save(M.hops_of(counts), TRANSITION_COUNTS, mode="overwrite")


def shift_credit(store: TableStore, before: DataFrame, after: DataFrame) -> None:
    """Bring the stored counts up to date when the touches of some users change from ``before`` to ``after``.

    Their old journeys and hops are subtracted and the new ones added; nobody else's are counted again.  The result equals
    a count of the whole log.
    """
    sides = (after.select(*TOUCH_FIELDS, F.lit(1).alias("sign"))
             .unionByName(before.select(*TOUCH_FIELDS, F.lit(-1).alias("sign"))))
    counts = settle(M.journey_counts(sides, ["uid", "sign"], by=["sign"]))
    changes = ((TOUCH_CREDITS, M.credits_of(counts), "n"), (TRANSITION_COUNTS, M.hops_of(counts), "cnt"))
    with store.together():
        for name, change, count in changes:
            old = store.table(name)
            signed = change.withColumn(count, F.col("sign") * F.col(count)).select(*old.columns)
            new = (old.unionByName(signed).groupBy(*[c for c in old.columns if c != count])
                   .agg(F.sum(count).cast("long").alias(count)).where(F.col(count) != 0))
            store.save(new, name, mode="overwrite", operation="MERGE")


def merge_day(store: TableStore, day: _dt.date, new_touches: DataFrame) -> None:
    """Merge the journeys of users with new touches, and log how many came, changed or changed their outcome.

    One row a day goes to the table ``journey_merges``.
    """
    affected = settle(new_touches.select("uid").distinct())
    held = store.touched(GOLD_JOURNEYS, affected)
    with store.together():
        refresh_journeys(store, affected)
        changed = R.journey_changes(held, store.touched(GOLD_JOURNEYS, affected))
        store.append(changed.select(F.lit(day).alias("load_date"), "inserted", "updated",
                                    F.lit(store.num_rows(GOLD_JOURNEYS)).cast("long").alias("num_rows"),
                                    "newly_converting", "no_longer_converting"), JOURNEY_MERGES)


def load_days(feed: DataFrame) -> list[_dt.date]:
    """The dates on which files arrived, in order."""
    return sorted(r[0] for r in feed.select(F.to_date("arrived_at")).distinct().collect())


def merge_daily(store: TableStore, feed: DataFrame) -> DataFrame:
    """Load the feed day by day and merge each day's users into the stored journeys.  Returns the log of merges."""
    for day in load_days(feed):
        with store.together():
            new = ingest_feed(store, feed.where(F.to_date("arrived_at") == F.lit(day)))
            merge_day(store, day, new)
    return store.table(JOURNEY_MERGES)


def refresh_daily(store: TableStore, feed: DataFrame) -> DataFrame:
    """Load the feed day by day; after each day bring journeys, counts and all models' shares up to date.

    A day's tables change at once.  Days already in the table of daily shares are left alone unless new files
    of theirs have arrived.
    """
    for day in load_days(feed):
        with store.together():
            new = ingest_feed(store, feed.where(F.to_date("arrived_at") == F.lit(day)))
            if new.isEmpty():
                if store.exists(DAILY_ATTRIBUTION) and store.table(DAILY_ATTRIBUTION, labels=[str(day)]).head(1):
                    continue
            else:
                touches = touches_of(store, new)
                merge_journeys(store, touches)
                # A file is loaded once, so touches from other files were there before.
                files = new.select("file_name").distinct()
                shift_credit(store, matched(touches, files, ["file_name"], "left_anti", few=True), touches)
            shares = C.rounded_shares(store.table(TOUCH_CREDITS), store.table(TRANSITION_COUNTS))
            store.write_load(shares.select(F.lit(day).alias("load_date"), "*"), DAILY_ATTRIBUTION, str(day))
    return store.table(DAILY_ATTRIBUTION)


def remove_users(store: TableStore, users: DataFrame) -> DataFrame:
    """Delete the touches and journeys of ``users`` (uid) and show how far each channel's credit moves.

    Returns (attribution_model, channel, share_before, share_after, touches_removed) with unrounded shares.
    """
    users = settle(users.select("uid"))
    removed = store.touched(BRONZE, users)
    before = settle(C.exact_shares(store.table(TOUCH_CREDITS), store.table(TRANSITION_COUNTS)))
    with store.together():
        store.delete(BRONZE, users)
        store.delete(GOLD_JOURNEYS, users)
        shift_credit(store, removed, removed.limit(0))
        after = C.exact_shares(store.table(TOUCH_CREDITS), store.table(TRANSITION_COUNTS))
        store.save(C.moved_shares(before, after, removed), "attribution_without_removed", mode="overwrite")
    return store.table("attribution_without_removed")
