"""Stored tables across runs and interruptions, the feed stream's batches, and reports by hand."""

import datetime as dt
import uuid

import pytest

from tests.fixtures import touches
from touchcredit.operators import markov as M
from touchcredit.operators import journeys as J
from touchcredit.operators import paths as P
from touchcredit.operators import reports as R
from touchcredit.session import fresh_folder
from touchcredit.sources.catalog import TableStore


def at(hour, minute=0):
    return dt.datetime(2024, 1, 1, hour, minute)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_store_reopens_and_repeats_an_interrupted_write(spark, monkeypatch):
    root, name = fresh_folder(spark, "test-store"), f"t_{uuid.uuid4().hex[:8]}"
    store = TableStore.open(spark, root, name)
    store.save(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), "t")
    source = spark.createDataFrame([("b", 3)], "k string, v int")

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:  # the data is written, its history row is not
        patched.setattr(TableStore, "_record", stop)
        with pytest.raises(KeyboardInterrupt):
            store.upsert(source, "t", ["k"])
    again = TableStore.open(spark, root, name)
    assert rows(again.table("t")) == [("a", 1), ("b", 2)]
    assert rows(again.upsert(source, "t", ["k"])) == [("a", 1), ("b", 3)]
    assert rows(spark.table(f"{name}.t")) == [("a", 1), ("b", 3)]
    assert [r.operation for r in again.history("t").orderBy("version").collect()] == ["CREATE", "MERGE"]
    assert not TableStore.open(spark, root, name, reset=True).exists("t")


def test_channels_that_differ_in_case_stay_apart(spark):
    matrix = spark.createDataFrame([("Start", "email", 0.25), ("Start", "Email", 0.75)],
                                   "start_state string, end_state string, transition_probability double")
    assert M.matrix_wide(matrix).first().probability_by_end_state == {"email": 0.25, "Email": 0.75}


def test_touches_after_conversions(spark):
    log = touches(spark, [
        ("twice", at(1), "i", "A", 1), ("twice", at(3), "i", "A", 1),
        ("goes on", at(1), "i", "A", 1), ("goes on", at(1, 5), "i", "A", 0), ("goes on", at(9), "i", "B", 0),
        ("once", at(1), "i", "A", 0), ("once", at(2), "i", "A", 1), ("never", at(1), "i", "A", 0)])
    assert rows(R.post_conversion_touches(log, J.journey_summary(log))) == [("goes on", 1, 2, 0), ("twice", 2, 0, 1)]


def test_pairs_count_the_journey_without_user(spark):
    log = touches(spark, [(None, at(1), "i", "B", 0), (None, at(2), "i", "A", 1), ("u", at(1), "i", "A", 0),
                          ("u", at(2), "i", "B", 0), ("u", at(3), "i", None, None)])
    assert rows(P.channel_pair_cooccurrence(log)) == [("A", "B", 2, 1)]


# Made-up landed lines: the second file repeats a line of the first and holds one that is two days late.
FEED = [
    ("1.csv", at(1), 1, "u1,2024-01-01 00:10:00,impression,A,0"), ("1.csv", at(1), 2, "u1,2024-01-03 00:20:00,conversion,B,1"),
    ("2.csv", at(2), 1, "u1,2024-01-01 00:10:00,impression,A,0"), ("2.csv", at(2), 2, "u2,n/a,impression,A,0"),
    ("3.csv", at(3), 1, "u2,2024-01-03 00:30:00,impression,A,0"),
]
