"""Small hand-built inputs with values worked out by hand."""

import datetime as dt

from touchcredit.sources.tables import CAMPAIGN_SCHEMA, TOUCHPOINT_SCHEMA


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# Five journeys: three convert; Email and Search only.
GOLDEN_TOUCHES = [
    ("u1", ts("2024-01-01 09:00:00"), "impression", "Email", 0),
    ("u1", ts("2024-01-01 10:00:00"), "conversion", "Search", 1),
    ("u2", ts("2024-01-01 09:00:00"), "impression", "Search", 0),
    ("u2", ts("2024-01-02 10:00:00"), "conversion", "Email", 1),
    ("u3", ts("2024-01-01 09:00:00"), "impression", "Email", 0),
    ("u3", ts("2024-01-02 09:00:00"), "impression", "Email", 0),
    ("u4", ts("2024-01-01 11:00:00"), "impression", "Email", 0),
    ("u4", ts("2024-01-02 11:00:00"), "conversion", "Search", 1),
    ("u5", ts("2024-01-03 09:00:00"), "impression", "Search", 0),
]

GOLDEN_CAMPAIGN = [("c1", 1000.0, {"Email": 0.25, "Search": 0.75}, ts("2024-01-01 00:00:00"))]


def touches(spark, rows):
    return spark.createDataFrame(rows, TOUCHPOINT_SCHEMA)


def campaigns(spark, rows):
    return spark.createDataFrame(rows, CAMPAIGN_SCHEMA)
