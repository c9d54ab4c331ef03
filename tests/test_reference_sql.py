"""Each query with reference SQL returns the same rows as DuckDB at sf0.01."""

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from touchcredit.plans import attribution, credit, paths
from touchcredit.plans.attribution_sql import ORACLE_SQL

QUERIES = {
    "weekly_first_touch": paths.weekly_first_touch,
    "top_converting_paths": paths.top_converting_paths,
    "touch_quality_report": attribution.touch_quality_report,
    "channel_name_variants": attribution.channel_name_variants,
    "journey_snapshot_drift": paths.journey_snapshot_drift,
    "visit_journeys": attribution.visit_journeys,
    "touch_credit_ledger": credit.touch_credit_ledger,
    "user_journeys": attribution.user_journeys,
    "visit_order": attribution.visit_order,
    "first_touch": attribution.first_touch,
    "last_touch": attribution.last_touch,
    "base_conversion_rate": attribution.base_conversion_rate,
    "conversions_by_date": attribution.conversions_by_date,
    "journey_length_histogram": attribution.journey_length_histogram,
    "conversion_rate_by_first_channel": attribution.conversion_rate_by_first_channel,
    "path_conversion_rates": paths.path_conversion_rates,
    "touch_dedup": attribution.touch_dedup,
    "channel_touch_summary": attribution.channel_touch_summary,
    "daily_touches_by_channel": attribution.daily_touches_by_channel,
    "long_journey_users": attribution.long_journey_users,
    "time_to_conversion": attribution.time_to_conversion,
    "transition_counts": attribution.transition_counts,
    "transition_matrix": attribution.transition_matrix,
    "matrix_check": attribution.matrix_check,
    "snapshot_transition_counts": paths.snapshot_transition_counts,
}
TABLES = ("touchpoints", "touch_feed", "journey_snapshot", "campaigns", "attribution_snapshot")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(name, spark, sf001, duck):
    df = QUERIES[name](spark, sf001)
    expected = duck.execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected)
