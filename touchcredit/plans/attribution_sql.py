"""Reference SQL (DuckDB dialect) stating what the attribution queries return.

Each constant is a complete query over the tables registered as views under
their own names (touchpoints, campaigns, journey_snapshot, ...).  The tests
run them next to the Spark queries and compare the rows.
"""

# Space, tab, carriage return and line feed: the white space around channel names.
_WS = "' ' || chr(9) || chr(13) || chr(10)"
_RESOLVED = (f"CASE WHEN trim(channel, {_WS}) IN ('', 'Start', 'Conversion', 'Null') THEN NULL "
             f"ELSE trim(channel, {_WS}) END")

# Touches with resolved channel and their position in touch order.
_ORDERED = f"""t AS (SELECT uid, time, conversion, {_RESOLVED} AS ch FROM touchpoints),
o AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY time NULLS FIRST, conversion NULLS FIRST,
                                   ch NULLS FIRST) AS rn,
             dense_rank() OVER (PARTITION BY uid ORDER BY time NULLS FIRST) AS vr FROM t)"""

# One row per journey: first/last channel, flag of the last flagged touch, touches.
_JOURNEYS = _ORDERED + """,
j AS (SELECT uid,
             arg_min(ch, rn) FILTER (WHERE ch IS NOT NULL) AS first_ch,
             arg_max(ch, rn) FILTER (WHERE ch IS NOT NULL) AS last_ch,
             arg_max(conversion, rn) FILTER (WHERE conversion IS NOT NULL) AS conversion,
             count(*) AS touches,
             string_agg(ch, ' > ' ORDER BY rn) AS chs,
             coalesce(list(ch ORDER BY rn) FILTER (WHERE ch IS NOT NULL), []) AS channels,
             list(vr ORDER BY rn) AS visiting_order
      FROM o GROUP BY uid)"""


def _single_touch(column: str, model: str) -> str:
    return f"""WITH {_JOURNEYS},
c AS (SELECT {column} AS channel, count(*) AS n FROM j WHERE conversion = 1 GROUP BY 1),
tot AS (SELECT sum(n) AS d FROM c)
SELECT '{model}' AS attribution_model, channel,
       CAST(((200 * n + d) // (2 * d)) AS DOUBLE) / 100 AS attribution_percent
FROM c, tot WHERE channel IS NOT NULL"""


USER_JOURNEYS_SQL = f"""WITH {_JOURNEYS}
SELECT uid,
       'Start > ' || CASE WHEN chs IS NULL THEN '' ELSE chs || ' > ' END
         || CASE WHEN conversion = 1 THEN 'Conversion' ELSE 'Null' END AS path,
       first_ch AS first_interaction, last_ch AS last_interaction, conversion,
       visiting_order, channels
FROM j"""

VISIT_ORDER_SQL = """SELECT uid, time, interaction, channel, conversion,
       dense_rank() OVER (PARTITION BY uid ORDER BY time NULLS FIRST) AS visit_order
FROM touchpoints"""

FIRST_TOUCH_SHARES_SQL = _single_touch("first_ch", "first_touch")
LAST_TOUCH_SHARES_SQL = _single_touch("last_ch", "last_touch")

BASE_CONVERSION_RATE_SQL = f"""WITH {_JOURNEYS},
c AS (SELECT CASE WHEN conversion = 1 THEN 'Conversion' ELSE 'Impression' END AS interaction_type,
             count(*) AS n FROM j GROUP BY 1),
tot AS (SELECT sum(n) AS d FROM c)
SELECT interaction_type, n AS count, CAST(((20000 * n + d) // (2 * d)) AS DOUBLE) / 100 AS percent
FROM c, tot"""

CONVERSIONS_BY_DATE_SQL = """SELECT CAST(time AS DATE) AS date, 'Conversion' AS interaction_type, count(*) AS count
FROM touchpoints WHERE conversion = 1 AND time IS NOT NULL GROUP BY 1"""

JOURNEY_LENGTH_HISTOGRAM_SQL = f"""WITH {_JOURNEYS}
SELECT touches, count(*) AS journeys, count(*) FILTER (WHERE conversion = 1) AS converting
FROM j GROUP BY touches"""

CONVERSION_RATE_BY_FIRST_CHANNEL_SQL = f"""WITH {_JOURNEYS}
SELECT first_ch AS channel, count(*) AS journeys, count(*) FILTER (WHERE conversion = 1) AS conversions,
       (count(*) FILTER (WHERE conversion = 1)) / count(*) AS conversion_rate
FROM j GROUP BY first_ch"""

PATH_CONVERSION_RATES_SQL = f"""WITH {_JOURNEYS}
SELECT channels, count(*) AS journeys, count(*) FILTER (WHERE conversion = 1) AS conversions,
       (count(*) FILTER (WHERE conversion = 1)) / count(*) AS conversion_rate
FROM j GROUP BY channels"""

TOUCH_DEDUP_SQL = """SELECT uid, time, interaction, channel, conversion, count(*) AS copies
FROM touchpoints GROUP BY ALL"""

CHANNEL_TOUCH_SUMMARY_SQL = f"""SELECT {_RESOLVED} AS channel, count(*) AS touches, count(DISTINCT uid) AS users,
       count(*) FILTER (WHERE conversion = 1) AS conversions
FROM touchpoints GROUP BY 1"""

DAILY_TOUCHES_BY_CHANNEL_SQL = f"""SELECT CAST(time AS DATE) AS date, {_RESOLVED} AS channel, count(*) AS touches,
       count(*) FILTER (WHERE conversion = 1) AS conversions
FROM touchpoints WHERE time IS NOT NULL GROUP BY 1, 2"""

LONG_JOURNEY_USERS_SQL = f"""SELECT uid, count(*) AS touches, min(time) AS first_time, max(time) AS last_time,
       count(*) FILTER (WHERE conversion = 1) AS conversions, count(DISTINCT {_RESOLVED}) AS distinct_channels
FROM touchpoints WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) >= 200"""

TIME_TO_CONVERSION_SQL = f"""WITH {_JOURNEYS},
m AS (SELECT uid, min(time) AS first_time, max(time) FILTER (WHERE conversion = 1) AS conversion_time
      FROM touchpoints GROUP BY uid)
SELECT j.uid, j.first_ch AS first_channel, m.first_time, m.conversion_time,
       CAST(epoch(m.conversion_time) - epoch(m.first_time) AS BIGINT) AS seconds
FROM j JOIN m ON j.uid = m.uid WHERE j.conversion = 1 AND j.uid IS NOT NULL"""

# Hops: Start to the first channel, channel to channel, last channel (or Start) to the outcome.
_HOPS = _JOURNEYS + """,
c AS (SELECT uid, rn, ch, lag(ch) OVER (PARTITION BY uid ORDER BY rn) AS prev FROM o WHERE ch IS NOT NULL),
hops AS (SELECT coalesce(prev, 'Start') AS start_state, ch AS end_state FROM c
         UNION ALL
         SELECT coalesce(last_ch, 'Start'), CASE WHEN conversion = 1 THEN 'Conversion' ELSE 'Null' END FROM j)"""

TRANSITION_COUNTS_SQL = f"""WITH {_HOPS}
SELECT start_state, end_state, count(*) AS cnt FROM hops GROUP BY 1, 2"""

TRANSITION_MATRIX_SQL = f"""WITH {_HOPS},
k AS (SELECT start_state, end_state, count(*) AS cnt FROM hops GROUP BY 1, 2)
SELECT start_state, end_state, cnt / sum(cnt) OVER (PARTITION BY start_state) AS transition_probability FROM k"""

MATRIX_CHECK_SQL = f"""WITH {_HOPS},
k AS (SELECT start_state, end_state, count(*) AS cnt FROM hops GROUP BY 1, 2),
m AS (SELECT start_state, cnt / sum(cnt) OVER (PARTITION BY start_state) AS p FROM k)
SELECT start_state, round(sum(p), 2) AS total_probability FROM m GROUP BY 1"""

SNAPSHOT_TRANSITION_COUNTS_SQL = f"""WITH p AS (
  SELECT list_transform(string_split(path, '>'), lambda x: trim(x, {_WS})) AS parts
  FROM journey_snapshot WHERE path IS NOT NULL),
h AS (SELECT parts[i] AS start_state, parts[i + 1] AS end_state
      FROM p, range(1, len(parts)) r(i))
SELECT start_state, end_state, count(*) AS cnt FROM h GROUP BY 1, 2"""

CHANNEL_SPEND_SQL = f"""SELECT campaign_id, trim(e.key, {_WS}) AS channel, e.value AS pct_spend,
       round(total_spend_in_dollars * e.value, 2) AS dollar_spend
FROM (SELECT campaign_id, total_spend_in_dollars, unnest(map_entries(channel_spend)) AS e
      FROM campaigns WHERE channel_spend IS NOT NULL)"""

WEEKLY_FIRST_TOUCH_SQL = f"""WITH {_JOURNEYS},
w AS (SELECT uid, CAST(date_trunc('week', min(time)) AS DATE) AS week_start FROM touchpoints
      WHERE time IS NOT NULL GROUP BY uid),
c AS (SELECT week_start, first_ch AS channel, count(*) AS n FROM j JOIN w ON j.uid IS NOT DISTINCT FROM w.uid
      WHERE conversion = 1 GROUP BY 1, 2),
s AS (SELECT *, sum(n) OVER (PARTITION BY week_start) AS d FROM c)
SELECT week_start, channel, CAST(((200 * n + d) // (2 * d)) AS DOUBLE) / 100 AS attribution_percent
FROM s WHERE channel IS NOT NULL"""

TOP_CONVERTING_PATHS_SQL = f"""WITH {_JOURNEYS},
c AS (SELECT channels, count(*) FILTER (WHERE conversion = 1) AS conversions, count(*) AS journeys FROM j GROUP BY channels)
SELECT row_number() OVER (ORDER BY conversions DESC, channels) AS rank, channels, conversions, journeys
FROM c WHERE conversions > 0 QUALIFY rank <= 20"""

TOUCH_QUALITY_SQL = f"""WITH t AS (SELECT *, trim(channel, {_WS}) AS trimmed FROM touchpoints)
SELECT unnest(['null_uid', 'null_time', 'null_channel', 'blank_channel', 'reserved_channel', 'untrimmed_channel',
               'null_conversion', 'bad_conversion', 'repeated_row', 'total_rows']) AS check,
       unnest([count_if(uid IS NULL), count_if(time IS NULL), count_if(channel IS NULL), count_if(trimmed = ''),
               count_if(trimmed IN ('Start', 'Conversion', 'Null')), count_if(trimmed != '' AND trimmed != channel),
               count_if(conversion IS NULL), count_if(conversion NOT IN (0, 1)),
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM touchpoints)), count(*)]) AS failing
FROM t"""

CHANNEL_NAME_VARIANTS_SQL = f"""SELECT channel AS raw_channel, {_RESOLVED} AS resolved, lower({_RESOLVED}) AS folded, count(*) AS touches
FROM touchpoints WHERE channel IS NOT NULL GROUP BY channel"""

JOURNEY_SNAPSHOT_DRIFT_SQL = f"""WITH r AS ({USER_JOURNEYS_SQL}),
s AS (SELECT CASE WHEN s.uid IS NULL THEN 'new' WHEN r.uid IS NULL THEN 'stale'
                  WHEN (s.path, s.first_interaction, s.last_interaction, s.conversion, s.visiting_order) IS NOT DISTINCT FROM
                       (r.path, r.first_interaction, r.last_interaction, r.conversion, r.visiting_order) THEN 'same'
                  ELSE 'changed' END AS status, coalesce(s.uid, r.uid) AS uid
      FROM (SELECT * FROM journey_snapshot WHERE uid IS NOT NULL) s
      FULL JOIN (SELECT * FROM r WHERE uid IS NOT NULL) r ON s.uid = r.uid)
SELECT k.status, count(DISTINCT s.uid) AS users
FROM (SELECT unnest(['new', 'stale', 'same', 'changed']) AS status) k LEFT JOIN s ON s.status = k.status GROUP BY k.status"""

# A visit ends at a pause of more than twelve hours.
VISIT_JOURNEYS_SQL = f"""WITH t AS (SELECT uid, time, conversion, {_RESOLVED} AS ch FROM touchpoints WHERE time IS NOT NULL),
g AS (SELECT *, CASE WHEN time - lag(time) OVER w <= INTERVAL 12 HOURS THEN 0 ELSE 1 END AS opens,
             row_number() OVER w AS rn
      FROM t WINDOW w AS (PARTITION BY uid ORDER BY time, conversion NULLS FIRST, ch NULLS FIRST)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY uid ORDER BY rn) AS visit FROM g),
j AS (SELECT uid, visit, min(time) AS start_time, max(time) AS end_time, count(*) AS touches, string_agg(ch, ' > ' ORDER BY rn) AS chs,
             arg_min(ch, rn) FILTER (WHERE ch IS NOT NULL) AS first_ch, arg_max(ch, rn) FILTER (WHERE ch IS NOT NULL) AS last_ch,
             arg_max(conversion, rn) FILTER (WHERE conversion IS NOT NULL) AS conversion
      FROM v GROUP BY uid, visit)
SELECT uid, visit, start_time, end_time, touches,
       'Start > ' || CASE WHEN chs IS NULL THEN '' ELSE chs || ' > ' END
         || CASE WHEN conversion = 1 THEN 'Conversion' ELSE 'Null' END AS path, first_ch, last_ch, conversion
FROM j"""

TOUCH_CREDIT_LEDGER_SQL = f"""WITH {_JOURNEYS},
k AS (SELECT o.uid, o.time, o.ch, o.rn, epoch_us(o.time) AS us FROM o JOIN j ON o.uid IS NOT DISTINCT FROM j.uid
      WHERE j.conversion = 1 AND o.ch IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY rn) AS position, count(*) OVER u AS n,
             coalesce(pow(2, (coalesce(us, min(us) OVER u) - max(us) OVER u) / (7 * 86400000000.0)), 1) AS weight
      FROM k WINDOW u AS (PARTITION BY uid))
SELECT uid, position, time, ch AS channel, CAST(position = 1 AS DOUBLE), CAST(position = n AS DOUBLE), 1 / n,
       weight / sum(weight) OVER (PARTITION BY uid) AS time_decay
FROM p"""

ORACLE_SQL = {
    "weekly_first_touch": WEEKLY_FIRST_TOUCH_SQL,
    "top_converting_paths": TOP_CONVERTING_PATHS_SQL,
    "touch_quality_report": TOUCH_QUALITY_SQL,
    "channel_name_variants": CHANNEL_NAME_VARIANTS_SQL,
    "journey_snapshot_drift": JOURNEY_SNAPSHOT_DRIFT_SQL,
    "visit_journeys": VISIT_JOURNEYS_SQL,
    "touch_credit_ledger": TOUCH_CREDIT_LEDGER_SQL,
    "user_journeys": USER_JOURNEYS_SQL,
    "visit_order": VISIT_ORDER_SQL,
    "first_touch": FIRST_TOUCH_SHARES_SQL,
    "last_touch": LAST_TOUCH_SHARES_SQL,
    "base_conversion_rate": BASE_CONVERSION_RATE_SQL,
    "conversions_by_date": CONVERSIONS_BY_DATE_SQL,
    "journey_length_histogram": JOURNEY_LENGTH_HISTOGRAM_SQL,
    "conversion_rate_by_first_channel": CONVERSION_RATE_BY_FIRST_CHANNEL_SQL,
    "path_conversion_rates": PATH_CONVERSION_RATES_SQL,
    "touch_dedup": TOUCH_DEDUP_SQL,
    "channel_touch_summary": CHANNEL_TOUCH_SUMMARY_SQL,
    "daily_touches_by_channel": DAILY_TOUCHES_BY_CHANNEL_SQL,
    "long_journey_users": LONG_JOURNEY_USERS_SQL,
    "time_to_conversion": TIME_TO_CONVERSION_SQL,
    "transition_counts": TRANSITION_COUNTS_SQL,
    "transition_matrix": TRANSITION_MATRIX_SQL,
    "matrix_check": MATRIX_CHECK_SQL,
    "snapshot_transition_counts": SNAPSHOT_TRANSITION_COUNTS_SQL,
}
