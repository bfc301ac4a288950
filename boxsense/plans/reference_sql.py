"""Reference SQL (DuckDB dialect) for the reports, used to test them.

Each constant is a complete query over views named after the fleet tables
(activity_log, fetches, status_labels, cat_profiles, households) and states what
the report of the same name returns for the evaluation date 2026-10-12. The
statements are deliberately plain: windows over whole devices, a range join for
the bands, full outer joins, so they check the Spark plans by another route.
Times are compared as UTC instants; dates are taken from epoch arithmetic so
the DuckDB session time zone does not matter.
"""

from __future__ import annotations

D = "TIMESTAMPTZ '2026-10-12 00:00:00+00'"


def _day(n: int) -> str:
    """Midnight UTC n days after the evaluation date (negative: before)."""
    return f"({D} + INTERVAL '{n} days')"


UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"


def utc_date(c: str) -> str:
    return UTC_DATE.format(c=c)


_BASE = rf"""
fetch_order AS (
    SELECT fid, row_number() OVER (ORDER BY req IS NULL, req, fid) AS ord
    FROM (SELECT DISTINCT a.fetch_id AS fid, f.requested_at AS req
          FROM activity_log a LEFT JOIN fetches f ON a.fetch_id = f.fetch_id)
),
history AS (
    SELECT household_id, device_id, event_id, ts, action_kind, action, logged_at, fetch_id
    FROM (
        SELECT a.*, o.ord, min(o.ord) OVER (PARTITION BY a.household_id, a.ts) AS first_ord
        FROM activity_log a JOIN fetch_order o ON a.fetch_id = o.fid
    ) WHERE ord = first_ord
),
typed AS (
    SELECT h.household_id, h.device_id, h.event_id, h.ts, h.logged_at,
        CASE
            WHEN h.action_kind = 'status' THEN sl.label
            WHEN h.action_kind = 'text' AND starts_with(h.action, 'Pet Weight Recorded') THEN 'Pet Weight Recorded'
            WHEN h.action_kind = 'text' AND starts_with(h.action, 'Clean Cycles') THEN 'Clean Cycles'
        END AS event_type,
        CASE
            WHEN h.action_kind = 'text' AND starts_with(h.action, 'Pet Weight Recorded')
                THEN TRY_CAST(nullif(regexp_extract(h.action, '([0-9]+\.?[0-9]*)[ \t\n\x0B\f\r]*lbs', 1), '') AS DOUBLE)
            WHEN h.action_kind = 'text' AND starts_with(h.action, 'Clean Cycles')
                THEN TRY_CAST(nullif(regexp_extract(h.action, '([0-9]+)\n?$', 1), '') AS DOUBLE)
        END AS value,
        h.action AS raw
    FROM history h LEFT JOIN status_labels sl ON h.action_kind = 'status' AND h.action = sl.status
    WHERE h.ts IS NOT NULL AND h.action IS NOT NULL
),
events AS (SELECT * FROM typed WHERE event_type IS NOT NULL),
bands AS (
    SELECT household_id, cat_name, profile_id, priority,
        avg_weight - weight_range AS lo, avg_weight + weight_range AS hi
    FROM cat_profiles WHERE avg_weight IS NOT NULL AND weight_range IS NOT NULL
),
weights AS (
    SELECT *, row_number() OVER () AS rid FROM events
    WHERE event_type = 'Pet Weight Recorded' AND value IS NOT NULL AND ts < {_day(1)}
),
visits AS (
    SELECT household_id, device_id, event_id, ts, value, cat_name FROM (
        SELECT w.*, b.cat_name,
            row_number() OVER (PARTITION BY w.rid ORDER BY b.priority DESC, b.profile_id DESC) AS pick
        FROM weights w JOIN bands b
          ON w.household_id = b.household_id AND w.value BETWEEN b.lo AND b.hi
    ) WHERE pick = 1
),
all_visits AS (
    SELECT household_id, device_id, event_id, ts, value, cat_name, logged_at FROM (
        SELECT w.*, b.cat_name,
            row_number() OVER (PARTITION BY w.rid ORDER BY b.priority DESC, b.profile_id DESC) AS pick
        FROM (SELECT *, row_number() OVER () AS rid FROM events
              WHERE event_type = 'Pet Weight Recorded' AND value IS NOT NULL) w
        JOIN bands b ON w.household_id = b.household_id AND w.value BETWEEN b.lo AND b.hi
    ) WHERE pick = 1
),
stats AS (
    SELECT household_id, cat_name, avg(value) AS mean_weight, stddev_samp(value) AS stddev_weight,
        count(*) AS n_readings
    FROM visits WHERE ts >= {_day(-6)} AND ts <= {D}
    GROUP BY household_id, cat_name
),
trimmed AS (
    SELECT v.* FROM visits v JOIN stats s USING (household_id, cat_name)
    WHERE abs(v.value - s.mean_weight) <= 2 * s.stddev_weight
),
periods AS (
    SELECT household_id, cat_name, period, count(*) AS n_readings,
        (2 * sum(CAST(round(value * 1000000) AS BIGINT)) + count(*) * 10000) // (count(*) * 20000) AS avg_h
    FROM (
        SELECT *, CASE WHEN ts >= {_day(-6)} AND ts <= {_day(-4)} THEN 'past'
                       WHEN ts >= {_day(-3)} AND ts <= {_day(-1)} THEN 'current' END AS period
        FROM trimmed
    ) WHERE period IS NOT NULL
    GROUP BY household_id, cat_name, period
),
compared AS (
    SELECT coalesce(p.household_id, c.household_id) AS household_id,
        coalesce(p.cat_name, c.cat_name) AS cat_name,
        p.avg_h AS past_h, c.avg_h AS current_h, p.avg_h - c.avg_h AS diff_h
    FROM (SELECT * FROM periods WHERE period = 'past') p
    FULL OUTER JOIN (SELECT * FROM periods WHERE period = 'current') c
      ON p.household_id = c.household_id AND p.cat_name = c.cat_name
),
weight_alerts AS (
    SELECT household_id, DATE '2026-10-12' AS date, cat_name,
        'weight_trajectory_detection' AS rule_triggered,
        cat_name || ' weight changed by ' || CAST(diff_h / 100.0 AS VARCHAR) || ', from '
            || CAST(past_h / 100.0 AS VARCHAR) || ' to ' || CAST(current_h / 100.0 AS VARCHAR) AS details,
        CAST(NULL AS TIMESTAMPTZ) AS evidence_ts
    FROM compared WHERE diff_h > 50
),
day_counts AS (
    SELECT household_id, cat_name, {utc_date('ts')} AS visit_date,
        CAST({utc_date('ts')} - DATE '2026-10-06' AS INTEGER) AS day_index, count(*) AS daily_count
    FROM visits WHERE ts >= {_day(-6)} AND ts <= {D}
    GROUP BY ALL
),
slopes AS (
    SELECT household_id, cat_name, count(*) AS n_days,
        count(*) * sum(day_index * daily_count) - sum(day_index) * sum(daily_count) AS num,
        count(*) * sum(day_index * day_index) - sum(day_index) * sum(day_index) AS den
    FROM day_counts GROUP BY household_id, cat_name
),
trend_alerts AS (
    SELECT household_id, DATE '2026-10-12' AS date, cat_name,
        'upward_usage_trend_detection' AS rule_triggered,
        cat_name || ' has been using the litter box more over the past 6 days' AS details,
        CAST(NULL AS TIMESTAMPTZ) AS evidence_ts
    FROM slopes WHERE den > 0 AND 2 * num > den
),
seen AS (
    SELECT DISTINCT household_id, cat_name FROM visits WHERE ts >= {D} AND ts < {_day(1)}
),
absence_alerts AS (
    SELECT household_id, DATE '2026-10-12' AS date, cat_name, 'missed_day_detection' AS rule_triggered,
        cat_name || ' was not seen using the litter box today' AS details,
        CAST(NULL AS TIMESTAMPTZ) AS evidence_ts
    FROM (SELECT DISTINCT household_id, cat_name FROM cat_profiles EXCEPT SELECT * FROM seen)
),
daily AS (
    SELECT * FROM weight_alerts UNION ALL SELECT * FROM trend_alerts UNION ALL SELECT * FROM absence_alerts
),
windows AS (
    SELECT household_id, cat_name, to_timestamp(floor(epoch(ts) / 7200) * 7200) AS window_start,
        count(*) AS visit_count
    FROM visits WHERE ts >= {D} AND ts < {_day(1)}
    GROUP BY ALL
),
spike_alerts AS (
    SELECT household_id, DATE '2026-10-12' AS date, cat_name, 'sudden_usage_spike_detection' AS rule_triggered,
        'over 2 hours, ' || cat_name || ' used the litter box ' || visit_count || ' times' AS details,
        window_start AS evidence_ts
    FROM windows WHERE visit_count > 3
),
numbered AS (
    SELECT *, sum(CASE WHEN event_type = 'Cat Detected' THEN 1 ELSE 0 END) OVER (
        PARTITION BY household_id, device_id ORDER BY ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
    FROM events WHERE ts >= {_day(-6)} AND ts < {_day(1)}
),
rolled AS (
    SELECT household_id, device_id, session_id,
        min(ts) FILTER (WHERE event_type = 'Cat Detected') AS start_time,
        max(ts) FILTER (WHERE event_type = 'Clean Cycle Complete') AS end_time,
        first(value ORDER BY ts, event_id) FILTER (WHERE event_type = 'Pet Weight Recorded' AND value IS NOT NULL) AS value
    FROM numbered GROUP BY household_id, device_id, session_id
),
sessions AS (
    SELECT *, (epoch_us(end_time) // 1000000) - (epoch_us(start_time) // 1000000) - 480 AS session_duration
    FROM rolled WHERE start_time IS NOT NULL AND end_time IS NOT NULL
),
named_sessions AS (
    SELECT household_id, device_id, session_id, start_time, end_time, value, session_duration, cat_name FROM (
        SELECT s.*, b.cat_name,
            row_number() OVER (PARTITION BY s.household_id, s.device_id, s.session_id
                               ORDER BY b.priority DESC, b.profile_id DESC) AS pick
        FROM sessions s JOIN bands b ON s.household_id = b.household_id AND s.value BETWEEN b.lo AND b.hi
    ) WHERE pick = 1
),
baseline AS (
    SELECT household_id, cat_name, avg(session_duration) AS mean_duration,
        stddev_samp(session_duration) AS stddev_duration, count(*) AS n_sessions
    FROM named_sessions WHERE start_time < {D}
    GROUP BY household_id, cat_name
),
scored AS (
    SELECT s.household_id, s.device_id, s.session_id, s.cat_name, s.start_time, s.session_duration,
        b.mean_duration, b.stddev_duration,
        abs(s.session_duration - b.mean_duration) / nullif(b.stddev_duration, 0) AS z_score
    FROM named_sessions s JOIN baseline b USING (household_id, cat_name)
    WHERE s.start_time >= {D}
),
duration_alerts AS (
    SELECT household_id, DATE '2026-10-12' AS date, cat_name, 'visit_duration_anomaly_detection' AS rule_triggered,
        cat_name || ' was in the litter box for an anomalous duration of ' || session_duration || ' seconds' AS details,
        start_time AS evidence_ts
    FROM scored WHERE z_score > 2
),
hourly AS (SELECT * FROM spike_alerts UNION ALL SELECT * FROM duration_alerts)
"""


def _q(select: str, ctes: str = "") -> str:
    extra = ",\n" + ctes.strip() if ctes.strip() else ""
    return "WITH " + _BASE.strip() + extra + "\n" + select.strip() + "\n"


HISTORY_MERGE_ALL = _q("SELECT * FROM history")
PARSE_EVENTS = _q(
    """
SELECT household_id, device_id, event_id, ts, event_type, value, raw FROM (
    SELECT a.household_id, a.device_id, a.event_id, a.ts,
        CASE WHEN a.action_kind = 'status' THEN sl.label
             WHEN a.action_kind = 'text' AND starts_with(a.action, 'Pet Weight Recorded') THEN 'Pet Weight Recorded'
             WHEN a.action_kind = 'text' AND starts_with(a.action, 'Clean Cycles') THEN 'Clean Cycles' END AS event_type,
        CASE WHEN a.action_kind = 'text' AND starts_with(a.action, 'Pet Weight Recorded')
                THEN TRY_CAST(nullif(regexp_extract(a.action, '([0-9]+\\.?[0-9]*)[ \\t\\n\\x0B\\f\\r]*lbs', 1), '') AS DOUBLE)
             WHEN a.action_kind = 'text' AND starts_with(a.action, 'Clean Cycles')
                THEN TRY_CAST(nullif(regexp_extract(a.action, '([0-9]+)\\n?$', 1), '') AS DOUBLE) END AS value,
        a.action AS raw
    FROM activity_log a LEFT JOIN status_labels sl ON a.action_kind = 'status' AND a.action = sl.status
    WHERE a.ts IS NOT NULL AND a.action IS NOT NULL
) WHERE event_type IS NOT NULL
"""
)
ATTRIBUTE_VISITS = _q("SELECT * FROM visits")
WEIGHT_STATS = _q("SELECT * FROM stats")
TRIM_OUTLIERS = _q("SELECT * FROM trimmed")
PERIOD_AVERAGES = _q(
    "SELECT household_id, cat_name, period, avg_h / 100.0 AS average_weight, n_readings FROM periods"
)
COMPARE_PERIODS = _q(
    """
SELECT household_id, cat_name, past_h / 100.0 AS past_average, current_h / 100.0 AS current_average,
    diff_h / 100.0 AS difference
FROM compared
"""
)
DAILY_COUNTS = _q("SELECT * FROM day_counts")
USAGE_SLOPE = _q(
    "SELECT household_id, cat_name, n_days, CAST(num AS DOUBLE) / nullif(den, 0) AS slope FROM slopes"
)
WINDOW_COUNTS = _q(
    """
SELECT household_id, cat_name, window_start, window_start + INTERVAL '2 hours' AS window_end, visit_count
FROM windows
"""
)
SEEN_TODAY = _q("SELECT * FROM seen")
DETECT_WEIGHT_DROP = _q("SELECT * FROM weight_alerts")
DETECT_USAGE_TREND = _q("SELECT * FROM trend_alerts")
DETECT_ABSENCE = _q("SELECT * FROM absence_alerts")
DAILY_ALERTS = _q("SELECT * FROM daily")
DETECT_USAGE_SPIKE = _q("SELECT * FROM spike_alerts")
SESSION_IDS = _q(
    "SELECT household_id, device_id, event_id, ts, event_type, value, session_id FROM numbered"
)
SESSION_ROLLUP = _q(
    "SELECT household_id, device_id, session_id, start_time, end_time, value, session_duration FROM sessions"
)
ATTRIBUTE_SESSIONS = _q("SELECT * FROM named_sessions")
DURATION_BASELINE = _q("SELECT * FROM baseline")
SCORE_DURATIONS = _q("SELECT * FROM scored")
DETECT_DURATION_ANOMALY = _q("SELECT * FROM duration_alerts")
HOURLY_ALERTS = _q("SELECT * FROM hourly")


# --- reports over the raw table and the whole history ----------------------------

ACTIVITY_SCAN = "SELECT household_id, device_id, event_id, ts, action_kind, action, logged_at, fetch_id FROM activity_log"

HISTORY_CAP = """
SELECT household_id, device_id, event_id, ts, action_kind, action, logged_at, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY household_id, device_id
        ORDER BY ts DESC NULLS LAST, event_id DESC, fetch_id DESC) AS rn
    FROM activity_log
) WHERE rn <= 100
"""

EVENT_DEDUP_BY_IDENTITY = """
SELECT household_id, device_id, event_id,
    arg_min_null(ts, fetch_id) AS ts, arg_min_null(action_kind, fetch_id) AS action_kind,
    arg_min_null(action, fetch_id) AS action, arg_min_null(logged_at, fetch_id) AS logged_at,
    count(*) AS copies, count(DISTINCT fetch_id) AS fetches, min(fetch_id) AS first_fetch_id
FROM activity_log GROUP BY household_id, device_id, event_id
"""

INCREMENTAL_MERGE = """
WITH early_order AS (
    SELECT fetch_id, row_number() OVER (ORDER BY requested_at, fetch_id) AS ord
    FROM fetches WHERE requested_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'
),
stored AS (
    SELECT household_id, device_id, event_id, ts, action_kind, action, logged_at, fetch_id FROM (
        SELECT a.*, o.ord, min(o.ord) OVER (PARTITION BY a.household_id, a.ts) AS first_ord
        FROM activity_log a JOIN early_order o ON a.fetch_id = o.fetch_id
    ) WHERE ord = first_ord
),
fetched AS (
    SELECT a.* FROM activity_log a JOIN fetches f ON a.fetch_id = f.fetch_id
    WHERE f.requested_at >= TIMESTAMPTZ '2026-10-01 00:00:00+00'
)
SELECT * FROM stored
UNION ALL
SELECT * FROM fetched f WHERE NOT EXISTS (
    SELECT 1 FROM stored s WHERE s.household_id = f.household_id AND s.ts IS NOT DISTINCT FROM f.ts)
"""

_STATUS_ROWS = PARSE_EVENTS.replace(
    "WHERE a.ts IS NOT NULL AND a.action IS NOT NULL",
    "WHERE a.ts IS NOT NULL AND a.action IS NOT NULL AND {cond}",
)
STATUS_NORMALIZE = _STATUS_ROWS.format(cond="a.action_kind = 'status'")
WEIGHT_EXTRACT = _STATUS_ROWS.format(
    cond="a.action_kind = 'text' AND starts_with(a.action, 'Pet Weight Recorded')"
)
CYCLE_COUNT_EXTRACT = _STATUS_ROWS.format(
    cond="a.action_kind = 'text' AND starts_with(a.action, 'Clean Cycles') AND NOT starts_with(a.action, 'Pet Weight Recorded')"
)

CALENDAR_SLICE = _q(
    f"""
SELECT household_id, device_id, event_id, ts, event_type, value, raw FROM events
WHERE ts >= {_day(-6)} AND ts <= {_day(-3)}
"""
)

WHOLE_DAY_WEIGHT_DROP = _q(
    """
SELECT household_id, DATE '2026-10-12' AS date, cat_name, 'weight_trajectory_detection' AS rule_triggered,
    cat_name || ' weight changed by ' || CAST(dh / 100.0 AS VARCHAR) || ', from '
        || CAST(ph / 100.0 AS VARCHAR) || ' to ' || CAST(ch / 100.0 AS VARCHAR) AS details,
    CAST(NULL AS TIMESTAMPTZ) AS evidence_ts
FROM wd_cmp WHERE dh > 50
""",
    f"""
wd_stats AS (
    SELECT household_id, cat_name, avg(value) AS m, stddev_samp(value) AS s
    FROM visits WHERE ts >= {_day(-6)} AND ts < {D} GROUP BY household_id, cat_name
),
wd_trim AS (
    SELECT v.* FROM visits v JOIN wd_stats s USING (household_id, cat_name)
    WHERE v.ts >= {_day(-6)} AND v.ts < {D} AND abs(v.value - s.m) <= 2 * s.s
),
wd_per AS (
    SELECT household_id, cat_name,
        CASE WHEN ts < {_day(-3)} THEN 'past' ELSE 'current' END AS period,
        (2 * sum(CAST(round(value * 1000000) AS BIGINT)) + count(*) * 10000) // (count(*) * 20000) AS h
    FROM wd_trim GROUP BY ALL
),
wd_cmp AS (
    SELECT p.household_id, p.cat_name, p.h AS ph, c.h AS ch, p.h - c.h AS dh
    FROM (SELECT * FROM wd_per WHERE period = 'past') p
    JOIN (SELECT * FROM wd_per WHERE period = 'current') c USING (household_id, cat_name)
)
""",
)

ROLLING_USAGE_SPIKE = _q(
    f"""
SELECT DISTINCT household_id, DATE '2026-10-12' AS date, cat_name, 'rolling_usage_spike_detection' AS rule_triggered,
    'over 2 hours, ' || cat_name || ' used the litter box ' || c || ' times' AS details, ts AS evidence_ts
FROM (
    SELECT household_id, cat_name, ts, count(*) OVER (
        PARTITION BY household_id, cat_name ORDER BY epoch_us(ts)
        RANGE BETWEEN 7199999999 PRECEDING AND CURRENT ROW) AS c
    FROM visits WHERE ts >= {D} AND ts < {_day(1)}
) WHERE c > 3
"""
)

def _digest_ctes(source: str, rule_order: tuple[str, ...]) -> str:
    """CTEs `subjects` and `bodies` rendering the alerts of CTE `source`."""
    pos = " ".join(f"WHEN '{r}' THEN {i + 1}" for i, r in enumerate(rule_order))
    return f"""
ranked AS (
    SELECT *, CASE rule_triggered {pos} ELSE {len(rule_order) + 1} END AS pos FROM {source}
),
blocks AS (
    SELECT household_id, date, cat_name, min(pos) AS first_pos,
        cat_name || ' (' || count(*) || CASE WHEN count(*) > 1 THEN ' alerts):' ELSE ' alert):' END || chr(10)
        || string_agg('  - ' || rule_triggered || CASE WHEN details = '' THEN '' ELSE ': ' || details END, chr(10)
            ORDER BY pos, evidence_ts NULLS FIRST, details) AS block
    FROM ranked GROUP BY household_id, date, cat_name
),
bodies AS (
    SELECT household_id, date, trim(string_agg(block, chr(10) || chr(10) ORDER BY first_pos, cat_name)) AS body
    FROM blocks GROUP BY household_id, date
),
subjects AS (
    SELECT d.household_id, d.date, h.recipient,
        coalesce(h.digest_prefix, 'Pet') || ' alert: ' || string_agg(DISTINCT d.cat_name, ', ' ORDER BY d.cat_name)
            || ' (' || count(*) || ' total)' AS subject
    FROM {source} d LEFT JOIN households h ON d.household_id = h.household_id
    GROUP BY d.household_id, d.date, h.digest_prefix, h.recipient
)
"""


_DAILY_ORDER = ("weight_trajectory_detection", "upward_usage_trend_detection", "missed_day_detection")
_HOURLY_ORDER = ("sudden_usage_spike_detection", "visit_duration_anomaly_detection")

DIGEST_SUBJECT = _q("SELECT household_id, date, subject FROM subjects", _digest_ctes("daily", _DAILY_ORDER))
DIGEST_BODY = _q("SELECT household_id, date, body FROM bodies", _digest_ctes("daily", _DAILY_ORDER))
_OUTBOX = """
SELECT s.household_id, s.date, s.recipient, s.subject, b.body
FROM subjects s JOIN bodies b ON s.household_id = b.household_id AND s.date = b.date
"""
DIGEST_OUTBOX = _q(_OUTBOX, _digest_ctes("daily", _DAILY_ORDER))
HOURLY_DIGEST_OUTBOX = _q(_OUTBOX, _digest_ctes("hourly", _HOURLY_ORDER))

DEVICE_STATUS_DAILY = _q(
    f"""
SELECT household_id, device_id, {utc_date('ts')} AS event_date, event_type, count(*) AS events
FROM events GROUP BY ALL
"""
)

CLEAN_CYCLE_DAILY = _q(
    """
SELECT household_id, device_id, event_date,
    arg_min(value, (ts, event_id)) AS first_count, arg_max(value, (ts, event_id)) AS last_count,
    count(*) AS readings,
    arg_max(value, (ts, event_id)) - arg_min(value, (ts, event_id)) AS cycles,
    count(*) FILTER (WHERE value < prev) AS decreases
FROM (
    SELECT *, lag(value) OVER (PARTITION BY household_id, device_id, event_date ORDER BY ts, event_id) AS prev
    FROM counters
) GROUP BY household_id, device_id, event_date
""",
    f"""
counters AS (
    SELECT *, {utc_date('ts')} AS event_date FROM events
    WHERE event_type = 'Clean Cycles' AND value IS NOT NULL
)
""",
)

FETCH_COVERAGE_GAPS = """
SELECT household_id, device_id, gap_start, window_start AS gap_end,
    (epoch_us(window_start) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT *, max(requested_at) OVER (PARTITION BY household_id, device_id
        ORDER BY window_start, requested_at, fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
    FROM (
        SELECT * FROM fetches WHERE status = 'ok'
        QUALIFY window_start < requested_at
            OR window_start = min(window_start) OVER (PARTITION BY household_id, device_id)
            OR requested_at = max(requested_at) OVER (PARTITION BY household_id, device_id)
    )
) WHERE window_start > gap_start
"""

FETCH_CAP_HITS = """
SELECT f.fetch_id, f.household_id, f.device_id, f.requested_at, f.record_cap,
    count(a.fetch_id) AS returned, min(a.ts) AS oldest_ts
FROM fetches f LEFT JOIN activity_log a ON a.fetch_id = f.fetch_id
GROUP BY f.fetch_id, f.household_id, f.device_id, f.requested_at, f.record_cap
HAVING count(a.fetch_id) >= f.record_cap
"""

LATE_EVENT_REPORT = f"""
WITH firsts AS (
    SELECT household_id, device_id, event_id, arg_min_null(ts, fetch_id) AS ts, arg_min_null(logged_at, fetch_id) AS logged_at
    FROM activity_log GROUP BY household_id, device_id, event_id
),
delays AS (
    SELECT household_id, {utc_date('ts')} AS event_date,
        CAST(trunc((epoch_us(logged_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay,
        {utc_date('logged_at')} > {utc_date('ts')} AS next_day
    FROM firsts WHERE ts IS NOT NULL
)
SELECT household_id, event_date, count(*) AS events, count(*) FILTER (WHERE delay > 3600) AS late_events,
    count(*) FILTER (WHERE next_day) AS next_day_events, max(delay) AS max_delay_seconds
FROM delays GROUP BY household_id, event_date
"""

UNATTRIBUTED_WEIGHTS = _q(
    f"""
SELECT household_id, {utc_date('ts')} AS reading_date, count(*) AS readings,
    count(*) FILTER (WHERE value IS NULL) AS null_values,
    count(*) FILTER (WHERE value IS NOT NULL AND NOT matched) AS unmatched,
    min(value) FILTER (WHERE value IS NOT NULL AND NOT matched) AS min_unmatched,
    max(value) FILTER (WHERE value IS NOT NULL AND NOT matched) AS max_unmatched
FROM (
    SELECT e.*, EXISTS (SELECT 1 FROM bands b WHERE b.household_id = e.household_id
                        AND e.value BETWEEN b.lo AND b.hi) AS matched
    FROM events e WHERE event_type = 'Pet Weight Recorded'
) GROUP BY ALL
"""
)

PROFILE_BAND_OVERLAPS = """
WITH b AS (
    SELECT household_id, profile_id, cat_name, priority, avg_weight - weight_range AS lo, avg_weight + weight_range AS hi
    FROM cat_profiles WHERE avg_weight IS NOT NULL AND weight_range IS NOT NULL
)
SELECT w.household_id, w.profile_id AS winner_profile_id, l.profile_id AS loser_profile_id,
    w.cat_name AS winner_name, l.cat_name AS loser_name,
    greatest(w.lo, l.lo) AS overlap_low, least(w.hi, l.hi) AS overlap_high
FROM b w JOIN b l ON w.household_id = l.household_id AND w.profile_id <> l.profile_id
    AND (w.priority > l.priority OR (w.priority = l.priority AND w.profile_id > l.profile_id))
WHERE greatest(w.lo, l.lo) <= least(w.hi, l.hi)
"""

_SESSION_HISTORY_CTES = """
all_numbered AS (
    SELECT *, sum(CASE WHEN event_type = 'Cat Detected' THEN 1 ELSE 0 END) OVER (
        PARTITION BY household_id, device_id ORDER BY ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM events
),
all_rolled AS (
    SELECT household_id, device_id, sid,
        min(ts) FILTER (WHERE event_type = 'Cat Detected') AS start_time,
        max(ts) FILTER (WHERE event_type = 'Clean Cycle Complete') AS end_time,
        first(value ORDER BY ts, event_id) FILTER (WHERE event_type = 'Pet Weight Recorded' AND value IS NOT NULL) AS value
    FROM all_numbered GROUP BY household_id, device_id, sid
),
sh AS (
    SELECT household_id, device_id, start_time, end_time, value, session_duration, cat_name FROM (
        SELECT s.*, (epoch_us(s.end_time) // 1000000) - (epoch_us(s.start_time) // 1000000) - 480 AS session_duration,
            b.cat_name,
            row_number() OVER (PARTITION BY s.household_id, s.device_id, s.sid
                               ORDER BY b.priority DESC, b.profile_id DESC) AS pick
        FROM all_rolled s JOIN bands b ON s.household_id = b.household_id AND s.value BETWEEN b.lo AND b.hi
        WHERE s.start_time IS NOT NULL AND s.end_time IS NOT NULL
    ) WHERE pick = 1
)
"""

SESSION_HISTORY = _q("SELECT * FROM sh", _SESSION_HISTORY_CTES)

TAG_AGREEMENT = _q(
    """
SELECT t.household_id, t.cat_name, count(*) AS tags, count(s.cat_name) AS matched,
    count(*) FILTER (WHERE s.cat_name = t.cat_name) AS agreed,
    CASE WHEN count(s.cat_name) > 0 THEN count(*) FILTER (WHERE s.cat_name = t.cat_name) / count(s.cat_name) END AS agreement
FROM visit_tags t LEFT JOIN sh s
  ON s.household_id = t.household_id AND s.device_id = t.device_id AND s.start_time = t.visit_ts
GROUP BY t.household_id, t.cat_name
""",
    _SESSION_HISTORY_CTES,
)

CAT_DAILY_SUMMARY = _q(
    """
SELECT coalesce(v.household_id, s.household_id) AS household_id, coalesce(v.cat_name, s.cat_name) AS cat_name,
    coalesce(v.day, s.day) AS day, coalesce(v.visits, 0) AS visits, v.min_weight, v.mean_weight, v.max_weight,
    coalesce(s.sessions, 0) AS sessions, s.mean_duration
FROM v_day v FULL OUTER JOIN s_day s
  ON v.household_id = s.household_id AND v.cat_name = s.cat_name AND v.day = s.day
""",
    _SESSION_HISTORY_CTES
    + f""",
v_day AS (
    SELECT household_id, cat_name, {utc_date('ts')} AS day, count(*) AS visits,
        min(value) AS min_weight, avg(value) AS mean_weight, max(value) AS max_weight
    FROM all_visits GROUP BY ALL
),
s_day AS (
    SELECT household_id, cat_name, {utc_date('start_time')} AS day, count(*) AS sessions,
        avg(session_duration) AS mean_duration
    FROM sh GROUP BY ALL
)
""",
)

ABSENCE_STREAKS = _q(
    """
SELECT household_id, cat_name, min(day) AS streak_start, max(day) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY household_id, cat_name ORDER BY day) AS INTEGER) AS grp
    FROM missing
) GROUP BY household_id, cat_name, grp
""",
    f"""
hh_span AS (
    SELECT household_id, min({utc_date('ts')}) AS f, max({utc_date('ts')}) AS l FROM events GROUP BY household_id
),
cal AS (
    SELECT c.household_id, c.cat_name, CAST(unnest(generate_series(s.f, s.l, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT household_id, cat_name FROM cat_profiles) c JOIN hh_span s USING (household_id)
),
missing AS (
    SELECT * FROM cal
    EXCEPT
    SELECT household_id, cat_name, {utc_date('ts')} AS day FROM all_visits
)
""",
)

PROFILE_QUALITY_CHECK = r"""
SELECT profile_id, household_id, cat_name, problems FROM (
    SELECT p.profile_id, p.household_id, p.cat_name, list_filter([
        CASE WHEN p.avg_weight IS NULL OR p.weight_range IS NULL THEN 'null_weight' END,
        CASE WHEN p.weight_range <= 0 THEN 'nonpositive_range' END,
        CASE WHEN p.cat_name <> p.trimmed THEN 'name_whitespace' END,
        CASE WHEN count(*) OVER (PARTITION BY p.household_id, lower(p.trimmed)) > 1 THEN 'name_clash' END,
        CASE WHEN p.priority IS NOT NULL AND count(*) OVER (PARTITION BY p.household_id, p.priority) > 1
             THEN 'priority_clash' END,
        CASE WHEN h.household_id IS NULL THEN 'unknown_household' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM (SELECT *, regexp_replace(cat_name, '^\s+|\s+$', '', 'g') AS trimmed FROM cat_profiles) p
    LEFT JOIN (SELECT DISTINCT household_id FROM households) h ON p.household_id = h.household_id
) WHERE len(problems) > 0
"""

DEVICE_FAULT_DAILY = _q(
    f"""
SELECT household_id, device_id, {utc_date('ts')} AS event_date, count(*) AS fault_events,
    list_sort(list_distinct(list(event_type))) AS fault_types, min(ts) AS first_fault_ts, max(ts) AS last_fault_ts,
    count(*) >= 3 AS needs_attention
FROM events
WHERE event_type IN ('Cat Sensor Fault', 'Dump Home Position Fault', 'Dump Position Fault', 'Home Position Fault',
    'Over Torque Fault', 'Pinch Detect', 'Startup Cat Sensor Fault', 'Startup Pinch Detect')
GROUP BY ALL
"""
)


# --- replays: every evaluation date of the span, one run per date ---------------------

_RUNS = """
runs AS (
    SELECT d, to_timestamp((d - DATE '1970-01-01') * 86400) AS m
    FROM (SELECT CAST(unnest(generate_series(DATE '2026-09-13', DATE '2026-10-18', INTERVAL 1 DAY)) AS DATE) AS d)
)
"""


def _daily_runs(p: str, visit_filter: str = "TRUE") -> str:
    """CTEs `{p}daily` holding the daily suite of every run date in `runs`."""
    return f"""
{p}rv AS (
    SELECT r.d, r.m, v.* FROM runs r JOIN all_visits v
      ON v.ts >= r.m - INTERVAL 6 DAY AND v.ts < r.m + INTERVAL 1 DAY AND {visit_filter}
),
{p}stats AS (
    SELECT d, household_id, cat_name, avg(value) AS mw, stddev_samp(value) AS sw
    FROM {p}rv WHERE ts <= m GROUP BY d, household_id, cat_name
),
{p}per AS (
    SELECT d, household_id, cat_name, period,
        (2 * sum(CAST(round(value * 1000000) AS BIGINT)) + count(*) * 10000) // (count(*) * 20000) AS h
    FROM (
        SELECT v.*, CASE WHEN v.ts >= v.m - INTERVAL 6 DAY AND v.ts <= v.m - INTERVAL 4 DAY THEN 'past'
                         WHEN v.ts >= v.m - INTERVAL 3 DAY AND v.ts <= v.m - INTERVAL 1 DAY THEN 'current' END AS period
        FROM {p}rv v JOIN {p}stats s USING (d, household_id, cat_name)
        WHERE abs(v.value - s.mw) <= 2 * s.sw
    ) WHERE period IS NOT NULL GROUP BY ALL
),
{p}cmp AS (
    SELECT p.d, p.household_id, p.cat_name, p.h AS ph, c.h AS ch, p.h - c.h AS dh
    FROM (SELECT * FROM {p}per WHERE period = 'past') p
    JOIN (SELECT * FROM {p}per WHERE period = 'current') c USING (d, household_id, cat_name)
),
{p}counts AS (
    SELECT d, household_id, cat_name, CAST({utc_date('ts')} - (d - 6) AS BIGINT) AS x, count(*) AS y
    FROM {p}rv WHERE ts <= m GROUP BY ALL
),
{p}slopes AS (
    SELECT d, household_id, cat_name,
        count(*) * sum(x * y) - sum(x) * sum(y) AS num, count(*) * sum(x * x) - sum(x) * sum(x) AS den
    FROM {p}counts GROUP BY d, household_id, cat_name
),
{p}seen AS (SELECT DISTINCT d, household_id, cat_name FROM {p}rv WHERE ts >= m),
{p}daily AS (
    SELECT household_id, d AS date, cat_name, 'weight_trajectory_detection' AS rule_triggered,
        cat_name || ' weight changed by ' || CAST(dh / 100.0 AS VARCHAR) || ', from '
            || CAST(ph / 100.0 AS VARCHAR) || ' to ' || CAST(ch / 100.0 AS VARCHAR) AS details,
        CAST(NULL AS TIMESTAMPTZ) AS evidence_ts
    FROM {p}cmp WHERE dh > 50
    UNION ALL
    SELECT household_id, d, cat_name, 'upward_usage_trend_detection',
        cat_name || ' has been using the litter box more over the past 6 days', CAST(NULL AS TIMESTAMPTZ)
    FROM {p}slopes WHERE den > 0 AND 2 * num > den
    UNION ALL
    SELECT household_id, d, cat_name, 'missed_day_detection',
        cat_name || ' was not seen using the litter box today', CAST(NULL AS TIMESTAMPTZ)
    FROM (
        SELECT r.d, c.household_id, c.cat_name
        FROM runs r CROSS JOIN (SELECT DISTINCT household_id, cat_name FROM cat_profiles) c
        EXCEPT SELECT * FROM {p}seen
    )
)
"""


_HOURLY_RUNS = """
hr_windows AS (
    SELECT d, household_id, cat_name, to_timestamp(floor(epoch(ts) / 7200) * 7200) AS ws, count(*) AS n
    FROM r_rv WHERE ts >= m GROUP BY ALL
),
hr_numbered AS (
    SELECT r.d, r.m, e.*, sum(CASE WHEN e.event_type = 'Cat Detected' THEN 1 ELSE 0 END) OVER (
        PARTITION BY r.d, e.household_id, e.device_id ORDER BY e.ts
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM runs r JOIN events e ON e.ts >= r.m - INTERVAL 6 DAY AND e.ts < r.m + INTERVAL 1 DAY
),
hr_rolled AS (
    SELECT d, m, household_id, device_id, sid,
        min(ts) FILTER (WHERE event_type = 'Cat Detected') AS start_time,
        max(ts) FILTER (WHERE event_type = 'Clean Cycle Complete') AS end_time,
        first(value ORDER BY ts, event_id) FILTER (WHERE event_type = 'Pet Weight Recorded' AND value IS NOT NULL) AS value
    FROM hr_numbered GROUP BY d, m, household_id, device_id, sid
),
hr_named AS (
    SELECT * FROM (
        SELECT s.*, (epoch_us(s.end_time) // 1000000) - (epoch_us(s.start_time) // 1000000) - 480 AS dur, b.cat_name,
            row_number() OVER (PARTITION BY s.d, s.household_id, s.device_id, s.sid
                               ORDER BY b.priority DESC, b.profile_id DESC) AS pick
        FROM hr_rolled s JOIN bands b ON s.household_id = b.household_id AND s.value BETWEEN b.lo AND b.hi
        WHERE s.start_time IS NOT NULL AND s.end_time IS NOT NULL
    ) WHERE pick = 1
),
hr_base AS (
    SELECT d, household_id, cat_name, avg(dur) AS md, stddev_samp(dur) AS sd
    FROM hr_named WHERE start_time < m GROUP BY d, household_id, cat_name
),
hourly_runs AS (
    SELECT household_id, d AS date, cat_name, 'sudden_usage_spike_detection' AS rule_triggered,
        'over 2 hours, ' || cat_name || ' used the litter box ' || n || ' times' AS details, ws AS evidence_ts
    FROM hr_windows WHERE n > 3
    UNION ALL
    SELECT s.household_id, s.d, s.cat_name, 'visit_duration_anomaly_detection',
        s.cat_name || ' was in the litter box for an anomalous duration of ' || s.dur || ' seconds', s.start_time
    FROM hr_named s JOIN hr_base b USING (d, household_id, cat_name)
    WHERE s.start_time >= s.m AND abs(s.dur - b.md) / nullif(b.sd, 0) > 2
)
"""

_REPLAY_CTES = _RUNS + "," + _daily_runs("r_")
ALERT_REPLAY_BACKFILL = _q("SELECT * FROM r_daily", _REPLAY_CTES)
HOURLY_REPLAY_BACKFILL = _q("SELECT * FROM hourly_runs", _REPLAY_CTES + "," + _HOURLY_RUNS)
ALERT_DEDUP = _q(
    """
SELECT household_id, date, cat_name, rule_triggered, details, evidence_ts, count(*) AS occurrences
FROM (SELECT * FROM r_daily UNION ALL SELECT * FROM hourly_runs)
GROUP BY ALL
""",
    _REPLAY_CTES + "," + _HOURLY_RUNS,
)
FLEET_ALERT_ROLLUP = _q(
    """
SELECT date, rule_triggered, count(*) AS alerts, count(DISTINCT household_id) AS households,
    count(DISTINCT (household_id, cat_name)) AS cats
FROM r_daily GROUP BY date, rule_triggered
""",
    _REPLAY_CTES,
)
ALERT_STORE_UPSERT = _q(
    """
SELECT household_id, date, 'daily' AS suite, cat_name, rule_triggered, details, evidence_ts FROM r_daily
UNION ALL
SELECT household_id, date, 'hourly', cat_name, rule_triggered, details, evidence_ts FROM hourly_runs
""",
    _REPLAY_CTES + "," + _HOURLY_RUNS,
)
LATE_ALERT_CHANGES = _q(
    """
SELECT *, 'added_late' AS change FROM (SELECT * FROM r_daily EXCEPT ALL SELECT * FROM k_daily)
UNION ALL
SELECT *, 'withdrawn_late' FROM (SELECT * FROM k_daily EXCEPT ALL SELECT * FROM r_daily)
""",
    _REPLAY_CTES + "," + _daily_runs("k_", "v.logged_at < r.m + INTERVAL 1 DAY"),
)


# --- persisted tables read back -----------------------------------------------------

HISTORY_REFRESH = _q(
    f"SELECT history.*, {utc_date('ts')} AS event_date FROM history"
)
HISTORY_APPEND = (
    "SELECT m.*, "
    + UTC_DATE.format(c="m.ts")
    + " AS event_date FROM (\n"
    + INCREMENTAL_MERGE
    + "\n) m"
)
ACTIVITY_EXPORT_INGEST = _q(
    f"""
SELECT household_id, device_id, event_id, ts, event_type, value, raw, {utc_date('ts')} AS event_date FROM events
"""
)
