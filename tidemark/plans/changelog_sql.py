"""Reference SQL (DuckDB dialect) for the change-log queries.

Each constant states what one query returns, written independently of the Spark plans, over
the tables ``change_messages`` and ``channel_dim`` registered as views. Tests run both and
compare the rows. Times are naive UTC timestamps.
"""

from __future__ import annotations

# Shared common table expressions: messages made unique, envelopes, typed payloads, events.
BASE = r"""
msg AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", timezone('UTC', "timestamp") AS msg_time, decode(value) AS v
  FROM change_messages
),
env AS (
  SELECT *, TRY_CAST(v AS JSON) AS j FROM msg
),
env2 AS (
  SELECT topic, "partition", "offset", msg_time, v,
         CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j
  FROM env
),
env3 AS (
  SELECT *,
         j->>'database' AS database,
         j->>'table' AS table_raw,
         lower(j->>'table') AS tbl,
         lower(j->>'type') AS op,
         coalesce(j IS NOT NULL AND (j->>'table') IS NOT NULL AND (j->>'type') IS NOT NULL
          AND json_type(j->'ts') IN ('UBIGINT', 'BIGINT')
          AND TRY_CAST(j->>'ts' AS HUGEINT) BETWEEN 0 AND 253402300799, false) AS env_ok
  FROM env2
),
parsed AS (
  SELECT *,
         CASE WHEN env_ok THEN make_timestamp(CAST(j->>'ts' AS BIGINT) * 1000000) END AS ts,
         CASE WHEN json_type(j->'data') IS NULL OR json_type(j->'data') = 'NULL' THEN NULL
              ELSE CAST(j->'data' AS VARCHAR) END AS data,
         env_ok AND tbl IN ('cl_user', 'cl_new_user_auth', 'cl_app_session')
                AND op IN ('insert', 'update', 'delete', 'bootstrap-insert') AS tracked,
         json_type(j->'data') = 'OBJECT' AS data_obj,
         CASE WHEN tbl = 'cl_user' THEN j->'data'->>'id' ELSE j->'data'->>'user_id' END AS uid_text,
         CASE WHEN tbl = 'cl_user' THEN j->'data'->>'regist_time'
              WHEN tbl = 'cl_new_user_auth' THEN j->'data'->>'gmt_create'
              ELSE j->'data'->>'last_access_time' END AS time_text
  FROM env3
),
checked AS (
  SELECT *,
         CASE WHEN regexp_full_match(uid_text, '[0-9]+') THEN TRY_CAST(uid_text AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(time_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(time_text AS TIMESTAMP) END AS row_time
  FROM parsed
),
rows AS (
  SELECT *,
         CASE WHEN NOT env_ok THEN 'bad envelope'
              WHEN tracked AND NOT (coalesce(data_obj, false) AND uid IS NOT NULL
                   AND (tbl <> 'cl_new_user_auth' OR (j->'data'->>'auth_item_code') IS NOT NULL))
                THEN 'bad payload'
              WHEN tracked AND row_time IS NULL THEN 'bad time' END AS reason,
         CASE WHEN regexp_full_match(j->'data'->>'id', '[0-9]+') THEN TRY_CAST(j->'data'->>'id' AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(j->'data'->>'channel_id', '[0-9]+')
              THEN TRY_CAST(j->'data'->>'channel_id' AS BIGINT) END AS channel_id,
         TRY_CAST(j->'data'->>'source' AS INTEGER) AS source,
         TRY_CAST(j->'data'->>'status' AS INTEGER) AS status,
         j->'data'->>'auth_item_code' AS auth_item_code,
         j->'data'->>'state' AS state,
         CASE WHEN regexp_full_match(j->'data'->>'gmt_modified', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(j->'data'->>'gmt_modified' AS TIMESTAMP) END AS modified_time
  FROM checked
),
good AS (
  SELECT * FROM rows WHERE tracked AND reason IS NULL
),
events AS (
  SELECT "partition", "offset", topic, msg_time, uid AS userId, ts, row_time AS rowTime,
         CASE WHEN tbl = 'cl_user' THEN channel_id ELSE 0 END AS channelId,
         CASE WHEN tbl = 'cl_user' THEN 'NEW_USER_REGISTER'
              WHEN tbl = 'cl_new_user_auth' THEN auth_item_code ELSE 'APP_SESSION' END AS eventType,
         CAST(ts AS DATE) AS day
  FROM good
  WHERE CAST(row_time AS DATE) = CAST(ts AS DATE)
    AND ((tbl = 'cl_user' AND op = 'insert')
      OR (tbl = 'cl_new_user_auth' AND op <> 'delete' AND state = '30')
      OR (tbl = 'cl_app_session' AND op <> 'delete'))
),
reg AS (
  SELECT userId, day, ts AS regTs, channelId AS regChannel, "partition" AS regPartition, "offset" AS regOffset
  FROM (SELECT *, row_number() OVER (PARTITION BY userId, day ORDER BY ts, "partition", "offset") AS rn
        FROM events WHERE eventType = 'NEW_USER_REGISTER')
  WHERE rn = 1
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY userId, day, eventType ORDER BY ts, "partition", "offset") AS rn
    FROM events)
  WHERE rn = 1
),
indicators AS (
  SELECT DISTINCT e.userId, r.regTs AS ts, r.regChannel AS channelId, e.eventType
  FROM events e JOIN reg r USING (userId, day)
),
channels AS (
  SELECT id AS channelId, typename AS channelType FROM channel_dim WHERE id IS NOT NULL
),
enriched AS (
  SELECT i.*, c.channelType FROM indicators i JOIN channels c USING (channelId)
),
minute_metrics AS (
  SELECT date_trunc('minute', ts) AS ts, channelType, eventType, count(*) AS quantity
  FROM enriched GROUP BY ALL
)
"""


def _with(tail: str) -> str:
    return "WITH " + BASE.strip() + "\n" + tail.strip() + "\n"


DECODE_MESSAGES = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM change_messages
"""

DEDUP_MESSAGES = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM change_messages
"""

CDC_ENVELOPES = _with("""
SELECT "partition", "offset", database, tbl AS "table", op AS operation, ts, data FROM rows WHERE env_ok
""")

FILTER_TABLE = _with("""
SELECT "partition", "offset", database, table_raw AS "table", op AS operation, ts, data
FROM rows WHERE env_ok AND table_raw = 'cl_user'
""")

CHANGE_KINDS = _with("""
SELECT "partition", "offset", op AS operation,
       CASE WHEN op IN ('insert', 'update', 'delete') THEN op ELSE 'other' END AS kind,
       op <> 'delete' AS upsert
FROM rows WHERE env_ok
""")

REJECT_BAD_RECORDS = _with("""
SELECT "partition", "offset", reason, v AS value FROM rows WHERE reason IS NOT NULL
""")

USER_ROWS = _with("""
SELECT "partition", "offset", op AS operation, ts, uid AS id, row_time AS registerTime,
       channel_id AS channelId, source, modified_time AS modifiedTime
FROM good WHERE tbl = 'cl_user'
""")

AUTH_ROWS = _with("""
SELECT "partition", "offset", op AS operation, ts, id, uid AS userId, auth_item_code AS authItemCode,
       state, row_time AS createTime, modified_time AS modifiedTime
FROM good WHERE tbl = 'cl_new_user_auth'
""")

SESSION_ROWS = _with("""
SELECT "partition", "offset", op AS operation, ts, uid AS userId, row_time AS lastAccessTime, status
FROM good WHERE tbl = 'cl_app_session'
""")

VALID_REGISTRATIONS = _with("""
SELECT "partition", "offset", op AS operation, ts, uid AS id, row_time AS registerTime,
       channel_id AS channelId, source, modified_time AS modifiedTime
FROM good WHERE tbl = 'cl_user' AND op = 'insert' AND CAST(row_time AS DATE) = CAST(ts AS DATE)
""")

VALID_AUTHS = _with("""
SELECT "partition", "offset", op AS operation, ts, id, uid AS userId, auth_item_code AS authItemCode,
       state, row_time AS createTime, modified_time AS modifiedTime
FROM good WHERE tbl = 'cl_new_user_auth' AND op <> 'delete' AND state = '30'
  AND CAST(row_time AS DATE) = CAST(ts AS DATE)
""")

VALID_SESSIONS = _with("""
SELECT "partition", "offset", op AS operation, ts, uid AS userId, row_time AS lastAccessTime, status
FROM good WHERE tbl = 'cl_app_session' AND op <> 'delete' AND CAST(row_time AS DATE) = CAST(ts AS DATE)
""")

VALID_CHANGES = _with("""
SELECT r."partition", r."offset", r.database, r.tbl AS "table", r.op AS operation, r.ts, r.data
FROM rows r JOIN events e ON r.topic = e.topic AND r."partition" = e."partition" AND r."offset" = e."offset"
""")

USER_EVENTS = _with("""
SELECT "partition", "offset", userId, ts, rowTime, channelId, eventType FROM events
""")

CHANNEL_DIMENSION = """
SELECT id AS channelId, typename AS channelType FROM channel_dim WHERE id IS NOT NULL
"""

CHANGE_VOLUME_PER_MINUTE = _with("""
SELECT date_trunc('minute', ts) AS minute, tbl AS "table", op AS operation, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(msg_time) - epoch_us(ts) > 3600000000::BIGINT) AS lateMessages
FROM rows WHERE env_ok GROUP BY ALL
""")

INGEST_LAG_REPORT = _with("""
SELECT date_trunc('hour', ts) AS hour, count(*) AS messages,
       max((epoch_us(msg_time) - epoch_us(ts)) / 1e6) AS maxDelay,
       avg((epoch_us(msg_time) - epoch_us(ts)) / 1e6) AS meanDelay
FROM rows WHERE env_ok GROUP BY ALL
""")

COHORT_EVENTS = _with("""
SELECT "partition", "offset", userId, ts, rowTime, channelId, eventType
FROM events e WHERE EXISTS (SELECT 1 FROM reg r WHERE r.userId = e.userId AND r.day = e.day)
""")

FIRST_OCCURRENCES = _with("""
SELECT f."partition", f."offset", f.userId, f.ts, f.rowTime, f.channelId, f.eventType
FROM firsts f JOIN reg r USING (userId, day)
""")

USER_INDICATORS = _with("""
SELECT userId, ts, channelId, eventType FROM indicators
""")

ATTRIBUTE_TO_REGISTRATION = USER_INDICATORS

USER_INDICATORS_UNBOUNDED = _with("""
, reg_all AS (
  SELECT userId, ts AS regTs, channelId AS regChannel FROM (
    SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, "partition", "offset") AS rn
    FROM events WHERE eventType = 'NEW_USER_REGISTER') WHERE rn = 1
)
SELECT DISTINCT e.userId, r.regTs AS ts, r.regChannel AS channelId, e.eventType
FROM events e JOIN reg_all r USING (userId)
""")

COHORT_EXPIRY = _with("""
SELECT userId, CAST(ts AS DATE) AS day, ts, channelId, list_sort(list(DISTINCT eventType)) AS seen,
       CAST(CAST(ts AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS expiresAt
FROM indicators GROUP BY userId, ts, channelId
""")

REGISTRATIONS_TODAY = _with("""
SELECT "partition", "offset", userId, ts, channelId FROM events WHERE eventType = 'NEW_USER_REGISTER'
""")

DEDUP_REGISTRATIONS = _with("""
SELECT userId, regTs AS ts, regChannel AS channelId, regPartition AS "partition", regOffset AS "offset" FROM reg
""")

CONFLICTING_REGISTRATIONS = _with("""
SELECT e.userId, e.day, count(*) AS registrations, any_value(r.regChannel) AS firstChannelId,
       list_sort(list(DISTINCT e.channelId) FILTER (WHERE e.channelId IS NOT NULL)) AS channels
FROM events e JOIN reg r USING (userId, day)
WHERE e.eventType = 'NEW_USER_REGISTER'
GROUP BY e.userId, e.day HAVING count(*) >= 2
""")

ENRICH_CHANNEL = _with("""
SELECT userId, ts, channelId, eventType, channelType FROM enriched
""")

MINUTE_INDICATORS = _with("""
SELECT * FROM minute_metrics
""")

TOTAL_REGISTRATIONS = _with("""
SELECT CAST(CAST(r.regTs AS DATE) AS TIMESTAMP) AS ts, c.channelType, 'TOTAL_NEW_USER_REGISTER' AS eventType,
       count(*) AS quantity
FROM reg r JOIN channels c ON c.channelId = r.regChannel GROUP BY ALL
""")

DAILY_MILESTONES = _with("""
SELECT CAST(ts AS DATE) AS day, channelType, eventType, CAST(sum(quantity) AS BIGINT) AS quantity
FROM minute_metrics GROUP BY ALL
""")

COHORT_CONVERSION = _with("""
, daily AS (
  SELECT CAST(ts AS DATE) AS day, channelType, eventType, sum(quantity) AS quantity FROM minute_metrics GROUP BY ALL
), regs AS (
  SELECT day, channelType, quantity AS registrants FROM daily WHERE eventType = 'NEW_USER_REGISTER'
)
SELECT d.day, d.channelType, d.eventType, CAST(d.quantity AS BIGINT) AS reached,
       CAST(r.registrants AS BIGINT) AS registrants, CAST(d.quantity AS DOUBLE) / r.registrants AS rate
FROM daily d JOIN regs r ON d.day = r.day AND d.channelType IS NOT DISTINCT FROM r.channelType
WHERE d.eventType <> 'NEW_USER_REGISTER' AND r.registrants > 0
""")

MILESTONE_DELAY_STATS = _with("""
, d AS (
  SELECT f.eventType, (epoch_us(f.ts) - epoch_us(r.regTs)) / 1e6 AS delay
  FROM firsts f JOIN reg r USING (userId, day) WHERE f.eventType <> 'NEW_USER_REGISTER'
)
SELECT eventType, count(*) AS users, avg(delay) AS meanDelay, max(delay) AS maxDelay, min(delay) AS minDelay
FROM d GROUP BY eventType
""")

LATE_MILESTONES = _with("""
SELECT date_trunc('minute', r.regTs) AS ts, f.eventType, count(*) AS total,
       count(*) FILTER (WHERE f.msg_time >= date_trunc('minute', r.regTs) + INTERVAL 1 MINUTE) AS late
FROM firsts f JOIN reg r USING (userId, day) GROUP BY ALL
""")

UNMATCHED_CHANNELS = _with("""
SELECT channelId, count(*) AS indicators, count(DISTINCT userId) AS users
FROM indicators i WHERE NOT EXISTS (SELECT 1 FROM channels c WHERE c.channelId = i.channelId)
GROUP BY channelId
""")

_mirror_template = """
SELECT {cols}, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM good WHERE tbl = '{table}')
WHERE rn = 1 AND op <> 'delete'
"""

CDC_USER_MIRROR = _with(_mirror_template.format(
    cols="uid AS id, row_time AS registerTime, channel_id AS channelId, source, modified_time AS modifiedTime",
    key="uid", table="cl_user"))

CDC_AUTH_MIRROR = _with(_mirror_template.format(
    cols="id, uid AS userId, auth_item_code AS authItemCode, state, row_time AS createTime, "
         "modified_time AS modifiedTime",
    key="id", table="cl_new_user_auth"))

CDC_SESSION_MIRROR = _with(_mirror_template.format(
    cols="uid AS userId, row_time AS lastAccessTime, status", key="uid", table="cl_app_session"))

ENRICH_CHANNEL_STREAM = _with("""
SELECT r.userId, r.regTs AS ts, r.regChannel AS channelId, c.channelType
FROM reg r JOIN channels c ON c.channelId = r.regChannel
""")

COHORT_RETENTION = _with("""
, regs AS (
  SELECT r.userId, CAST(r.regTs AS DATE) AS day, c.channelType FROM reg r JOIN channels c ON c.channelId = r.regChannel
), sizes AS (
  SELECT day, channelType, count(*) AS registrants FROM regs GROUP BY ALL
), seen AS (
  SELECT DISTINCT userId, CAST(ts AS DATE) AS seenDay FROM events WHERE eventType = 'APP_SESSION'
), back AS (
  SELECT g.day, g.channelType, o.dayOffset, count(*) AS returned
  FROM regs g CROSS JOIN range(1, 8) o(dayOffset)
  JOIN seen s ON s.userId = g.userId AND s.seenDay = g.day + CAST(o.dayOffset AS INTEGER)
  GROUP BY ALL
)
SELECT z.day, z.channelType, CAST(o.dayOffset AS INTEGER) AS dayOffset, z.registrants,
       CAST(coalesce(b.returned, 0) AS BIGINT) AS returned, coalesce(b.returned, 0) / z.registrants AS rate
FROM sizes z CROSS JOIN range(1, 8) o(dayOffset)
LEFT JOIN back b ON b.day = z.day AND b.channelType IS NOT DISTINCT FROM z.channelType AND b.dayOffset = o.dayOffset
""")

QUARANTINE_SUMMARY = _with("""
SELECT date_trunc('hour', msg_time) AS hour, reason, count(*) AS messages FROM rows WHERE reason IS NOT NULL GROUP BY ALL
""")

VERIFICATION_OUTCOMES = _with("""
SELECT CAST(started_at AS DATE) AS day, item AS authItemCode, count(*) AS started, count(done) AS verified,
       avg(epoch_us(done) - epoch_us(started_at)) / 1e6 AS meanSeconds
FROM (
  SELECT id, arg_min(row_time, (ts, "partition", "offset")) AS started_at,
         arg_min(auth_item_code, (ts, "partition", "offset")) AS item,
         min(ts) FILTER (WHERE op <> 'delete' AND state = '30') AS done
  FROM good WHERE tbl = 'cl_new_user_auth' AND id IS NOT NULL GROUP BY id)
GROUP BY ALL
""")

# Every batch is compared with every user-day, as a stream would hold them.
STREAM_STATE_SIZE = _with("""
, arrivals AS (SELECT DISTINCT date_trunc('hour', timezone('UTC', "timestamp")) AS batchHour FROM change_messages),
marks AS (
  SELECT batchHour, (SELECT max(ts) FROM events e WHERE date_trunc('hour', e.msg_time) < a.batchHour) - INTERVAL 1 DAY AS mark
  FROM arrivals a
),
seen AS (
  SELECT userId, day, min(date_trunc('hour', msg_time)) AS first,
         min(date_trunc('hour', msg_time)) FILTER (WHERE eventType = 'NEW_USER_REGISTER') AS reg
  FROM events GROUP BY ALL
)
SELECT batchHour, day, count(*) AS stateRows, count(*) FILTER (WHERE reg <= batchHour) AS registered
FROM marks JOIN seen ON first <= batchHour AND (mark IS NULL OR day + INTERVAL 1 DAY > mark)
GROUP BY ALL
""")

USER_HISTORY_JOB = _with("""
, changes AS (
  SELECT id, ts, op = 'delete' AS gone, row_time, channel_id, source FROM good WHERE tbl = 'cl_user'
  QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY "partition" DESC, "offset" DESC) = 1
),
states AS (SELECT id, ts, CASE WHEN NOT gone THEN {'r': row_time, 'c': channel_id, 's': source} END AS state FROM changes),
turns AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY ts)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT id, state.r AS registerTime, state.c AS channelId, state.s AS source, ts AS validFrom, validTo
FROM (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS validTo FROM turns) WHERE state IS NOT NULL
""")

BOOTSTRAP_AUDIT_JOB = _with("""
, users AS (
  SELECT "partition" AS p, "offset" AS o, ts, id, op, row_time AS r, channel_id AS c, source AS s, modified_time AS m
  FROM good WHERE tbl = 'cl_user'
),
pairs AS (
  SELECT b.*, l.op AS lop, l.r AS lr, l.c AS lc, l.s AS ls, l.m AS lm
  FROM users b LEFT JOIN users l ON l.id = b.id AND l.op <> 'bootstrap-insert' AND (l.ts, l.p, l.o) < (b.ts, b.p, b.o)
  WHERE b.op = 'bootstrap-insert'
  QUALIFY row_number() OVER (PARTITION BY b.p, b.o ORDER BY (l.ts, l.p, l.o) DESC NULLS LAST) = 1
),
compared AS (
  SELECT *, lop IS NULL OR lop = 'delete' AS missing, list_filter([
    CASE WHEN r IS DISTINCT FROM lr THEN 'registerTime' END, CASE WHEN c IS DISTINCT FROM lc THEN 'channelId' END,
    CASE WHEN s IS DISTINCT FROM ls THEN 'source' END, CASE WHEN m IS DISTINCT FROM lm THEN 'modifiedTime' END
  ], lambda x: x IS NOT NULL) AS d FROM pairs
)
SELECT p AS "partition", o AS "offset", id,
       CASE WHEN missing THEN 'missing' WHEN len(d) > 0 THEN 'different' ELSE 'equal' END AS status,
       CASE WHEN missing THEN [] ELSE d END AS differing
FROM compared
""")

DAILY_ACTIVE_USERS = _with("""
, home AS (SELECT userId, arg_min({'c': channelId}, (ts, "partition", "offset")).c AS c FROM events WHERE eventType = 'NEW_USER_REGISTER' GROUP BY 1),
types AS (SELECT DISTINCT id, typename FROM channel_dim WHERE typename IS NOT NULL),
active AS (SELECT DISTINCT userId, day FROM events WHERE eventType = 'APP_SESSION')
SELECT a.day, typename AS channelType, count(*) AS activeUsers, count(r.userId) AS newUsers
FROM active a LEFT JOIN home h USING (userId) LEFT JOIN types ON id = h.c LEFT JOIN reg r ON r.userId = a.userId AND r.day = a.day
GROUP BY ALL
""")

MILESTONE_PATHS = _with("""
, steps AS (
  SELECT eventType, ts, lead(eventType) OVER w AS nextEventType, lead(ts) OVER w AS nextTs
  FROM firsts SEMI JOIN reg USING (userId, day) WINDOW w AS (PARTITION BY userId, day ORDER BY ts, "partition", "offset")
)
SELECT eventType, nextEventType, count(*) AS users, avg(epoch_us(nextTs) - epoch_us(ts)) / 1e6 AS meanSeconds FROM steps GROUP BY ALL
""")

# A full grid of hours and types, each compared with the seven hours before that exist.
REGISTRATION_WATCH = _with("""
, counted AS (
  SELECT date_trunc('hour', ts) AS hour, channelType, count(*) AS n FROM enriched WHERE eventType = 'NEW_USER_REGISTER' GROUP BY ALL
),
hours AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM counted),
grid AS (
  SELECT h.hour, t.channelType, coalesce(n, 0) AS n
  FROM hours h CROSS JOIN (SELECT DISTINCT channelType FROM counted) t
  LEFT JOIN counted c ON c.hour = h.hour AND c.channelType IS NOT DISTINCT FROM t.channelType
)
SELECT g.hour, g.channelType, g.n AS registrations, avg(b.n) AS usual
FROM grid g LEFT JOIN grid b ON b.channelType IS NOT DISTINCT FROM g.channelType AND b.hour < g.hour
  AND b.hour >= g.hour - INTERVAL 7 DAY AND date_part('hour', b.hour) = date_part('hour', g.hour)
GROUP BY ALL HAVING g.n > 0 OR sum(b.n) > 0
""")

USER_PROFILE_JOB = f"""
SELECT id AS userId, registerTime, channelId,
  coalesce((SELECT list_sort(list(DISTINCT typename)) FROM channel_dim c WHERE c.id = u.channelId AND typename IS NOT NULL), []) AS channelTypes,
  coalesce((SELECT list_sort(list(DISTINCT authItemCode)) FROM ({CDC_AUTH_MIRROR}) a WHERE a.userId = u.id AND state = '30'), []) AS verifiedItems,
  (SELECT lastAccessTime FROM ({CDC_SESSION_MIRROR}) s WHERE s.userId = u.id) AS lastAccess
FROM ({CDC_USER_MIRROR}) u
"""

COLUMN_AUDIT_JOB = _with("""
, keys AS (
  SELECT topic, "partition", "offset", any_value(TRY_CAST(decode(key) AS JSON)) AS k FROM change_messages GROUP BY ALL
),
named AS (
  SELECT *, CASE WHEN json_type(k) = 'OBJECT' THEN list_filter(json_keys(k), lambda x: starts_with(x, 'pk.')) END AS pks FROM keys
),
updates AS (
  SELECT r."partition", r."offset", database, tbl, ts, j, CASE WHEN len(pks) = 1 THEN k->>pks[1] END AS rowId, unnest(json_keys(j->'old')) AS c
  FROM rows r JOIN named USING (topic, "partition", "offset")
  WHERE ts IS NOT NULL AND op = 'update' AND json_type(j->'data') = 'OBJECT' AND json_type(j->'old') = 'OBJECT'
)
SELECT "partition", "offset", database, tbl AS "table", ts, rowId, c AS "column", j->'old'->>c AS oldValue, j->'data'->>c AS newValue
FROM updates
""")
