"""Reference SQL (DuckDB dialect) for the versioned-table queries.

Written independently of the Spark plans over the views ``auth_versions``, ``auth_upserts`` and
``key_lists``; tests compare both. Default parameters follow the same rules as the Spark
queries (see ``tidemark.plans.versioned``).
"""

from __future__ import annotations

VALUES = ("state", "channel_id", "attempts", "level", "branch", "ratio", "score", "is_primary", "detail", "token", "verified_at")
_TEXT = {"state": "''", "detail": "''", "token": "''::BLOB"}


def _resolve(source: str, where: str = "TRUE") -> str:
    cols = []
    for c in VALUES:
        pick = f"arg_max({c}, (version, write_seq)) FILTER (WHERE {c} IS NOT NULL)"
        cols.append(f"nullif({pick}, {_TEXT[c]}) AS {c}" if c in _TEXT else f"{pick} AS {c}")
    return (
        f"SELECT user_id, item_code, {', '.join(cols)}\n"
        f"FROM ({source}) log WHERE {where} GROUP BY user_id, item_code"
    )


_SPAN = "(SELECT min(version) AS lo, max(version) AS hi FROM auth_versions)"

LATEST_SNAPSHOT = _resolve("SELECT * FROM auth_versions")

KEYED_UPSERT = _resolve(
    "SELECT * FROM auth_versions UNION ALL SELECT * EXCLUDE (batch_id) FROM auth_upserts"
)

# The upserts' own versions don't count: batches are saved in order, after all stored writes.
STAMPED_UPSERT = _resolve(
    """SELECT * REPLACE ((0, version) AS version) FROM auth_versions
    UNION ALL SELECT * EXCLUDE (batch_id) REPLACE ((1, batch_id) AS version) FROM auth_upserts"""
)

READ_AT_VERSION = _resolve(
    "SELECT * FROM auth_versions",
    "version = (SELECT version FROM auth_versions GROUP BY version ORDER BY count(*) DESC, version LIMIT 1)",
)

READ_VERSION_RANGE = _resolve(
    "SELECT * FROM auth_versions",
    f"version >= (SELECT lo + (hi - lo) // 4 FROM {_SPAN}) AND version < (SELECT lo + (3 * (hi - lo)) // 4 FROM {_SPAN})",
)

AS_OF_SNAPSHOT = _resolve("SELECT * FROM auth_versions", f"version <= (SELECT lo + (hi - lo) // 2 FROM {_SPAN})")

_PER_VERSION = "SELECT user_id, item_code, version, " + ", ".join(
    f"arg_max({c}, write_seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in VALUES
) + " FROM auth_versions GROUP BY user_id, item_code, version"

VERSION_HISTORY = f"SELECT DISTINCT user_id, item_code, {', '.join(VALUES)} FROM ({_PER_VERSION})"

LAST_VERSIONS = f"""
WITH per AS ({_PER_VERSION}),
cells AS (
  {' UNION ALL '.join(f"SELECT user_id, item_code, version, '{c}' AS q FROM per WHERE {c} IS NOT NULL" for c in VALUES)}
),
kept AS (
  SELECT user_id, item_code, version, list(q) AS qs FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_code, q ORDER BY version DESC) AS rn FROM cells)
  WHERE rn <= 1 GROUP BY ALL
)
SELECT p.user_id, p.item_code, p.version,
  {', '.join(f"CASE WHEN list_contains(k.qs, '{c}') THEN p.{c} END AS {c}" for c in VALUES)}
FROM per p JOIN kept k USING (user_id, item_code, version)
"""

_ENTRIES = "SELECT DISTINCT user_id, item_code FROM key_lists WHERE list_name = '{name}'"


def _named(name: str) -> str:
    return (
        f"EXISTS (SELECT 1 FROM ({_ENTRIES.format(name=name)}) e "
        f"WHERE e.user_id = s.user_id AND (e.item_code IS NULL OR e.item_code = s.item_code))"
    )


KEY_LOOKUP = f"SELECT * FROM ({LATEST_SNAPSHOT}) s WHERE {_named('watchlist')}"

KEY_SET_DIFFERENCE = f"SELECT * FROM ({LATEST_SNAPSHOT}) s WHERE {_named('watchlist')} AND NOT {_named('optout')}"

KEY_RANGE_SCAN = LATEST_SNAPSHOT

MULTI_RANGE_SCAN = f"""
SELECT * FROM ({LATEST_SNAPSHOT}) s
WHERE user_id < 900002 OR user_id BETWEEN 100000010 AND 100000049 OR user_id >= 110000000
"""

ERASE_KEYS_JOB = f"SELECT * FROM auth_versions s WHERE NOT {_named('optout')}"

VALUE_FILTER = f"""
SELECT * FROM ({LATEST_SNAPSHOT}) s
WHERE coalesce(state = '30' AND (channel_id IN (1, 3, 5) OR detail LIKE '%café') AND NOT starts_with(item_code, 'BANK'), false)
"""

HASH_COLUMNS = """
SELECT user_id, md5(item_code) AS item_code, version, write_seq, state, channel_id, attempts, level, branch,
       ratio, score, is_primary, md5(detail) AS detail, token, verified_at
FROM auth_versions
"""

_T1 = f"(SELECT lo + (hi - lo) // 4 FROM {_SPAN})"
_T2 = f"(SELECT lo + (3 * (hi - lo)) // 4 FROM {_SPAN})"

SNAPSHOT_DIFF = f"""
WITH a AS ({_resolve("SELECT * FROM auth_versions", f"version <= {_T1}")}),
b AS ({_resolve("SELECT * FROM auth_versions", f"version <= {_T2}")}),
j AS (
  SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.item_code, b.item_code) AS item_code,
    list_filter([{', '.join(
        f"CASE WHEN a.{c} IS NOT DISTINCT FROM b.{c} OR (isnan(a.{c}) AND isnan(b.{c})) THEN NULL ELSE '{c}' END"
        if c in ('ratio', 'score') else
        f"CASE WHEN a.{c} IS NOT DISTINCT FROM b.{c} THEN NULL ELSE '{c}' END" for c in VALUES)}], lambda x: x IS NOT NULL) AS changed
  FROM a FULL OUTER JOIN b ON a.user_id = b.user_id AND a.item_code = b.item_code
)
SELECT * FROM j WHERE len(changed) > 0
"""


def _signed64(hex_text: str) -> str:
    """DuckDB expression: 16 hex digits of a big-endian two's complement number, as BIGINT."""
    return (
        f"(((('0x' || {hex_text})::UBIGINT)::HUGEINT"
        f" - CASE WHEN left({hex_text}, 1) >= '8' THEN 18446744073709551616 ELSE 0 END)::BIGINT)"
    )


_CELLS = f"""
WITH c AS (
  SELECT DISTINCT hex(row_key) AS k, family, qualifier, version, hex(value) AS v
  FROM indicator_cells
  WHERE family = 'f' AND qualifier = 'userId' AND octet_length(row_key) >= 16 AND octet_length(value) IN (0, 8)
), imported AS (
  SELECT {_signed64("substring(k, 1, 16)")} AS ts,
         {_signed64("substring(k, 17, 16)")} AS channelId,
         decode(unhex(substring(k, 33))) AS eventType,
         CASE WHEN length(v) = 16 THEN {_signed64("v")} END AS userId,
         version
  FROM c
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, channelId, eventType ORDER BY version DESC) AS rn FROM imported)
  WHERE rn = 1
)
"""

IMPORT_BINARY_TABLE = _CELLS + "SELECT ts, channelId, eventType, userId, version FROM imported"

LATEST_FROM_CELLS = _CELLS + "SELECT ts, channelId, eventType, userId, version FROM newest"

STORE_MINUTE_ROLLUP_JOB = _CELLS + """
SELECT make_timestamp((n.ts - n.ts % 60) * 1000000) AS ts, d.typename AS channelType, n.eventType, count(*) AS quantity
FROM newest n JOIN channel_dim d ON d.id = n.channelId
WHERE n.ts BETWEEN 0 AND 253402300799
GROUP BY ALL
"""
