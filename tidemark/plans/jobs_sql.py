"""Reference SQL (DuckDB dialect) for the jobs that join the change log with the older indicator store."""

from __future__ import annotations

from tidemark.plans.changelog_sql import USER_INDICATORS
from tidemark.plans.versioned_sql import IMPORT_BINARY_TABLE

INDICATOR_MIGRATION_JOB = f"""
SELECT userId, ts, channelId, eventType FROM ({USER_INDICATORS})
UNION
SELECT userId, TIMESTAMP '1970-01-01' + to_seconds(ts), channelId, eventType
FROM (SELECT * FROM ({IMPORT_BINARY_TABLE}) WHERE userId IS NOT NULL AND ts BETWEEN -62135596800 AND 253402300799)
"""

METRIC_HISTORY_JOB = f"""
SELECT date_trunc('minute', ts) AS ts, typename AS channelType, eventType, count(*) AS quantity
FROM ({INDICATOR_MIGRATION_JOB}) JOIN channel_dim ON channelId = id
GROUP BY ALL
"""
