"""Record schemas and the fixed vocabulary of the change-stream application."""

from __future__ import annotations

from pyspark.sql import types as T

# Event types; besides these, any verification item code becomes an event type as written.
REGISTRATION = "NEW_USER_REGISTER"
APP_SESSION = "APP_SESSION"
TOTAL_REGISTRATIONS = "TOTAL_NEW_USER_REGISTER"

# Source tables of the application database, compared in lower case.
USER_TABLE = "cl_user"
AUTH_TABLE = "cl_new_user_auth"
SESSION_TABLE = "cl_app_session"
TRACKED_TABLES = (USER_TABLE, AUTH_TABLE, SESSION_TABLE)

# Row-change operations that carry a row payload, in lower case.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
BOOTSTRAP_INSERT = "bootstrap-insert"
ROW_OPERATIONS = (INSERT, UPDATE, DELETE, BOOTSTRAP_INSERT)

# Verification state meaning "verified".
VERIFIED_STATE = "30"

# Reasons a message is quarantined, in the order they are checked.
BAD_ENVELOPE = "bad envelope"
BAD_PAYLOAD = "bad payload"
BAD_TIME = "bad time"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Envelope members: text members as text, the nested row payload kept as its JSON text, and
# ts as a JSON integer (a quoted or fractional ts reads as null and marks a bad envelope).
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("database", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("data", T.StringType()),
    ]
)

# Union of the payload members of the three tracked tables, all as text, so quoted and bare
# numbers both survive and are converted with try_cast afterwards.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "id",
            "user_id",
            "regist_time",
            "channel_id",
            "source",
            "gmt_modified",
            "auth_item_code",
            "state",
            "gmt_create",
            "last_access_time",
            "status",
        )
    ]
)

METRIC_COLUMNS = ("ts", "channelType", "eventType", "quantity")

# The keyed, versioned verification table: key, version and write order, then value columns.
AUTH_KEY = ("user_id", "item_code")
AUTH_VALUE_COLUMNS = (
    "state",
    "channel_id",
    "attempts",
    "level",
    "branch",
    "ratio",
    "score",
    "is_primary",
    "detail",
    "token",
    "verified_at",
)
VERSION = "version"
WRITE_SEQ = "write_seq"
