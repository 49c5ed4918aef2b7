"""Explicit schemas of the stored tables and of the derived ones.

Tables are read with these schemas so a scan never infers types and column
pruning reaches the Parquet reader.
"""

from pyspark.sql import types as T

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS = T.TimestampNTZType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


THREADS = _struct(("thread_id", I), ("thread_key", S), ("community", S), ("url", S),
                  ("name", S), ("meta_json", S), ("active", B))
USERS = _struct(("user_key", S), ("username", S), ("count_offset", I))
MESSAGES = _struct(("message_id", S), ("parent_id", S), ("user_key", S), ("thread_id", I),
                   ("body", S), ("created", TS), ("raw_json", S))
THREAD_DUMPS = _struct(("dump_id", L), ("fetched_at", TS), ("payload", S))
FETCHED_REPLIES = _struct(("reply_id", S), ("parent_ref", S), ("author", S), ("body", S),
                          ("created_utc", D), ("thread_id", I), ("fetched_at", TS))
FLAIR = _struct(("user_key", S), ("flair_text", S), ("trade_count", I), ("emojis", S),
                ("updated", TS))
FLAIR_OVERRIDES = _struct(("user_key", S), ("thread_id", I), ("override_text", S))
FLAIR_PAGES = _struct(("page_id", L), ("community", S), ("fetched_at", TS), ("body", S))
CREDITS = _struct(("confirmation_id", S), ("parent_id", S), ("path", T.ArrayType(S)),
                  ("poster_key", S), ("confirmer_key", S), ("batch_id", L), ("credited_at", TS))

# Current displayed label per community and user, derived from flair pages.
DISPLAYED_FLAIR = _struct(("community", S), ("user_key", S), ("username", S),
                          ("flair_text", S), ("fetched_at", TS))
# Site actions a credit run asks for.
OUTBOX = _struct(("action_id", S), ("kind", S), ("community", S), ("target", S), ("text", S))

TABLES: dict[str, T.StructType] = {
    "threads": THREADS,
    "users": USERS,
    "messages": MESSAGES,
    "thread_dumps": THREAD_DUMPS,
    "fetched_replies": FETCHED_REPLIES,
    "flair": FLAIR,
    "flair_overrides": FLAIR_OVERRIDES,
    "flair_pages": FLAIR_PAGES,
    "credits": CREDITS,
    "displayed_flair": DISPLAYED_FLAIR,
    "outbox": OUTBOX,
}

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]
FLAIR_COLUMNS = [f.name for f in FLAIR.fields]
USER_COLUMNS = [f.name for f in USERS.fields]
