"""A small hand-built comment forest covering each case of a trade thread.

All rows are made up for the tests.  Row n is created at 2024-01-30 00:00
plus n minutes; the evaluation time is 2024-01-31 01:00.
"""

from __future__ import annotations

import datetime as dt

from repute import schemas

AS_OF = "2024-01-31 01:00:00"
BASE = dt.datetime(2024, 1, 30)

# (message_id, parent_id, author, thread_id, body)
FOREST = [
    ("a1", None, "alice", 2, "Traded with u/Bob"),        # complete trade
    ("a2", "a1", "bob", 2, "Confirmed"),
    ("a3", "a2", "modbot", 2, "Added!"),
    ("b1", None, "alice", 2, "sold to u/carol"),           # pending, nested candidate
    ("b2", "b1", "carol", 2, "confirmed, thanks"),
    ("b3", "b2", "alice", 2, "payment received"),
    ("c1", None, "bob", 2, "u/bob test"),                  # self confirmation
    ("c2", "c1", "bob", 2, "confirmed"),
    ("d1", None, "carol", 2, "swap with u/alice"),         # wrong user confirms
    ("d2", "d1", "bob", 2, "confirmed"),
    ("e1", None, "alice", 2, "u/bobby cards"),             # name prefix and negation
    ("e2", "e1", "bob", 2, "not confirmed"),
    ("f1", None, "carol", 2, "u/dan lot"),                 # '_' as a wildcard
    ("f2", "f1", "d_n", 2, "Confirmed"),
    ("g1", None, "bob", 2, "u/carol again"),               # repeated confirmation
    ("g2", "g1", "carol", 2, "confirmed"),
    ("g3", "g1", "carol", 2, "confirmed!!"),
    ("h1", None, "alice", 2, "u/bob second"),              # ack under the post
    ("h2", "h1", "bob", 2, "confirmed"),
    ("h3", "h1", "modbot", 2, "added"),
    ("i1", None, "carol", 2, "u/alice mail"),              # substring ack by a trader
    ("i2", "i1", "alice", 2, "confirmed"),
    ("i3", "i2", "carol", 2, "padded envelope"),
    ("j1", None, "[deleted]", 2, "u/alice deal"),          # deleted poster
    ("j2", "j1", "alice", 2, "confirmed"),
    ("k1", None, "alice", 4, "u/bob space"),               # 'received'
    ("k2", "k1", "bob", 4, "received"),
    ("l1", None, "bob", 4, "u/alice u/carol"),             # two partners
    ("l2", "l1", "alice", 4, "confirmed"),
    ("l3", "l1", "carol", 4, "confirmed"),
    ("m1", None, "erin", 2, "u/alice pending"),            # no reply
    ("n1", None, "bob", 2, "Confirmed with u/alice"),      # top-level confirmation
    ("o2", "zz", "carol", 2, "confirmed"),                 # orphan
    ("p1", None, "alice", 1, "u/bob"),                     # inactive thread
    ("p2", "p1", "bob", 1, "confirmed"),
]

OFFSETS = {"alice": 2, "erin": 5, "carol": None}

THREADS = [(1, "sandbox", False), (2, "cards", True), (3, "archive", False), (4, "space", True)]


def messages(spark, rows=FOREST):
    data = [(mid, pid, author, tid, body, BASE + dt.timedelta(minutes=n + 1), None)
            for n, (mid, pid, author, tid, body) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.MESSAGES)


def users(spark, rows=FOREST):
    names = sorted({r[2] for r in rows})
    return spark.createDataFrame([(n.lower(), n, OFFSETS.get(n, 0)) for n in names],
                                 schemas.USERS)


def threads(spark):
    return spark.createDataFrame(
        [(i, f"t{i}", c, f"https://forum.example/t{i}/", f"Thread {i}", "{}", a)
         for i, c, a in THREADS], schemas.THREADS)


def empty(spark, name):
    return spark.createDataFrame([], schemas.TABLES[name])
