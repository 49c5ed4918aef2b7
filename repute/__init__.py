"""repute: trade-reputation analytics for threaded discussion sites, on Spark.

Users post "traded with u/x", the partner replies "confirmed", and a bot
replies "Added!" once both sides are credited.  The package turns stored
comment trees, fetched thread dumps and displayed flair pages into trade
logs, counts, leaderboards, audits of unacknowledged trades and a credit
ledger that keeps each user's flair label current across communities.

Every job is a DataFrame -> DataFrame function; I/O stays at the edges
(``repute.sources``) and the jobs wired to a table folder live in
``repute.plans``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
