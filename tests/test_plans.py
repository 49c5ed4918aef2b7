"""Plans stay on the JVM and never fall back to nested-loop or cartesian joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from repute.plans import ledger, reports

REPORTS = [
    "trade_counts", "trade_log", "valid_trades", "community_trade_counts",
    "effective_trade_counts", "partner_edges", "trade_partners", "trade_history",
    "search_trade_history", "trade_history_page", "unconfirmed_trades_page", "user_activity",
    "completed_user_activity", "unacked_trade_log", "unacked_by_third_party",
    "posts_without_ack", "confirmed_posts_without_ack", "open_trade_posts",
    "replies_outside_ack_chain", "top_level_confirmations", "unacked_in_payload",
    "recent_non_ack_messages", "scope_messages", "classify_messages", "recent_messages",
    "messages_since_last_update", "extract_mentions", "descendants", "prune_tree_since",
    "drop_acked_chains", "load_store_tables", "read_thread_dumps", "dump_quarantine",
    "flatten_comment_tree", "read_reply_list", "latest_displayed_flair", "snapshot_counts",
    "displayed_counts", "reconcile_counts", "render_flair", "preview_flair",
    "resolve_overrides", "user_profiles", "leaderboard", "publish_leaderboard",
    "backfill_flair", "count_drift", "thread_health", "stale_flair",
    "misspelled_tags", "edit_history", "unexplained_flair", "audit_ledger", "undeserved_credits",
    "double_claims", "reputation_at_trade",
]
LEDGER = ["credit_decisions", "apply_credits", "credit_labels", "action_outbox",
          "credit_single_thread", "review_confirmations", "credit_if_in_sync",
          "decrement_counts"]
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("name", [("reports", n) for n in REPORTS]
                         + [("ledger", n) for n in LEDGER], ids=lambda x: x[1])
def test_plan_has_no_python_or_nested_loops(spark, sf001, name):
    module = {"reports": reports, "ledger": ledger}[name[0]]
    text = plan_text(getattr(module, name[1])(spark, sf001))
    assert "== Physical Plan ==" in text
    found = [f for f in FORBIDDEN if f in text]
    assert not found, found
