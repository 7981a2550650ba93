"""Reusable DataFrame operators with no fleet column names built in."""

from fleetpulse.operators.facts import attach_facts
from fleetpulse.operators.rollup import flag_rollup, keyed_union_rollup, ratio_of_sums
from fleetpulse.operators.sessions import session_summaries
from fleetpulse.operators.versions import distinct_rows, latest_version

__all__ = [
    "attach_facts",
    "distinct_rows",
    "latest_version",
    "flag_rollup",
    "keyed_union_rollup",
    "ratio_of_sums",
    "session_summaries",
]
