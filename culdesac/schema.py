"""Column layouts and rules of the entry registry."""

from __future__ import annotations

# Agents an entry may name; matching is exact and case-sensitive.
AGENTS = ("claude-code", "openclaw", "cursor", "copilot", "aider", "windsurf", "other")

# Length caps in characters.
MAX_APPROACH_CHARS = 500
MAX_REASON_CHARS = 1000

# Payload fields of a write, in output order.
PAYLOAD_FIELDS = ("repo", "path", "approach", "reason", "turns_wasted", "agent", "version", "task_id")

# Columns of the current state, in output order.
STATE_COLUMNS = (
    "id", "repo", "path", "approach", "reason", "turns_wasted", "agent",
    "version", "task_id", "created_at", "resolved", "resolved_at",
)

STATE_DDL = (
    "id string, repo string, path string, approach string, reason string, turns_wasted bigint, "
    "agent string, version string, task_id string, created_at timestamp, resolved boolean, "
    "resolved_at timestamp"
)

# A log is a table of physical lines; (segment, line_no) is log order.
LOG_LINES_DDL = "segment string, line_no bigint, line string"

# Defaults of the reference commands, exposed as parameters.
DEFAULT_SEARCH_LIMIT = 10
DEFAULT_LIST_LIMIT = 20
CANDIDATE_FACTOR = 4
BRIEFING_POOL = 200
BRIEFING_SIZE = 5
REMINDER_TURN = 3
TOP_K_REPORT = 10
