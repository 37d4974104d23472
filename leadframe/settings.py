"""Business constants shared by the jobs.

These values define the lead-routing rules; they are plain data so a job can
override any of them through its keyword arguments.
"""

# The four business verticals a stored lead can belong to.
VERTICALS = ("auto", "health", "medicare", "home")

# Vertical used when a campaign maps to nothing usable.
DEFAULT_VERTICAL = "auto"

# Identity line types that block a lead at ingest (compared lower-cased).
BLOCKED_LINE_TYPES = ("landline", "voip", "invalid", "tollfree", "pager", "payphone")

# Line types the post-sale phone-type stage rejects (compared lower-cased).
STAGE_BLOCKED_LINE_TYPES = ("landline", "voip", "invalid", "tollfree")

# List-contact states that count as "already in the list".
IN_LIST_STATES = ("pending", "enrolled", "active")

# Ordered stages of the post-sale re-enroll run.
REENROLL_STAGES = (
    "postback_received",
    "dnc_check",
    "phone_type_check",
    "duplicate_in_list_check",
    "list_enroll",
)
REENROLL_MACRO = "post_sale_reenroll"

DEDUP_WINDOW_SECONDS = 60
SUPPRESSION_DAYS = 30
MID_TERM_RETENTION_DAYS = 180
PAYLOAD_RETENTION_DAYS = 30
LEAD_SCORE_TTL_DAYS = 30
DEFAULT_SMS_LIST = 92
SMS_BATCH_LIMIT = 500
LEAD_SCORE_MODEL = "v1-simple"

# Replay endpoint prefix for route mappings.
PING_URL_BASE = "https://lead-gateway.invalid/api/ping/"

# Snapshot clock of the bundled lead tables: every "now" of a report defaults
# to it so reruns are reproducible.  Live jobs pass their own as_of.
DEFAULT_AS_OF = "2024-06-01 00:00:00"

