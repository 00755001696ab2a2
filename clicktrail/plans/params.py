"""Standard parameters of the named jobs in :mod:`clicktrail.plans.catalog`.

The reporting moment and ranges sit inside the event table's time span
(2025-03-01 to 2025-03-29), so every job has rows to work on.
"""

AS_OF = "2025-03-28 12:30:00"
HOT_USER = "user_500001"
USER_PREFIX = "user_5000"
FIND_TYPE = "PAGE_VIEW"
FIND_START = "2025-03-10 00:00:00"
FIND_END = "2025-03-12 00:00:00"
HISTORY_TYPE = "SEARCH"
RANGE_START = "2025-03-14 00:00:00"
RANGE_END = "2025-03-14 23:59:59"
COUNT_START = "2025-03-01 00:00:00"
COUNT_END = "2025-03-07 23:59:59"
TOP_RANGE_START = "2025-03-20 00:00:00"
TOP_RANGE_END = "2025-03-22 23:59:59"
PAGE_TYPE = "PURCHASE"
PUBLISH_START = "2025-03-01 00:00:00"
PUBLISH_END = "2025-03-29 00:00:00"
RECOVERY_TIME = "2025-04-05 00:00:00"
