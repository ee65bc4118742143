"""SQL predicates that the reports use to classify logged requests as metered, failed, throttled or slow."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

LATENCY_TARGET_MS = 200
STATUS_PAGE = "/v1/status"

# The HTTP statuses that have a counter and a daily series on the dashboard.
WATCHED_STATUSES = (200, 302, 400, 404, 405, 429, 500, 503)

# A negative limit means no rate limit applied; negative usage means the request was not counted against a limit.
IS_METERED = "ratelimit_limit >= 0"
IS_COUNTED = "ratelimit_used >= 0"
IS_ERROR = "status >= 400"
IS_SERVER_ERROR = "status >= 500"
IS_THROTTLED = "status = 429"
IS_FAST = f"process_time < {LATENCY_TARGET_MS}"
IS_SLOW = f"process_time >= {LATENCY_TARGET_MS}"


def route_of(path: str) -> Column:
    """Normalize a path by replacing each all-digit segment with ``:id``, as in ``/v1/venues/:id/menus``."""
    return expr(
        f"substring(regexp_replace('/' || {path}, '/[0-9]++(?![^/])', '/:id'), 2)"
    )
