"""Reference SQL for the results of the jobs in ``streams`` once all input has been processed."""

from factorloom.plans.evaluation_sql import ERROR_METRICS
from factorloom.plans.shared_sql import WITH_SHARED_CTES

_WITH_SCORED_EVENTS = f"""{WITH_SHARED_CTES},
scored_events AS (
    SELECT *, list_dot_product(u, v) AS prediction, prediction - rating AS delta
    FROM rating_events LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
)
"""

FOLD_TOTALS = f"""{WITH_SHARED_CTES},
judged AS (SELECT *, problem IS NULL AND isfinite(rating) AS good FROM fold_lines)
SELECT fold, count(*) FILTER (good) AS n_accepted, count(*) FILTER (NOT good) AS n_rejected,
    coalesce(sum(rating) FILTER (good), 0) AS rating_sum
FROM judged GROUP BY fold
"""

CURRENT_RATINGS = f"""{WITH_SHARED_CTES}
SELECT user_id, item_id, rating, rated_at, event_id FROM last_changes WHERE rating IS NOT NULL
"""

EVENT_RESIDUALS = f"""{_WITH_SCORED_EVENTS}
SELECT event_id, user_id, item_id, prediction, delta FROM scored_events WHERE delta IS NOT NULL
"""

DAILY_ERRORS = f"""{_WITH_SCORED_EVENTS}
SELECT rated_at::DATE AS day, count(*) AS n_events, {ERROR_METRICS}
FROM scored_events WHERE logged_at <= rated_at + INTERVAL 24 HOURS GROUP BY 1
"""

COLD_START_ENTITIES = f"""{WITH_SHARED_CTES},
mentions AS (
    SELECT 'user' AS side, user_id AS entity_id, logged_at FROM rating_events
    UNION ALL SELECT 'item', item_id, logged_at FROM rating_events
)
SELECT side, entity_id, count(*) AS n_events,
    min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
FROM mentions ANTI JOIN sound USING (side, entity_id) GROUP BY ALL
"""

REQUEST_OUTCOMES = f"""{WITH_SHARED_CTES},
asked AS (SELECT DISTINCT * FROM score_requests WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT request_id, a.user_id, a.item_id, requested_at, event_id, rating
FROM asked a LEFT JOIN rating_events e ON e.user_id = a.user_id AND e.item_id = a.item_id
    AND rated_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOURS
QUALIFY row_number() OVER (
    PARTITION BY request_id, a.user_id, a.item_id, requested_at ORDER BY rated_at, event_id
) = 1
"""
