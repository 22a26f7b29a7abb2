"""Brute-force reference SQL for the jobs in ``serving``, intended for small datasets."""

from factorloom.plans.shared_sql import WITH_SHARED_CTES

WITH_UNSEEN_PAIRS = f"""{WITH_SHARED_CTES},
unseen AS (
    SELECT user_id, item_id, list_dot_product(u, v) AS score
    FROM (FROM users, items) ANTI JOIN ratings USING (user_id, item_id)
)
"""

REQUEST_PREDICTIONS = f"""{WITH_SHARED_CTES}
SELECT request_id, user_id, item_id, list_dot_product(u, v) AS prediction
FROM score_requests JOIN users USING (user_id) JOIN items USING (item_id)
"""

RANKED_CANDIDATES = f"""{WITH_SHARED_CTES},
candidates AS (
    SELECT DISTINCT request_id, user_id, item_id FROM score_requests WHERE item_id IS NOT NULL
),
means AS (SELECT item_id, avg(rating) AS mean FROM usable GROUP BY ALL)
SELECT request_id, user_id, item_id, coalesce(list_dot_product(u, v), mean) AS score,
    CASE
        WHEN u IS NOT NULL AND v IS NOT NULL THEN 'model'
        WHEN mean IS NOT NULL THEN 'item_mean'
        ELSE 'none'
    END AS basis,
    row_number() OVER (
        PARTITION BY request_id, user_id ORDER BY score DESC NULLS LAST, item_id
    )::INTEGER AS position
FROM candidates
LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id) LEFT JOIN means USING (item_id)
"""

TOP_ITEMS = f"""{WITH_UNSEEN_PAIRS}
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS position,
    item_id, score
FROM unseen QUALIFY position <= 10
"""

TOP_USERS = f"""{WITH_UNSEEN_PAIRS}
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INTEGER AS position,
    user_id, score
FROM unseen QUALIFY position <= 20
"""

NEAREST_ITEMS = f"""{WITH_SHARED_CTES},
directed AS (FROM items WHERE list_dot_product(v, v) > 0),
pairs AS (
    SELECT a.item_id, b.item_id AS neighbor_id, list_cosine_similarity(a.v, b.v) AS similarity
    FROM directed a JOIN directed b ON a.item_id != b.item_id
)
SELECT item_id,
    row_number() OVER (
        PARTITION BY item_id ORDER BY similarity DESC, neighbor_id
    )::INTEGER AS position,
    neighbor_id, similarity
FROM pairs QUALIFY position <= 10
"""

POINT_IN_TIME_RESIDUALS = f"""{WITH_SHARED_CTES},
in_force AS (
    SELECT e.*, update_id, s.u AS updated
    FROM rating_events e
    LEFT JOIN sound_updates s ON s.user_id = e.user_id AND saved_at < rated_at
    WHERE rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY saved_at DESC, update_id DESC) = 1
)
SELECT event_id, update_id, list_dot_product(coalesce(updated, u), v) AS prediction,
    prediction - rating AS delta
FROM in_force LEFT JOIN users USING (user_id) JOIN items USING (item_id)
WHERE coalesce(updated, u) IS NOT NULL
"""
