"""Reference SQL for the jobs in ``steps``."""

from factorloom.plans.shared_sql import WITH_SHARED_CTES

_WITH_INITIAL_VECTORS = f"""{WITH_SHARED_CTES},
digests AS (
    SELECT side, entity_id, k,
        md5(concat_ws(':', 1234567, if(side = 'user', 'u', 'v'), entity_id, k)) AS digest,
        (('0x' || digest[1:8])::BIGINT + 0.5::DOUBLE) / 2 ** 32 AS a,
        (('0x' || digest[9:16])::BIGINT + 0.5::DOUBLE) / 2 ** 32 AS b
    FROM (SELECT DISTINCT *, unnest(range(10)) AS k FROM usable_by_side)
),
starts AS (
    SELECT side, entity_id, list(sqrt(-2 * ln(a)) * cos(2 * pi() * b) ORDER BY k) AS factors
    FROM digests GROUP BY ALL
)
"""

_WITH_GRADIENTS = f"""{WITH_SHARED_CTES},
components AS (
    SELECT side, entity_id, k, own[k] AS x, if(side = 'user', 0.5, 0.25)::DOUBLE AS weight,
        count(*) AS n, sum(2 * delta * partner[k]) AS pull
    FROM (SELECT *, unnest(range(1, 11)) AS k FROM scored_by_side) GROUP BY ALL
),
gradients AS (SELECT *, pull + 2 * weight * x AS gradient FROM components)
"""

INITIAL_VECTORS = f"{_WITH_INITIAL_VECTORS} SELECT * FROM starts"

INITIAL_USER_VECTORS = f"""{_WITH_INITIAL_VECTORS}
SELECT entity_id AS user_id, factors AS u FROM starts WHERE side = 'user'
"""

INITIAL_ITEM_VECTORS = f"""{_WITH_INITIAL_VECTORS}
SELECT entity_id AS item_id, factors AS v FROM starts WHERE side = 'item'
"""

RATINGS_WITH_VECTORS = (
    f"{WITH_SHARED_CTES} SELECT user_id, item_id, rating, u, v FROM scored"
)

RATING_PREDICTIONS = f"""{WITH_SHARED_CTES}
SELECT user_id, item_id, rating, prediction FROM attempted
"""

RESIDUALS = f"""{WITH_SHARED_CTES}
SELECT user_id, item_id, rating, prediction, delta, u, v FROM scored
"""

GRADIENT_TERMS = f"""{WITH_SHARED_CTES}
SELECT user_id, item_id, rating,
    list_transform(v, lambda x: 2 * delta * x) AS user_term,
    list_transform(u, lambda x: 2 * delta * x) AS item_term
FROM scored
"""

USER_GRADIENT_TERMS = f"SELECT * EXCLUDE (item_term) FROM ({GRADIENT_TERMS})"

ITEM_GRADIENT_TERMS = f"SELECT * EXCLUDE (user_term) FROM ({GRADIENT_TERMS})"

SQUARED_ERROR = f"""{WITH_SHARED_CTES}
SELECT count(*) AS n_matched, coalesce(sum(delta * delta), 0) AS squared_error FROM scored
"""

SIDE_PENALTIES = f"""{WITH_SHARED_CTES}
SELECT side, count(factors) AS n_vectors,
    if(side = 'user', 0.5, 0.25) * coalesce(sum(list_dot_product(factors, factors)), 0) AS penalty
FROM (VALUES ('user'), ('item')) AS sides (side) LEFT JOIN sound USING (side) GROUP BY side
"""

OBJECTIVE = f"""{WITH_SHARED_CTES},
terms AS (
    SELECT count(*) AS n_matched, coalesce(sum(delta * delta), 0) AS squared_error,
        (SELECT 0.5 * coalesce(sum(list_dot_product(u, u)), 0) FROM users) AS user_penalty,
        (SELECT 0.25 * coalesce(sum(list_dot_product(v, v)), 0) FROM items) AS item_penalty
    FROM scored
)
SELECT *, squared_error + user_penalty + item_penalty AS objective FROM terms
"""

UPDATED_USER_VECTORS = f"""{_WITH_GRADIENTS}
SELECT entity_id AS user_id, list(x - 0.001 * gradient ORDER BY k) AS u
FROM gradients WHERE side = 'user' GROUP BY entity_id
"""

UPDATED_ITEM_VECTORS = f"""{_WITH_GRADIENTS}
SELECT entity_id AS item_id, list(x - 0.001 * gradient ORDER BY k) AS v
FROM gradients WHERE side = 'item' GROUP BY entity_id
"""

STEP_REPORT = f"""{_WITH_GRADIENTS},
moves AS (
    SELECT *, least(0.001, 0.1::DOUBLE / max(n) OVER ()) AS gain, x - gain * gradient AS moved
    FROM gradients
),
vectors AS (SELECT side, entity_id, list(moved ORDER BY k) AS moved FROM moves GROUP BY ALL),
errors AS (
    SELECT count(*) AS n_train, sum(delta * delta) AS error_before,
        sum((list_dot_product(a.moved, b.moved) - rating) ** 2) AS error_after
    FROM scored
    JOIN vectors a ON a.side = 'user' AND a.entity_id = user_id
    JOIN vectors b ON b.side = 'item' AND b.entity_id = item_id
)
SELECT n_train, (SELECT max(gain) FROM moves) AS gain,
    error_before + (SELECT sum(weight * x * x) FROM moves) AS objective_before,
    error_after + (SELECT sum(weight * moved * moved) FROM moves) AS objective_after,
    sqrt(error_before / n_train) AS rmse_before, sqrt(error_after / n_train) AS rmse_after
FROM errors WHERE n_train > 0
"""
