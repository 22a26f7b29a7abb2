"""Reference SQL for the jobs in ``preparation``."""

from factorloom.plans.shared_sql import WITH_SHARED_CTES

FOLD_SPLIT = f"""{WITH_SHARED_CTES}
SELECT if(fold = 0, 'test', 'train') AS split, user_id, item_id, rating, fold FROM in_folds
"""

LATEST_SPLIT = f"""{WITH_SHARED_CTES}
SELECT if(row_number() OVER newest = 1 AND count(*) OVER own > 1, 'test', 'train') AS split,
    user_id, item_id, rating, rated_at
FROM usable
WINDOW own AS (PARTITION BY user_id),
    newest AS (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id DESC, rating DESC)
"""

INDEXED_ENTITIES = f"""{WITH_SHARED_CTES}
SELECT side, entity_id, count(*) AS n_ratings,
    row_number() OVER (PARTITION BY side ORDER BY entity_id) - 1 AS dense_index
FROM usable_by_side GROUP BY side, entity_id
"""

SPLIT_SIZES = f"""{WITH_SHARED_CTES}
SELECT held_out AS fold,
    count(*) FILTER (r.fold != held_out) AS n_train,
    count(*) FILTER (r.fold = held_out) AS n_test,
    count(DISTINCT user_id) FILTER (r.fold != held_out) AS n_users,
    count(DISTINCT item_id) FILTER (r.fold != held_out) AS n_items
FROM folds LEFT JOIN in_folds r ON true GROUP BY held_out
"""

RATING_REPORT = """
WITH classed AS (
    SELECT *,
        CASE
            WHEN user_id IS NULL OR item_id IS NULL THEN 'null_id'
            WHEN rating IS NULL THEN 'null_rating'
            WHEN NOT isfinite(rating) THEN 'non_finite'
            ELSE 'usable'
        END AS class,
        row_number() OVER (PARTITION BY user_id, item_id, rating, fold, rated_at) AS copy
    FROM ratings
)
SELECT fold, count(*) AS n_rows,
    count(*) FILTER (class = 'null_id') AS n_null_id,
    count(*) FILTER (class = 'null_rating') AS n_null_rating,
    count(*) FILTER (class = 'non_finite') AS n_non_finite,
    count(*) FILTER (class = 'usable') AS n_usable,
    count(*) FILTER (class = 'usable' AND copy > 1) AS n_repeated,
    min(rating) FILTER (class = 'usable') AS min_rating,
    max(rating) FILTER (class = 'usable') AS max_rating,
    avg(rating) FILTER (class = 'usable') AS mean_rating
FROM classed GROUP BY fold
"""

VECTOR_REPORT = f"""{WITH_SHARED_CTES},
counts AS (SELECT side, entity_id, count(*) AS n FROM usable_by_side GROUP BY ALL),
lengths AS (SELECT side, entity_id, sqrt(list_dot_product(factors, factors)) AS norm FROM sound)
SELECT side, entity_id, coalesce(n, 0) AS n_ratings,
    CASE
        WHEN stored.entity_id IS NULL THEN 'missing'
        WHEN factors IS NULL THEN 'null_vector'
        WHEN len(factors) != 10 THEN 'wrong_length'
        WHEN norm IS NULL THEN 'non_finite'
        WHEN n IS NULL THEN 'unrated'
        ELSE 'ok'
    END AS status,
    norm
FROM stored FULL JOIN counts USING (side, entity_id) LEFT JOIN lengths USING (side, entity_id)
"""

FOLD_OVERLAP = f"""{WITH_SHARED_CTES},
marked AS (
    SELECT fold,
        NOT EXISTS (FROM in_folds o WHERE o.user_id = r.user_id AND o.fold != r.fold) AS cold_user,
        NOT EXISTS (FROM in_folds o WHERE o.item_id = r.item_id AND o.fold != r.fold) AS cold_item,
        EXISTS (
            FROM in_folds o
            WHERE o.user_id = r.user_id AND o.item_id = r.item_id AND o.fold != r.fold
        ) AS leaked
    FROM in_folds r
)
SELECT fold, count(*) AS n_test,
    count(*) FILTER (cold_user) AS n_cold_user, count(*) FILTER (cold_item) AS n_cold_item,
    count(*) FILTER (cold_user OR cold_item) AS n_cold, count(*) FILTER (leaked) AS n_leaked
FROM marked GROUP BY fold
"""
