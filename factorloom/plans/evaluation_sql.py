"""Brute-force reference SQL for the jobs in ``evaluation``, intended for small datasets."""

from factorloom.plans.serving_sql import WITH_UNSEEN_PAIRS
from factorloom.plans.shared_sql import WITH_SHARED_CTES

ERROR_METRICS = """
    count(delta) AS n_scored,
    sqrt(coalesce(sum(delta * delta), 0) / nullif(count(*), 0)) AS rmse,
    sqrt(avg(delta * delta)) AS rmse_scored
"""

HELD_OUT_ERROR = f"""{WITH_SHARED_CTES}
SELECT count(*) AS n_test, {ERROR_METRICS} FROM attempted WHERE fold = 0
"""

FOLD_ERRORS = f"""{WITH_SHARED_CTES}
SELECT fold, count(*) AS n_test, {ERROR_METRICS} FROM attempted GROUP BY fold
"""

BASELINE_ERRORS = f"""{WITH_SHARED_CTES},
training AS (SELECT * FROM in_folds JOIN folds ON fold != held_out),
overall AS (SELECT held_out AS fold, avg(rating) AS mean FROM training GROUP BY held_out),
by_user AS (SELECT held_out AS fold, user_id, avg(rating) AS mean FROM training GROUP BY 1, 2),
by_item AS (SELECT held_out AS fold, item_id, avg(rating) AS mean FROM training GROUP BY 1, 2),
guesses AS (
    SELECT fold, rating, unnest(['global_mean', 'user_mean', 'item_mean']) AS baseline,
        unnest([o.mean, coalesce(u.mean, o.mean), coalesce(i.mean, o.mean)]) AS guess
    FROM in_folds JOIN overall o USING (fold)
    LEFT JOIN by_user u USING (fold, user_id) LEFT JOIN by_item i USING (fold, item_id)
),
errors AS (
    SELECT baseline, fold, sqrt(avg((guess - rating) ** 2)) AS rmse FROM guesses GROUP BY ALL
)
SELECT *, avg(rmse) OVER (PARTITION BY baseline) AS cv_rmse FROM errors
"""

ERRORS_BY_ACTIVITY = f"""{WITH_SHARED_CTES},
banded AS (
    SELECT *, (2 ** floor(log2(count(*) OVER (PARTITION BY side, entity_id))))::BIGINT AS band
    FROM scored_by_side
)
SELECT side, band, count(DISTINCT entity_id) AS n_entities, count(*) AS n_ratings,
    sqrt(avg(delta * delta)) AS rmse, avg(delta) AS mean_delta
FROM banded GROUP BY ALL
"""

WORST_FIT_ENTITIES = f"""{WITH_SHARED_CTES},
errors AS (
    SELECT side, entity_id, count(*) AS n_ratings, sqrt(avg(delta * delta)) AS rmse,
        sum(delta * delta) / (SELECT nullif(sum(delta * delta), 0) FROM scored) AS error_share
    FROM scored_by_side GROUP BY side, entity_id HAVING count(*) >= 20
)
SELECT side,
    row_number() OVER (PARTITION BY side ORDER BY rmse DESC, entity_id)::INTEGER AS position,
    entity_id, n_ratings, rmse, error_share
FROM errors QUALIFY position <= 100
"""

CALIBRATION = f"""{WITH_SHARED_CTES}
SELECT least(greatest(floor(2 * prediction), 0), 10)::INTEGER AS bin, count(*) AS n_ratings,
    avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, sqrt(avg(delta * delta)) AS rmse
FROM scored GROUP BY ALL
"""

PAIRWISE_CONCORDANCE = f"""{WITH_SHARED_CTES}
SELECT high.user_id, count(*) AS n_pairs,
    count(*) FILTER (high.prediction > low.prediction) AS n_agree,
    count(*) FILTER (high.prediction = low.prediction) AS n_tied,
    (n_agree + n_tied / 2) / n_pairs AS accuracy
FROM scored high JOIN scored low ON high.user_id = low.user_id AND high.rating > low.rating
GROUP BY high.user_id
"""

RANKING_METRICS = f"""{WITH_SHARED_CTES},
seen AS (SELECT user_id, item_id FROM scored WHERE fold BETWEEN 1 AND 4),
relevant AS (SELECT user_id, item_id FROM scored WHERE fold = 0 AND rating >= 4 EXCEPT FROM seen),
lists AS (
    SELECT user_id, item_id, row_number() OVER (
        PARTITION BY user_id ORDER BY list_dot_product(u, v) DESC, item_id
    ) AS position
    FROM (FROM users, items) ANTI JOIN seen USING (user_id, item_id) QUALIFY position <= 10
),
found AS (
    SELECT user_id, count(*) AS n_relevant, count(position) AS hits,
        coalesce(sum(1 / log2(position + 1)), 0) AS gain
    FROM relevant LEFT JOIN lists USING (user_id, item_id) GROUP BY user_id
)
SELECT user_id, n_relevant, hits, hits / 10 AS precision_at_10, hits / n_relevant AS recall_at_10,
    gain / list_sum(list_transform(range(least(n_relevant, 10)), lambda k: 1 / log2(k + 2)))
        AS ndcg_at_10
FROM found
"""

EXPOSURE = f"""{WITH_UNSEEN_PAIRS},
lists AS (
    FROM unseen QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) <= 10
),
offers AS (SELECT item_id, count(*) AS n FROM lists GROUP BY ALL),
viewers AS (
    SELECT item_id, (2 ** floor(log2(count(DISTINCT user_id))))::BIGINT AS band
    FROM ratings WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT coalesce(band, 0) AS band, count(*) AS n_items, count(n) AS n_offered,
    coalesce(sum(n), 0)::BIGINT AS n_offers,
    n_offers / (SELECT nullif(count(*), 0) FROM lists) AS offer_share
FROM items LEFT JOIN offers USING (item_id) LEFT JOIN viewers USING (item_id) GROUP BY 1
"""

PAIRED_COMPARISON = f"""{WITH_SHARED_CTES},
per_user AS (
    SELECT user_id, count(*) AS n, sum(delta * delta) AS old_error,
        sum((list_dot_product(newest_updates.u, v) - rating) ** 2) AS new_error,
        (old_error - new_error) / n AS improvement
    FROM scored JOIN newest_updates USING (user_id) GROUP BY user_id
)
SELECT count(*) AS n_users, coalesce(sum(n), 0)::BIGINT AS n_ratings,
    sqrt(sum(old_error) / sum(n)) AS rmse_old, sqrt(sum(new_error) / sum(n)) AS rmse_new,
    count(*) FILTER (improvement > 0) AS n_better, avg(improvement) AS mean_improvement,
    stddev_samp(improvement) / sqrt(count(*)) AS std_error
FROM per_user
"""
