"""Common table expressions (CTEs) shared by the reference SQL queries in this package."""

WITH_SHARED_CTES = r"""
WITH
usable AS (
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
),
in_folds AS (SELECT * FROM usable WHERE fold BETWEEN 0 AND 4),
folds AS (SELECT range::INTEGER AS held_out FROM range(5)),
usable_by_side AS (
    SELECT 'user' AS side, user_id AS entity_id FROM usable
    UNION ALL SELECT 'item', item_id FROM usable
),
stored AS (
    SELECT 'user' AS side, user_id AS entity_id, u AS factors FROM user_factors
    UNION ALL SELECT 'item', item_id, v FROM item_factors
),
sound AS MATERIALIZED (
    SELECT * FROM (
        SELECT side, entity_id, list_filter(factors, lambda x: isfinite(x)) AS factors
        FROM stored WHERE len(factors) = 10
    )
    WHERE len(factors) = 10
),
users AS (SELECT entity_id AS user_id, factors AS u FROM sound WHERE side = 'user'),
items AS (SELECT entity_id AS item_id, factors AS v FROM sound WHERE side = 'item'),
attempted AS (
    SELECT *, list_dot_product(u, v) AS prediction, prediction - rating AS delta
    FROM usable LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
),
scored AS (SELECT * FROM attempted WHERE prediction IS NOT NULL),
scored_by_side AS (
    SELECT 'user' AS side, user_id AS entity_id, u AS own, v AS partner, delta FROM scored
    UNION ALL SELECT 'item', item_id, v, u, delta FROM scored
),
sound_updates AS MATERIALIZED (
    SELECT DISTINCT * FROM user_factor_updates
    WHERE len(u) = 10 AND len(list_filter(u, lambda x: isfinite(x))) = 10
),
newest_updates AS (
    SELECT * FROM sound_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY saved_at DESC, update_id DESC) = 1
),
rating_events AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
),
last_changes AS (
    SELECT * FROM rating_feed
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL
        AND (rating IS NULL OR isfinite(rating))
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC
    ) = 1
),
line_fields AS (
    SELECT *, list_transform(
        string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')
    ) AS field
    FROM rating_lines
),
parsed_lines AS (
    SELECT line_id, folder,
        if(field[1] SIMILAR TO '[+-]?\d+', try_cast(field[1] AS BIGINT), NULL) AS user_id,
        if(field[2] SIMILAR TO '[+-]?\d+', try_cast(field[2] AS BIGINT), NULL) AS item_id,
        if(
            lower(field[3]) SIMILAR TO '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)',
            try_cast(field[3] AS DOUBLE),
            NULL
        ) AS rating,
        CASE
            WHEN len(field) < 3 THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN item_id IS NULL THEN 'bad_item'
            WHEN rating IS NULL THEN 'bad_rating'
        END AS problem
    FROM line_fields
),
fold_lines AS (
    SELECT try_cast(folder[5] AS INTEGER) AS fold, *
    FROM parsed_lines WHERE folder SIMILAR TO 'fold[0-4]'
)
"""
