"""Reference SQL for the jobs in ``ingest``."""

from factorloom.plans.shared_sql import WITH_SHARED_CTES

PARSED_LINES = f"""{WITH_SHARED_CTES}
SELECT line_id, user_id, item_id, rating, problem FROM parsed_lines WHERE problem IS NULL
UNION ALL SELECT line_id, NULL, NULL, NULL, problem FROM parsed_lines WHERE problem IS NOT NULL
"""

TYPED_FOLDS = f"""{WITH_SHARED_CTES}
SELECT fold, user_id, item_id, rating FROM fold_lines WHERE problem IS NULL
"""

SAVED_VECTORS = f"""{WITH_SHARED_CTES}
SELECT * FROM stored WHERE len(factors) > 0 AND list_count(factors) = len(factors)
"""

PRINTED_RECORDS = r"""
WITH owned AS (
    SELECT *, max(if(line LIKE '(%', line_no, NULL))
        OVER (PARTITION BY folder, file_no ORDER BY line_no) AS first_line
    FROM model_lines WHERE folder IN ('model_U', 'model_V')
),
records AS (
    SELECT folder, file_no, first_line,
        regexp_replace(string_agg(line, '' ORDER BY line_no), '\s', '', 'g') AS body
    FROM owned WHERE first_line IS NOT NULL GROUP BY ALL
),
parts AS (
    SELECT *,
        try_cast(regexp_extract(body, '^\(([+-]?\d+),', 1) AS BIGINT) AS entity_id,
        string_split(regexp_extract(body, '^\([^,]*,array\(\[(.*)\]\)\)$', 1), ',') AS words,
        list_transform(words, lambda x: try_cast(x AS DOUBLE)) AS numbers,
        list_filter(words, lambda x: x SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
            AND isfinite(try_cast(x AS DOUBLE))) AS good_words
    FROM records
)
SELECT if(folder = 'model_U', 'user', 'item') AS side, file_no, first_line AS line_no, entity_id,
    if(entity_id IS NOT NULL AND words = good_words, numbers, NULL) AS factors
FROM parts
"""

MERGED_RATINGS = f"""{WITH_SHARED_CTES},
effective AS (
    SELECT * FROM last_changes c WHERE NOT EXISTS (
        FROM usable r
        WHERE r.user_id = c.user_id AND r.item_id = c.item_id AND r.rated_at > c.rated_at
    )
)
SELECT user_id, item_id, rating, rated_at, 'base' AS origin
FROM usable ANTI JOIN effective USING (user_id, item_id)
UNION ALL SELECT user_id, item_id, rating, rated_at, 'feed' FROM effective WHERE rating IS NOT NULL
"""

UPSERTED_USERS = f"""{WITH_SHARED_CTES}
SELECT user_id, u, update_id, saved_at FROM newest_updates
UNION ALL SELECT user_id, u, NULL, NULL FROM user_factors ANTI JOIN newest_updates USING (user_id)
"""
