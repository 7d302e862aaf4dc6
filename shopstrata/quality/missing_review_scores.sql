WITH $current_rows,
known AS (
    SELECT review_id, order_id, last(review_score ORDER BY updated_at) AS last_known_score
    FROM reviews WHERE review_score IS NOT NULL GROUP BY ALL
)
SELECT review_id, order_id, updated_at, last_known_score,
       concat(review_comment_title, review_comment_message) <> '' AS has_comment
FROM current_reviews LEFT JOIN known USING (review_id, order_id) WHERE review_score IS NULL
