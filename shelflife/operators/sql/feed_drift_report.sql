WITH feed AS (
    SELECT date_trunc('month', loaded_at)::DATE AS feed_month, store_id, product_id, quantity, loaded_at::DATE - sale_date AS delay FROM store_sales
),
observed AS (
    SELECT feed_month, 'store_id' AS measure, dense_rank() OVER (ORDER BY encode(store_id) NULLS FIRST) AS value FROM feed
    UNION ALL SELECT feed_month, 'product_id', dense_rank() OVER (ORDER BY encode(product_id) NULLS FIRST) FROM feed
    UNION ALL SELECT feed_month, 'quantity', dense_rank() OVER (ORDER BY quantity NULLS FIRST) FROM feed
    UNION ALL SELECT feed_month, 'delay_days', dense_rank() OVER (ORDER BY delay NULLS FIRST) FROM feed
),
months AS (
    SELECT feed_month, count(*) AS row_count, lag(feed_month) OVER (ORDER BY feed_month) AS previous_month,
           lag(count(*)) OVER (ORDER BY feed_month) AS previous_row_count
    FROM feed GROUP BY feed_month
),
merged AS (
    SELECT m.feed_month, measure, row_count, previous_row_count, value,
           count(*) FILTER (o.feed_month = m.feed_month) AS now, count(*) FILTER (o.feed_month = m.previous_month) AS before
    FROM months m JOIN observed o ON o.feed_month IN (m.feed_month, m.previous_month)
    WHERE previous_month IS NOT NULL GROUP BY ALL
),
apart AS (
    SELECT *, abs(sum(now) OVER upto * previous_row_count - sum(before) OVER upto * row_count) AS difference
    FROM merged WINDOW upto AS (PARTITION BY feed_month, measure ORDER BY value)
)
SELECT feed_month, measure, row_count, previous_row_count, max(difference) / (row_count * previous_row_count) AS distance,
       max(difference) / (row_count * previous_row_count) > 1.63 * sqrt((row_count + previous_row_count) / (row_count * previous_row_count)) AS changed
FROM apart GROUP BY feed_month, measure, row_count, previous_row_count
