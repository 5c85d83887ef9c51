-- Each public account's retained posts under five limits; the variant is the limit.
-- uses: ranked_posts
SELECT *
FROM ranked_posts JOIN unnest([10, 30, 60, 120, 240]) AS limits(variant) ON recency <= variant
WHERE NOT is_repost
