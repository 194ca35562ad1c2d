WITH lists(report, section, position, items) AS (
    SELECT 'top_trending_videos', NULL::VARCHAR, position, len(trending_days) FROM $longest_trending
    UNION ALL
    SELECT 'most_popular_categories', NULL, position, len(video_ids) FROM $weekly_top_category
    UNION ALL
    SELECT 'most_used_tags', start_date::VARCHAR, position, len(video_ids) FROM $period_top_tags
    UNION ALL
    SELECT 'top_channels_by_number_of_views', NULL, position, len(videos_views)
    FROM $channels_by_views
    UNION ALL
    SELECT 'top_channels_by_trending_days', NULL, position, len(videos_days) FROM $channels_by_days
    UNION ALL
    SELECT 'top_category_videos_by_ratio_likes_dislikes', category_id, position, 1
    FROM $category_best_ratio
)
SELECT report, section, position, skipped // 1000 + 1 AS page, least(items - skipped, 1000) AS items
FROM (SELECT *, unnest(range(0, greatest(items, 1), 1000)) AS skipped FROM lists)
