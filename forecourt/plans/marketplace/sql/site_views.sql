-- The page views of the marketplace's site, with their viewer.
SELECT view_id, stock_id, event_time::DATE AS view_date, coalesce(merged_id, visitor_id) AS viewer
FROM page_views
WHERE path_prefix = '/mx'
