-- The products that the dashboard shows when nothing is chosen.
SELECT * FROM image_only_mart WHERE median_price IS NOT NULL AND total_likes >= 0
