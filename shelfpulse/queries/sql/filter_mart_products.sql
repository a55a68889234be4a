SELECT * FROM image_only_mart
WHERE category IN ('stroller', 'crib', 'car seat')
    AND brand IN ('Velmiq', 'Tuq+Tuq', 'Orvik & Pell')
    AND median_price BETWEEN 50 AND 900 AND num_posts >= 2 AND total_likes >= 10
