-- The two trending items of every audience user.
-- uses: audience as served, trending_lists
SELECT * FROM trending_lists
