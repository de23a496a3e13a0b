-- Each subscriber's late items ranked by closeness to their early views.
-- uses: late_items as candidates, early_views as history, regional_ranking
SELECT * FROM regional_ranking
