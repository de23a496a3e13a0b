-- Views that outlast their item or precede its release.
-- uses: watched_views, release_days
SELECT
    view_id, 'longer_than_item' AS violation, adventurer_id, content_id,
    seconds_viewed - minutes::BIGINT * 60 AS excess
FROM watched_views WHERE seconds_viewed > minutes::BIGINT * 60
UNION
SELECT view_id, 'before_release', adventurer_id, content_id, release_day - day_number
FROM watched_views JOIN release_days USING (content_id) WHERE day_number < release_day
