SELECT * FROM top_500
WHERE user_id IN (
    SELECT user_id FROM interaction_feed
    WHERE event_time >= (SELECT max(event_time) FROM interaction_feed) - INTERVAL 24 HOURS
)
