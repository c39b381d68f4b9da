SELECT c.display_id, c.ad_id, c.clicked, coalesce(d.timestamp > 1036800000, false) AS holdout
FROM clicks_train c LEFT JOIN display_events d USING (display_id)
