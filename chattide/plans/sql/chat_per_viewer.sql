SELECT channel_id, stream_id, count(*) AS polls, avg(viewer_count) AS mean_viewers,
    (SELECT count(DISTINCT event_id) FROM shared_stamped_chat c
        WHERE c.channel_id = o.channel_id AND c.stream_id = o.stream_id) AS messages,
    (SELECT count(DISTINCT event_id) FROM shared_stamped_chat c
        WHERE c.channel_id = o.channel_id AND c.stream_id = o.stream_id)
        / nullif(avg(viewer_count), 0) AS messages_per_viewer
FROM shared_observations o WHERE stream_id IS NOT NULL GROUP BY channel_id, stream_id
