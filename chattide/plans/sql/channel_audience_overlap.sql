SELECT *, shared / (chatters_a + chatters_b - shared) AS jaccard
FROM shared_overlaps WHERE shared >= 3
