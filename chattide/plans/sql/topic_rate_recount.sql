SELECT * FROM shared_group_counts
