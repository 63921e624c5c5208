"""DataFrame transforms shared by the batch and streaming jobs.

All are designed for skewed data, where one key, such as a popular channel or a bot, may dominate.
"""
