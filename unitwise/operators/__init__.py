"""General table operators built from Spark aggregates, windows and joins.

They are written for skewed data: anything that orders rows inside a group first splits
the group into bounded buckets, and anything that picks a first row uses a partial
aggregate, so no group is ever gathered whole into one task.
"""
