"""DataFrame-to-DataFrame transformations.

Parameter names indicate the expected schema: `raw` is bronze, `clean` silver, `gold` gold and `runs` the run log.
Data may be heavily skewed towards one machine, line or duplicated row, so operators either pre-aggregate before a
shuffle or split keys into time buckets. Windows partitioned only by machine see at most a few rows per minute of history.
"""
