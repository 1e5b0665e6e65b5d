"""clickpath: session-level last-click marketing attribution on Spark.

Flattens nested web and app event exports into an analysis-ready table,
repairs traffic sources from ad click ids and UTM tags, rebuilds sessions,
credits each session to a channel with a 30-day last-click lookback (per
device or across a logged-in user's devices) and reports revenue, shipping,
purchases, sessions and devices by day and channel.
"""

__version__ = "0.1.0"
