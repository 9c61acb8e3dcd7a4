"""drawstats: Spark analytics for ordered histories of drawn sets.

A history is many independent series of numbered draws; each draw is a set
of items taken from a universe 1..N.  The package loads and validates such
histories, and computes item frequency and recency, waiting times, streaks,
carry-overs, runs of adjacent values and grouped hypothesis tests, all as
DataFrame transformations that handle every series in one Spark job.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
