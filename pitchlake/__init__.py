"""pitchlake: fantasy-football analytics on Spark.

Raw API payloads and league snapshots become typed staging views, a star
schema of players, teams and fixtures, leakage-safe rolling form and a
feature table for predicting next-gameweek points. Every step is a plain
DataFrame transformation, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
