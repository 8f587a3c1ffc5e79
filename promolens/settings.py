"""Defaults shared by several jobs. Every function that uses one also takes it as an argument."""

from datetime import date

SEED = 42

# Reference date for computing tenure when scoring customers.
SCORING_DATE = date(2024, 8, 1)

# Number of campaign hours covered by the event log.
HORIZON_HOURS = 714

# Cutoff hour at which a backtest splits the log into training and evaluation periods.
BACKTEST_HOUR = 360

# Spend at or above this quantile is excluded from the spend models' training data.
TRIM_QUANTILE = 0.9

# Maximum number of offers per recommendation.
TOP_OFFERS = 3
