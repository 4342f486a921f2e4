"""Default arguments for the named queries."""

# 2024-10-01 04:00:05, 03:59:59 and 00:00:00 UTC.
SPIKE_AS_OF = 1_727_755_205_000
LEADERBOARD_AS_OF = 1_727_755_199_000
TRAINING_END = 1_727_740_800_000

BASE_URL = "https://venue.invalid"
CHAT_ID = 1
SEED = 42
