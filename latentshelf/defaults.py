"""Experiment defaults: thresholds, seeds, search grids and tuned hyperparameters."""

# Cleaning and sampling. A user needs more than ten ratings to count as active.
MIN_RATINGS = 11
SAMPLE_MODULUS = 100
MODULO_SAMPLE_PERCENTAGES = (1, 5, 10)
RANDOM_SAMPLE_PERCENTAGES = (1, 5, 25)

# Dataset splits.
SEED = 45
SPLIT_WEIGHTS = {"train": 0.6, "validation": 0.2, "test": 0.2}
TRAIN_TEST_WEIGHTS = {"train": 0.8, "test": 0.2}
COLD_BOOK_FRACTION = 0.1

# Rating model: tuned hyperparameters and the search grid they were selected from.
RANK = 50
REG_PARAM = 0.09
ITERATIONS = 10
GRID_RANKS = (10, 20, 30, 40, 50, 60, 70, 80, 90)
GRID_REG_PARAMS = (0.05, 0.06, 0.07, 0.08, 0.09, 0.10, 0.11, 0.12, 0.13, 0.14)

# Smaller model for the cold-start experiment: seed, tuned hyperparameters and rank grid.
COLD_START_SEED = 35
COLD_START_RANK = 10
COLD_START_REG_PARAM = 0.14
COLD_START_GRID_RANKS = (10, 15, 20, 25, 30, 35, 40, 45)

# Recommendation list length and the subset shown in spot checks.
NUM_RECOMMENDATIONS = 500
SPOT_CHECK_ENTRIES = 50
SPOT_CHECK_USER = 22000
