"""Constants shared by stored cells, saved models and forecasts."""

# A feature vector holds the speeds of five related monitors over three consecutive minutes.
NUM_NEIGHBOURS = 5
HISTORY_LENGTH = 3
NUM_FEATURES = NUM_NEIGHBOURS * HISTORY_LENGTH

# Free-flow speed in km/h, imputed for minutes with no vehicles.
DEFAULT_SPEED = 60.0

# Speeds are binned into eleven classes of 10 km/h, the last one open-ended. Classes 0 to 3 are congested.
NUM_CLASSES = 11
CLASS_WIDTH = 10
MAX_CONGESTED_CLASS = 3

# A saved model has one weight per feature for every class except the first, the reference class with margin zero.
NUM_WEIGHTS = (NUM_CLASSES - 1) * NUM_FEATURES

# Training uses a 90-minute lookback window and holds out 20% of the examples.
LOOKBACK_MINUTES = 90
TEST_SHARE = 0.2
SPLIT_SEED = 11

# Speeds are clipped to between zero and this value for models sensitive to outliers from a single faulty sensor.
MAX_PLAUSIBLE_SPEED = 150.0
