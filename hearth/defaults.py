"""Default parameters of the analyses.

These are the year, region, brackets and model settings the analyses use
unless told otherwise; every function takes them as parameters so other
years, regions and brackets can be studied.
"""

# The year the income and listing tables are compared for.
YEAR = 2018

# California as a ZIP range, inclusive, compared as 5-character text.
CA_ZIP_LOW = "90001"
CA_ZIP_HIGH = "96162"

# The state used by the per-state previews.
PREVIEW_STATE = "NY"

# Income brackets (agi_stub): 1 is the lowest, 6 the highest.
LOW_BRACKET = 1
HIGH_BRACKET = 6

# Income amounts are in thousands of dollars; prices are in dollars.
INCOME_SCALE = 1000

# Month range kept by the listing cleaner, compared as text.
LISTING_START = "201801"
LISTING_END = "201812"

# Month range that takes in the whole listing history.
FIRST_MONTH = "000000"
LAST_MONTH = "999999"

# Train/test split: seed text and the share of hash buckets that train.
SPLIT_SEED = "42"
TRAIN_PERCENT = 70

# Elastic-net settings of the price regressions.
REG_PARAM = 0.3
ELASTIC_NET_PARAM = 0.8
MAX_ITER = 10
