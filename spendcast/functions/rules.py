"""Fixed rule tables.

These values define the results: keyword lists for routing export files to
platforms, the campaign-type taxonomy, the column-role rules and the numeric
thresholds of the model. They are kept together here, in the order the rules
apply them.
"""

# The three platform exports, in the order sources are checked and reported.
EXPORT_TABLES = ("gads_export", "msads_export", "meta_export")

# File-name routing: lower-cased substring keywords, first match wins.
PLATFORM_KEYWORDS = (
    ("Google Ads", ("google",)),
    ("Bing Ads", ("bing", "microsoft", "msads", "ms_ads")),
    ("Meta Ads", ("meta", "facebook", "instagram", "fb")),
)

# Default raw campaign type of a channel that has no type column.
DEFAULT_TYPE_BY_CHANNEL = {
    "Meta Ads": "SOCIAL",
    "Google Ads": "SEARCH",
    "Bing Ads": "SEARCH",
}
UNKNOWN_TYPE = "UNKNOWN"

# Channels every training run expects to see.
EXPECTED_CHANNELS = ("Google Ads", "Bing Ads", "Meta Ads")

# Campaign-type taxonomy: upper-cased raw value -> label. Anything else is Other.
CAMPAIGN_TYPE_LABELS = {
    "SEARCH": "Search",
    "SHOPPING": "Shopping",
    "DISPLAY": "Display",
    "VIDEO": "Video",
    "PERFORMANCE_MAX": "Performance Max",
    "SOCIAL": "Social",
}
OTHER_TYPE = "Other"

# Index columns written by exporters: `_c<digits>` or `Unnamed: ...`.
INDEX_COLUMN_PATTERN = r"^(_c[0-9]+|Unnamed:.*)$"

# Metadata columns carried by every landed export row.
FILE_COLUMN = "src_file"
LOADED_AT_COLUMN = "loaded_at"

# Column roles, in output order.
ROLES = (
    "date",
    "campaign_id",
    "campaign_name",
    "campaign_type",
    "spend",
    "revenue",
    "clicks",
    "impressions",
    "conversions",
    "daily_budget",
)
REQUIRED_ROLES = ("date", "spend", "revenue", "clicks", "impressions")
MEASURE_ROLES = ("spend", "revenue", "clicks", "impressions", "conversions", "daily_budget")

# Role rules: (role, kind, tier, match, keyword, pick, max_distinct).
#   kind: column kind required ("numeric", "string", "date" = date-like string)
#   tier: lower tiers win; within the winning tier `pick` decides
#   match: "exact" compares the whole lower-cased name, "contains" a substring
#   pick: "leftmost", "most_distinct" or "fewest_distinct" (ties -> leftmost)
#   max_distinct: inclusive upper bound on distinct values, None for none
# The campaign_id bound is a parameter (id_limit, exclusive), applied separately.
ROLE_RULES = (
    ("date", "date", 1, "any", "", "leftmost", None),
    ("campaign_id", "numeric", 1, "contains", "id", "leftmost", None),
    ("campaign_name", "string", 1, "contains", "name", "leftmost", None),
    ("campaign_type", "string", 1, "contains", "type", "leftmost", 15),
    ("spend", "numeric", 1, "exact", "spend", "most_distinct", None),
    ("spend", "numeric", 2, "contains", "spend", "most_distinct", None),
    ("spend", "numeric", 3, "contains", "cost", "most_distinct", None),
    ("revenue", "numeric", 1, "exact", "revenue", "most_distinct", None),
    ("revenue", "numeric", 2, "contains", "revenue", "most_distinct", None),
    ("revenue", "numeric", 3, "contains", "value", "most_distinct", None),
    ("revenue", "numeric", 4, "contains", "conversion", "most_distinct", None),
    ("clicks", "numeric", 1, "contains", "click", "leftmost", None),
    ("impressions", "numeric", 1, "contains", "impression", "leftmost", None),
    ("conversions", "numeric", 1, "exact", "conversions", "leftmost", None),
    ("conversions", "numeric", 1, "exact", "conversion", "leftmost", None),
    ("conversions", "numeric", 2, "contains", "conversion", "fewest_distinct", None),
    ("daily_budget", "numeric", 1, "contains", "budget", "leftmost", 20),
)

# A string column is a date column when this share of its values are days.
DATE_SHARE_MIN = 0.95
DATE_DISTINCT_MIN = 5

# Spend is in millionths of currency when the median positive value exceeds this.
MICROS_MEDIAN_THRESHOLD = 50_000.0
MICROS_DIVISOR = 1_000_000.0

# Model constants.
ROLLING_WINDOWS_CHANNEL = (7, 14, 28)
LAGS_CHANNEL = (1, 7, 14)
ROLLING_WINDOWS_SERIES = (7, 14)
LAGS_SERIES = (1, 7)
TREND_FLOOR = 1e-6
SEASONAL_CLIP = (0.3, 3.0)
RESIDUAL_POOL_MAX = 180
MIN_BOOTSTRAP_POOL = 5
N_BOOTSTRAP = 2000
SEED = 42
Z_P90 = 1.2816
HORIZONS = (30, 60, 90)
SHORT_HISTORY_ROAS_SPREAD = (0.7, 1.3)

# Placeholders in rolled-up prediction keys.
ALL_CAMPAIGNS = "ALL_CAMPAIGNS"
ALL_TYPES = "ALL_TYPES"
ALL_CHANNELS = "ALL"

# Tree cross-check: full model and small-data model.
GBT_PARAMS = {"maxIter": 200, "maxDepth": 3, "stepSize": 0.05, "subsamplingRate": 0.8}
GBT_SMALL_PARAMS = {"maxIter": 10, "maxDepth": 2, "stepSize": 0.1, "subsamplingRate": 1.0}
GBT_MIN_ROWS = 20
CV_MAX_FOLDS = 5
CV_MIN_FOLDS = 2
CV_ROWS_PER_FOLD = 30

# Label thresholds.
TREND_RELATIVE_SLOPE = 0.01
CONFIDENCE_HIGH_BELOW = 0.3
CONFIDENCE_MODERATE_BELOW = 0.7
ROAS_CHANGE_PCT = 5.0
