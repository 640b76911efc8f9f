"""Values that define the ad-log encoding.

They belong to one ad dataset, so every operator takes them as parameters and
uses these values only as defaults.
"""

# Column names of the impression table, in table order.
IMPRESSION_COLUMNS = [
    "impression_id", "ts", "received_at", "appOrSite", "network", "os", "exchange",
    "media", "bidfloor", "publisher", "user", "interests", "size", "city", "type", "label",
]

# The 25 model features, in vector order.
MODEL_FEATURES = [
    "appOrSite", "networkLocation", "os", "exchange", "media", "bidfloor", "publisher", "user",
    "i1", "i2", "i3", "i5", "i6", "i8", "i10", "i12", "i13", "i15", "i19", "i21", "i22", "i25",
    "size", "city", "type",
]

# Interest flags dropped from the model as not significant.
PRUNED_FLAGS = ["i4", "i7", "i9", "i11", "i14", "i16", "i17", "i18", "i20", "i23", "i24", "i26"]

INTEREST_FLAGS = [f"i{k}" for k in range(1, 27)]

# The 37 coded features of the full encoded table, in table order.
ALL_FEATURES = (
    ["appOrSite", "networkLocation", "os", "exchange", "media", "bidfloor", "publisher", "user"]
    + INTEREST_FLAGS
    + ["size", "city", "type"]
)

# The one media id that gets code 1.
PRIMARY_MEDIA = "343bc308e60156fb39cd2af57337a958"

# Exchange id fragments, tried in order: the first one contained gives its code.
EXCHANGE_RULES = [("f8dd", 1), ("c7a327", 2), ("46135", 3)]
EXCHANGE_OTHER = 4

# Slot sizes (width, height) that get size code 1.
FULL_SIZES = [(300, 250), (200, 200), (250, 250), (336, 280), (480, 320)]

# First network digit to world-region code: Europe, North and Central America,
# Asia, Oceania, Africa, South America.
NETWORK_ZONES = "234567"

# Hexadecimal digits in code order for the publisher code 1..16.
HEX_DIGITS = "0123456789abcdef"

# Keyword corrections for the corrected interest flags: category 4 gets its own
# category code, and two misspelt keywords are fixed.
CATEGORY_CODE_FIXES = {4: ("iab3", "iab4")}
KEYWORD_SPELLING_FIXES = {"human ressource": "human resource", "matal": "metal"}

# Salts that keep the keyed random draws of different steps independent.
SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
