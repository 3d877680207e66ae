"""Canonical labels and their spelling variants found in the exports."""

# Postal codes of the 50 states and the District of Columbia; no territories.
US_STATES = """
    AK AL AR AZ CA CO CT DC DE FL GA HI IA ID IL IN KS KY LA MA MD ME MI MN MO MS
    MT NC ND NE NH NJ NM NV NY OH OK OR PA RI SC SD TN TX UT VA VT WA WI WV WY
""".split()

# Null placeholders in the merchant state, errors and issuer columns.
MISSING_STATES = ("", "UNKNOWN", "NAN")
MISSING_ERRORS = ("", "nan", "None")
MISSING_ISSUERS = ("", "NO", "NONE", "NAN")

# Card brands, in lower case without spaces and hyphens.
CARD_BRANDS = {
    "Visa": ("visa", "v", "vis", "vvisa", "vissa", "v!sa", "visacard"),
    "Mastercard": ("mastercard", "mc"),
    "Amex": ("amex", "americanexpress", "amx"),
    "Discover": ("discover", "disc"),
}

# Card types, in lower case without spaces, hyphens and underscores.
CARD_TYPES = {
    "Credit": "credit cc cr cred cedit crdeit credt creditcard cardcredit".split(),
    "Debit": "debit d db deb debiit debti deibt bankdebit debitcard".split(),
}
# A card type that contains any of these is prepaid.
PREPAID_MARKERS = ("prepaid", "prepayed", "prepiad", "pp")

# Bank types, matched as substrings in priority order.
BANK_TYPES = ("National", "Online", "Regional")

# Issuer risk ratings, in lower case.
RISK_RATINGS = {
    "Low": ("low", "low risk"),
    "Medium": ("medium", "med", "medium risk"),
    "High": ("high", "high risk"),
}

# An issuer state that contains any of these is a bank name in the wrong column.
BANK_KEYWORDS = (
    "BANK",
    "BK",
    "CHASE",
    "CITI",
    "CAPITAL",
    "DISCOVER",
    "TRUIST",
    "ALLY",
    "PNC",
)

# Bank name aliases, in upper case.
BANK_NAMES = {
    "ALLY BANK": ("ALLY", "ALLY BK"),
    "BANK OF AMERICA": ("BK OF AMERICA",),
    "CHASE BANK": ("CHASE", "CHASE BK"),
    "CITIBANK": ("CITI",),
    "DISCOVER BANK": ("DISCOVER", "DISCOVER BK"),
    "JPMORGAN CHASE": ("JP MORGAN", "JP MORGAN CHASE"),
    "PNC BANK": ("PNC", "PNC BK"),
    "U.S. BANK": ("U.S. BK", "US BK"),
}

# The banks based in each state.
BANK_STATES = {
    "CA": ("WELLS FARGO",),
    "IL": ("DISCOVER BANK",),
    "MI": ("ALLY BANK",),
    "MN": ("U.S. BANK",),
    "NC": ("BANK OF AMERICA", "TRUIST"),
    "NY": ("CHASE BANK", "CITIBANK", "JPMORGAN CHASE"),
    "PA": ("PNC BANK",),
    "VA": ("CAPITAL ONE",),
}

# Employment statuses, in lower case.
EMPLOYMENT_STATUSES = {
    "Employed": ("employed", "empl0yed"),
    "Self-Employed": ("self-employed", "self employed", "self-employd"),
    "Student": ("student", "studnt"),
    "Retired": ("retired", "retird", "ret."),
    "Unemployed": ("unemployed", "un-employed", "unemployd"),
}

# Education levels, in lower case with single spaces.
EDUCATION_LEVELS = {
    "High School": ("high school", "highschool", "hs"),
    "Associate": ("associate", "associate degree", "assoc degree"),
    "Bachelor": (
        "bachelor",
        "bachelors",
        "bachelor degree",
        "bachelor's degree",
        "ba/bs",
    ),
    "Master": ("master", "masters", "master degree", "master's degree", "ms/ma"),
    "Doctorate": ("doctorate", "doctorate degree"),
}

UNKNOWN = "Unknown"
