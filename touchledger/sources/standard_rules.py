"""Default redistribution rules for shops without a ``redistribution_rules`` table."""

# The channel labels that the standard rules recognise.
STANDARD_CHANNELS = [
    "Affiliate & Partnerships",
    "Direct Traffic",
    "FB & IG Ads",
    "Lead Generation",
    "Microsoft Ads",
    "Newsletter & Email",
    "Organic Traffic",
    "Paid Search Brand",
    "Paid Search Non Brand",
    "Performance Max",
    "Pinterest Ads",
    "Referral",
    "Social Organic",
    "TikTok Ads",
    "Untracked Conversions",
    "YouTube Ads",
]

# Fields: rule set, phase, direction, minimum share to receive credit, channels whose credit is redistributed.
STANDARD_RULES = [
    ("default", "initializer", "earlier_sessions_only", 0.0, STANDARD_CHANNELS),
    ("default", "holder", "any_session", 0.0, STANDARD_CHANNELS),
    (
        "default",
        "closer",
        "later_sessions_only",
        0.1,
        ["Paid Search Brand", "Newsletter & Email", "Performance Max"],
    ),
]
