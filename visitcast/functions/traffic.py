"""Marketing channel classification. Medium matching is case- and whitespace-sensitive."""

from collections.abc import Mapping

from visitcast.functions import sql

# The utm_medium values of each traffic group; everything else is "other".
TRAFFIC_GROUPS = {
    "organic": ("organic", "referral", "(none)"),
    "performance": ("cpc", "cpm", "cpv", "cpa"),
    "social": (
        "smm",
        "fb_smm",
        "vk_smm",
        "ok_smm",
        "tg",
        "stories",
        "blogger_channel",
        "blogger_stories",
        "blogger_header",
        "social",
    ),
    "email": ("email",),
    "push": ("push",),
    "sms": ("sms",),
    "banner": ("banner",),
}

# Mediums whose normalised name differs from their traffic group.
NORMALISED_MEDIUMS = {
    "cpc": ("cpc", "yandex_cpc", "google_cpc"),
    "cpm": ("cpv", "cpm", "CPM", "cpa"),
    "banner": ("smartbanner",),
}

# Maps each flag column to the traffic group that sets it.
GROUP_FLAGS = {
    "is_organic": "organic",
    "is_social": "social",
    "is_email": "email",
    "is_push": "push",
    "is_sms": "sms",
    "is_perf": "performance",
}


def traffic_group(medium: str) -> str:
    """Build an expression that maps a medium to its traffic group. The result is never null."""
    return _classify(medium, TRAFFIC_GROUPS, "'other'")


def normalise_medium(medium: str, group: str) -> str:
    """Build an expression that normalises provider-specific mediums, falling back to the traffic group."""
    return _classify(medium, NORMALISED_MEDIUMS, group)


def _classify(
    value: str, choices_by_label: Mapping[str, tuple[str, ...]], default: str
) -> str:
    branches = (
        f"WHEN {sql.is_in(value, choices)} THEN '{label}'"
        for label, choices in choices_by_label.items()
    )
    return f"CASE {' '.join(branches)} ELSE {default} END"
