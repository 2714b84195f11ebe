"""Ensemble weights and decision thresholds, parsed leniently from hand-edited JSON files."""

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from visitcast.functions import sql
from visitcast.functions.parsing import DECIMAL_PATTERN
from visitcast.schemas import MEMBERS

BEST_F1 = "bestF1"
HIGH_RECALL = "hi_recall"
DEFAULT_THRESHOLD = 0.5

# Long-form member names used in weights files, mapped to their canonical short names.
MEMBER_ALIASES = {
    "CatBoost_calibrated_isotonic": "cat",
    "CatBoost_calibrated": "cat",
    "XGBoost_calibrated": "xgb",
    "LightGBM_calibrated": "lgb",
    "lightgbm": "lgb",
}

# Accepted keys for each threshold in a thresholds file, in order of precedence.
BEST_F1_KEYS = ("bestF1", "thr_bestF1_valid")
HIGH_RECALL_KEYS = ("hi_recall", "hi-recall", "thr_highRecall_valid")


@dataclass(frozen=True)
class Thresholds:
    """Decision thresholds per mode: the minimum probability classified as a conversion."""

    best_f1: float = DEFAULT_THRESHOLD
    high_recall: float = DEFAULT_THRESHOLD

    @classmethod
    def parse(cls, text: str | None) -> "Thresholds":
        """Parse a thresholds file, using the default for missing or invalid values."""
        return cls(**parse_thresholds(text))

    def as_dict(self) -> dict[str, float]:
        """Return the values in the thresholds file format."""
        return {BEST_F1: self.best_f1, HIGH_RECALL: self.high_recall}

    def for_mode(self, mode_expr: str) -> str:
        """Return SQL that selects the threshold from a mode column. Null and unknown modes default to best F1."""
        is_high_recall = sql.matches(mode_expr, "(?i:hi[-_]recall)")
        return f"IF({is_high_recall}, {sql.double(self.high_recall)}, {sql.double(self.best_f1)})"


def parse_thresholds(text: str | None) -> dict[str, float]:
    """Parse each ``Thresholds`` field from its first matching key, omitting missing or invalid values."""
    config = dict(_parse_json_entries(text))
    keys_by_mode = {"best_f1": BEST_F1_KEYS, "high_recall": HIGH_RECALL_KEYS}
    values = {
        mode: _finite_float_or_none(
            next((config[key] for key in keys if key in config), None)
        )
        for mode, keys in keys_by_mode.items()
    }
    return {mode: value for mode, value in values.items() if value is not None}


def parse_weights(text: str | None) -> dict[str, float]:
    """Parse a weights file, either flat or nested under "weights", keeping each member's last valid entry."""
    entries = _parse_json_entries(text)
    entries = dict(entries).get("weights", entries)
    if not isinstance(entries, tuple):
        return {}
    weights = (
        (MEMBER_ALIASES.get(key, key.lower()), _finite_float_or_none(value))
        for key, value in entries
    )
    return {
        member: weight
        for member, weight in weights
        if member in MEMBERS and weight is not None
    }


def normalize_weights(
    weights: Mapping[str, float], active_members: Sequence[str]
) -> dict[str, float]:
    """Normalize active weights to sum to 1. Use equal weights if the active or overall total is not positive."""
    active_total = sum(weights.get(member, 0.0) for member in active_members)
    if min(active_total, sum(weights.values())) <= 0:
        return dict.fromkeys(active_members, 1 / len(active_members))
    return {
        member: weights.get(member, 0.0) / active_total for member in active_members
    }


def _parse_json_entries(text: str | None) -> tuple:
    """Parse a JSON object into (key, value) pairs. Return an empty tuple for any other input."""
    try:
        document = json.loads(text or "", object_pairs_hook=tuple, parse_int=float)
    except ValueError:
        return ()
    return document if isinstance(document, tuple) else ()


def _finite_float_or_none(value: object) -> float | None:
    if isinstance(value, str) and re.fullmatch(DECIMAL_PATTERN, value):
        value = float(value)
    return value if isinstance(value, float) and math.isfinite(value) else None
