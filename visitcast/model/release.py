"""Model releases: the artifacts needed to predict a probability and a class from features."""

import hashlib
import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from visitcast.model.categories import CategoryMap
from visitcast.model.members import EnsembleMember
from visitcast.model.settings import Thresholds, normalize_weights
from visitcast.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


class ReleaseError(Exception):
    """A release does not exist or cannot score."""


@dataclass(frozen=True)
class Encoder:
    """Fitted preprocessing parameters: medians, clipping bounds, category frequencies and feature order."""

    medians: Mapping[str, float]
    bounds: Mapping[str, tuple[float, float]]
    shares: CategoryMap
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    categorical: tuple[str, ...] = CATEGORICAL_FEATURES

    @classmethod
    def from_params(cls, params: Mapping, frequencies: CategoryMap) -> "Encoder":
        """Build an encoder from the contents of a ``prep_params`` file."""
        quantiles = params["quantiles"]
        return cls(
            medians={
                feature: float(median)
                for feature, median in params["num_medians"].items()
            },
            bounds={
                feature: (
                    float(quantiles[feature]["lo"]),
                    float(quantiles[feature]["hi"]),
                )
                for feature in params["clip_cols"]
            },
            shares=frequencies,
            numeric=tuple(params["num_cols"]),
            categorical=tuple(params["cat_cols"]),
        )

    def params(self) -> dict:
        """Return the parameters in the ``prep_params`` file format."""
        return {
            "num_cols": list(self.numeric),
            "cat_cols": list(self.categorical),
            "clip_cols": [
                feature for feature in self.numeric if feature in self.bounds
            ],
            "no_clip": [
                feature for feature in self.numeric if feature not in self.bounds
            ],
            "num_medians": dict(self.medians),
            "quantiles": {
                feature: {"lo": low, "hi": high}
                for feature, (low, high) in self.bounds.items()
            },
        }

    @property
    def features(self) -> tuple[str, ...]:
        """All feature names, in feature vector order."""
        return self.numeric + self.categorical

    @property
    def outputs(self) -> list[str]:
        """Names of the encoded feature columns."""
        return [f"_x{index}" for index in range(len(self.features))]

    def when_missing(self, feature: str) -> float:
        """Return the encoded value used when a feature is missing."""
        if feature in self.categorical:
            return 0.0
        median = self.medians.get(feature, 0.0)
        low, high = self.bounds.get(feature, (median, median))
        return min(max(median, low), high)


@dataclass(frozen=True)
class Release:
    """A versioned model: the encoder, active ensemble members, stored weights and decision thresholds."""

    version: str
    encoder: Encoder
    members: tuple[EnsembleMember, ...]
    stored_weights: Mapping[str, float] = field(default_factory=dict)
    thresholds: Thresholds = Thresholds()

    def __post_init__(self) -> None:
        if not self.members:
            raise ReleaseError(f"release {self.version!r} has no member to score with")

    @property
    def member_names(self) -> list[str]:
        """Names of the active members."""
        return [member.name for member in self.members]

    @property
    def weights(self) -> dict[str, float]:
        """Weights of the active members, normalized to sum to 1."""
        return normalize_weights(self.stored_weights, self.member_names)

    @cached_property
    def content_hash(self) -> str:
        """A hash of everything that affects predictions. Versions are assigned manually and may not be unique."""
        content = [
            self.encoder.params(),
            self.encoder.shares.checksum(),
            self.members,
            self.weights,
            self.thresholds,
        ]
        serialized = json.dumps(
            content,
            sort_keys=True,
            default=lambda obj: obj.hex() if isinstance(obj, bytes) else vars(obj),
        )
        return hashlib.sha256(serialized.encode()).hexdigest()[:16]

    def only(self, names: Collection[str]) -> "Release":
        """Return a copy of this release containing only the named members."""
        return replace(
            self,
            members=tuple(member for member in self.members if member.name in names),
        )

    def describe(self) -> dict:
        """Return model metadata for callers, including inputs, members, weights and thresholds."""
        return {
            "version": self.version,
            "content_hash": self.content_hash,
            "features": list(self.encoder.features),
            "clipped_features": list(self.encoder.bounds),
            "active_models": self.member_names,
            "weights": self.weights,
            "thresholds": self.thresholds.as_dict(),
        }
