"""Compare ranking metrics, thresholds and quantiles with brute-force results across many range partitions."""

import math

import numpy as np
import pytest

from tests.support import frame, roc_auc
from visitcast.core import cumulative
from visitcast.core.session import temporary_settings

SCORES_SCHEMA = "segment string, score double, converted int"


@pytest.fixture(autouse=True, scope="module")
def many_ranges(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    scores = np.where(rng.random(600) < 0.35, 0.25, rng.random(600).round(2))
    return {
        "tied": (scores, (rng.random(600) < scores).astype(int)),
        None: (np.linspace(0, 1, 20), np.arange(20) % 2),
        "no conversions": (np.array([0.1, 0.2]), np.array([0, 0])),
        "only conversions": (np.array([0.1, 0.2]), np.array([1, 1])),
    }


@pytest.mark.parametrize(
    "fetched", [20_000, 10], ids=["fetched", "ranked on the cluster"]
)
def test_exact_quantiles_match_numpy(spark, monkeypatch, fetched):
    monkeypatch.setattr(cumulative, "MAX_FETCHED_VALUES", fetched)
    rng = np.random.default_rng(5)
    columns = {
        "skewed": rng.zipf(1.5, 500).astype(float),
        "spread": rng.normal(0, 1e6, 500),
    }
    records = [dict(zip(columns, values)) for values in zip(*columns.values())] + [
        {"skewed": math.nan, "single": 4.0}
    ]
    df = frame(
        spark, "skewed double, spread double, single double, empty double", records
    )
    probabilities = [0.0, 0.01, 0.5, 0.99, 1.0]
    quantiles = cumulative.compute_exact_quantiles(df, df.columns, probabilities)
    assert {
        name: (n_values, *values) for name, (n_values, values) in quantiles.items()
    } == {
        name: pytest.approx(
            (len(values), *np.quantile(values, probabilities)), rel=1e-12
        )
        for name, values in (columns | {"single": [4.0]}).items()
    }
