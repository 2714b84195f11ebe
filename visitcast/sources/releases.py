"""Load and save model releases, stored either as three registry tables or as a folder of JSON files."""

import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession

from visitcast.core.session import run_concurrently
from visitcast.core.storage import (
    join_path,
    concatenate_parts,
    read_text,
    new_scratch_path,
    write_json,
)
from visitcast.functions import sql
from visitcast.model.categories import CategoryMap, InlineMap, category_map_from_dict
from visitcast.model.members import (
    CalibrationCurve,
    EnsembleMember,
    curve_from_knots,
    tree_from_lists,
    trees_from_nodes,
)
from visitcast.model.release import Encoder, Release, ReleaseError
from visitcast.model.settings import Thresholds, parse_thresholds, parse_weights
from visitcast.schemas import MEMBERS

logger = logging.getLogger(__name__)

PARAMS_FILE = "prep_params.json"
FREQ_MAPS_FILE = "freq_maps.json"
TREES_FILE = "trees.json"
CURVES_FILE = "curves.json"
WEIGHTS_FILE = "weights.json"
THRESHOLDS_FILE = "thresholds.json"
MODEL_CARD_FILE = "model_card.json"

# Models are sent to every executor, so reject any with more rows than this.
MAX_MODEL_ROWS = 2_000_000


def from_tables(
    settings: DataFrame, nodes: DataFrame, knots: DataFrame, version: str | None = None
) -> list[Release]:
    """Load releases from the registry tables, sorted by version. A member is active if it has trees."""
    spark = settings.sparkSession
    settings_rows, nodes_by_member, knots_by_member = run_concurrently(
        spark,
        lambda: _collect_model_rows(settings, version),
        lambda: _group_by_member(_collect_model_rows(nodes, version)),
        lambda: _group_by_member(_collect_model_rows(knots, version)),
    )

    def build_release(row: Row) -> Release:
        members = tuple(
            EnsembleMember(
                name,
                trees_from_nodes(nodes_by_member[key]),
                _curve_from_rows(knots_by_member[key]),
            )
            for name in MEMBERS
            if (key := (row.model_version, name)) in nodes_by_member
        )
        weights, thresholds = parse_settings(
            f"release {row.model_version}", row.weights_json, row.thresholds_json
        )
        return Release(
            row.model_version,
            _encoder_from_row(spark, row),
            members,
            weights,
            thresholds,
        )

    return [
        build_release(row)
        for row in sorted(settings_rows, key=lambda row: row.model_version)
    ]


def encoder_from_table(settings: DataFrame, version: str) -> Encoder:
    """Load a release's encoder from the registry."""
    rows = _collect_model_rows(settings, version)
    if not rows:
        raise ReleaseError(f"there is no release {version!r}")
    return _encoder_from_row(settings.sparkSession, rows[0])


def curves_from_table(knots: DataFrame, version: str) -> dict[str, CalibrationCurve]:
    """Load a release's calibration curves from the registry, keyed by member."""
    return {
        name: _curve_from_rows(rows)
        for (_, name), rows in _group_by_member(
            _collect_model_rows(knots, version)
        ).items()
    }


def explode_category_maps(
    df: DataFrame, column: str, *passthrough_columns: str
) -> DataFrame:
    """Explode a JSON column of ``{feature: {category: value}}`` into (feature, category, value) rows."""
    explode_expr = f"explode(from_json({column}, 'map<string, map<string, double>>')) AS (feature, entries)"
    return df.selectExpr(*passthrough_columns, explode_expr).selectExpr(
        *passthrough_columns, "feature", "explode(entries) AS (category, value)"
    )


def write_category_map(
    spark: SparkSession, path: str, category_map: CategoryMap
) -> None:
    """Write a category map of any size as one JSON file: ``{feature: {category: value}}``.

    Large maps are sorted and serialized by Spark, and never held in driver memory.
    """
    if isinstance(category_map, InlineMap):
        write_json(spark, path, category_map.entries)
        return
    first_categories = sorted(
        category_map.table.groupBy("feature").agg({"category": "min"}).collect()
    )
    prefix_cases = " ".join(
        f"WHEN feature = {sql.string(feature)} AND category = {sql.string(category)} "
        f"THEN {sql.string(('}, ' if index else '{') + json.dumps(feature) + ': {')}"
        for index, (feature, category) in enumerate(first_categories)
    )
    entries = category_map.table.orderBy("feature", "category").selectExpr(
        "*", "to_json(map(category, value)) AS entry"
    )
    parts_path = new_scratch_path(spark, "category-lines")
    entries.selectExpr(
        f"CASE {prefix_cases} ELSE ',' END || substr(entry, 2, length(entry) - 2)"
    ).write.text(parts_path, "none")
    concatenate_parts(spark, parts_path, path, b"}}\n")


def read_category_map(spark: SparkSession, path: str) -> CategoryMap:
    """Read a category map written by ``write_category_map``."""
    return category_map_from_dict(spark, _read_required_json(spark, path))


def write_encoder(spark: SparkSession, folder: str, encoder: Encoder) -> None:
    """Write the encoder's parameters and frequency maps to a release folder."""
    write_json(spark, join_path(folder, PARAMS_FILE), encoder.params())
    write_category_map(spark, join_path(folder, FREQ_MAPS_FILE), encoder.shares)


def read_encoder(spark: SparkSession, folder: str) -> Encoder:
    """Read the encoder from a release folder."""
    params = _read_required_json(spark, join_path(folder, PARAMS_FILE))
    return Encoder.from_params(
        params, read_category_map(spark, join_path(folder, FREQ_MAPS_FILE))
    )


def write_curves(
    spark: SparkSession, folder: str, curves: Mapping[str, CalibrationCurve]
) -> None:
    """Write each member's calibration knots to a release folder."""
    write_json(spark, join_path(folder, CURVES_FILE), curves, indent=None)


def read_curves(spark: SparkSession, folder: str) -> dict[str, CalibrationCurve]:
    """Read the calibration curves from a release folder, or return an empty dict if the file is missing."""
    knots_by_member = json.loads(
        read_text(spark, join_path(folder, CURVES_FILE)) or "{}"
    )
    return {name: curve_from_knots(knots) for name, knots in knots_by_member.items()}


def update_thresholds(
    spark: SparkSession, folder: str, initial: Thresholds, **updates: float
) -> None:
    """Update the given thresholds in a release folder. The rest keep their stored values or default to ``initial``."""
    path = join_path(folder, THRESHOLDS_FILE)
    stored_json = read_text(spark, path)
    write_json(
        spark,
        path,
        replace(
            Thresholds.parse(stored_json) if stored_json else initial, **updates
        ).as_dict(),
    )


def write_release(spark: SparkSession, folder: str, release: Release) -> None:
    """Write a release to a folder. Trees are written last, so a new folder is loadable only once complete."""
    if not all(member.trees for member in release.members):
        raise ReleaseError(
            "members in the older file formats cannot be written as trees"
        )
    write_encoder(spark, folder, release.encoder)
    write_curves(
        spark, folder, {member.name: member.curve for member in release.members}
    )
    write_json(
        spark,
        join_path(folder, WEIGHTS_FILE),
        {"weights": release.stored_weights or release.weights},
    )
    write_json(spark, join_path(folder, THRESHOLDS_FILE), release.thresholds.as_dict())
    payload = {
        "version": release.version,
        "members": {member.name: member.trees for member in release.members},
    }
    write_json(spark, join_path(folder, TREES_FILE), payload, indent=None)


def read_release(spark: SparkSession, folder: str) -> Release:
    """Read a release written by ``write_release``."""
    payload = _read_required_json(spark, join_path(folder, TREES_FILE))
    curves = read_curves(spark, folder)
    members = (
        EnsembleMember(name, tuple(map(tree_from_lists, trees)), curves.get(name, ()))
        for name in MEMBERS
        if (trees := payload["members"].get(name))
    )
    weights, thresholds = (
        read_text(spark, join_path(folder, name))
        for name in (WEIGHTS_FILE, THRESHOLDS_FILE)
    )
    settings = parse_settings(folder, weights, thresholds)
    return Release(
        payload["version"], read_encoder(spark, folder), tuple(members), *settings
    )


def parse_settings(
    source: str, weights_text: str | None, thresholds_text: str | None
) -> tuple[dict, Thresholds]:
    """Parse the weights and thresholds, logging a warning for each fallback to a default."""
    weights = parse_weights(weights_text)
    thresholds = parse_thresholds(thresholds_text)
    if sum(weights.values()) <= 0:
        logger.warning("%s has no usable weights; its members weigh equally", source)
    for mode, default in vars(Thresholds()).items():
        if mode not in thresholds:
            logger.warning(
                "%s has no usable %s threshold; %s is used", source, mode, default
            )
    return weights, Thresholds(**thresholds)


def _collect_model_rows(df: DataFrame, version: str | None) -> list[Row]:
    if version is not None:
        df = df.filter(f"model_version = {sql.string(version)}")
    rows = df.limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ReleaseError(f"a model table has more than {MAX_MODEL_ROWS} rows to load")
    return rows


def _group_by_member(rows: Iterable[Row]) -> dict[tuple[str, str], list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["model_version"], row["member_name"]].append(row)
    return groups


def _curve_from_rows(knots: Iterable[Row]) -> CalibrationCurve:
    return curve_from_knots((knot.raw_score, knot.calibrated) for knot in knots)


def _encoder_from_row(spark: SparkSession, row: Row) -> Encoder:
    return Encoder.from_params(
        json.loads(row.prep_params),
        category_map_from_dict(spark, json.loads(row.freq_maps)),
    )


def _read_required_json(spark: SparkSession, path: str) -> dict:
    text = read_text(spark, path)
    if text is None:
        raise ReleaseError(f"{path} does not exist")
    return json.loads(text)
