"""Load releases from user-supplied model files: boosters, calibrators, legacy calibrated models and settings."""

import io
import json
import logging
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from visitcast.core.storage import join_path, read_bytes, read_text
from visitcast.model.categories import category_map_from_dict
from visitcast.model.members import CalibrationCurve, EnsembleMember, curve_from_knots
from visitcast.model.release import Encoder, Release, ReleaseError
from visitcast.operators.vectorized import MAX_MODEL_BYTES, load_pickle
from visitcast.schemas import MEMBERS
from visitcast.sources import releases
from visitcast.sources.boosters import TREE_READERS

logger = logging.getLogger(__name__)

MANIFEST_FILE = "manifest.json"
UNKNOWN_VERSION = "unknown"

# Default search paths for each file role. A manifest can override them.
DEFAULT_PATHS = {
    "prep_params": (releases.PARAMS_FILE,),
    "freq_maps": (releases.FREQ_MAPS_FILE,),
    "weights": (releases.WEIGHTS_FILE,),
    "thresholds": (releases.THRESHOLDS_FILE,),
    "version": ("VERSION",),
    "cat.booster": ("cat.json",),
    "xgb.booster": ("xgb.json",),
    "lgb.booster": ("lgb.txt",),
    **{
        f"{name}.calibrator": (f"{name}.calibrator.json", f"{name}.calibrator.pkl")
        for name in MEMBERS
    },
    **{f"{name}.legacy": (f"{name}.legacy.json", f"{name}.pkl") for name in MEMBERS},
}

_PICKLE_SUFFIXES = (".pkl", ".pickle", ".joblib")


class ModelFile(NamedTuple):
    """A model file's raw content and whether it is a pickle."""

    content: bytes
    is_pickle: bool = False

    @property
    def text(self) -> str:
        """The content decoded as UTF-8, without a byte order mark."""
        return self.content.decode("utf-8-sig", errors="replace")


def read_native_release(
    spark: SparkSession, folder: str, paths: Mapping[str, str] | None = None
) -> Release:
    """Load a release from a folder of model files. Unpickling can run arbitrary code, so use only trusted folders.

    ``paths`` and the folder's ``manifest.json`` map roles in ``DEFAULT_PATHS`` to other paths within the
    folder, so existing files need not be renamed. ``paths`` takes precedence.
    """
    path_overrides = json.loads(
        read_text(spark, join_path(folder, MANIFEST_FILE)) or "{}"
    ) | dict(paths or {})
    if unknown_roles := path_overrides.keys() - DEFAULT_PATHS.keys():
        raise ReleaseError(
            f"unknown file roles {sorted(unknown_roles)}; known are {list(DEFAULT_PATHS)}"
        )
    files = {}
    for role, defaults in DEFAULT_PATHS.items():
        for path in [path_overrides[role]] if role in path_overrides else defaults:
            if (
                role not in files
                and (content := read_bytes(spark, join_path(folder, path))) is not None
            ):
                files[role] = ModelFile(content, path.endswith(_PICKLE_SUFFIXES))
    return _build_release(spark, folder, files)


def releases_from_table(model_files: DataFrame) -> dict[str, Release]:
    """Load one release per ``folder`` from a table of text files. Log and skip folders unusable for scoring."""
    if (
        model_files.selectExpr("sum(octet_length(content))").first()[0] or 0
    ) > MAX_MODEL_BYTES:
        raise ReleaseError(
            f"the model files hold more than {MAX_MODEL_BYTES} bytes; load fewer folders at a time"
        )
    files_by_folder = defaultdict(dict)
    for row in sorted(
        model_files.select(
            "file_id", "folder", "member_name", "file_role", "content"
        ).collect()
    ):
        role = f"{row.member_name}.{row.file_role}".removeprefix("all.")
        files_by_folder[row.folder][role] = ModelFile(row.content.encode())
    releases_by_folder = {}
    for folder, files in sorted(files_by_folder.items()):
        try:
            releases_by_folder[folder] = _build_release(
                model_files.sparkSession, folder, files
            )
        except ReleaseError as error:
            logger.warning("%s is left out: %s", folder, error)
    return releases_by_folder


def _build_release(
    spark: SparkSession, source: str, files: Mapping[str, ModelFile]
) -> Release:
    texts = {role: file.text for role, file in files.items() if "." not in role}
    if missing_roles := {"prep_params", "freq_maps"} - texts.keys():
        raise ReleaseError(
            f"{source} has no file for {' and '.join(sorted(missing_roles))}"
        )
    freq_maps = category_map_from_dict(spark, json.loads(texts["freq_maps"]))
    return Release(
        texts.get("version", "").strip() or UNKNOWN_VERSION,
        Encoder.from_params(json.loads(texts["prep_params"]), freq_maps),
        tuple(filter(None, (_load_member(source, name, files) for name in MEMBERS))),
        *releases.parse_settings(source, texts.get("weights"), texts.get("thresholds")),
    )


def _load_member(
    source: str, name: str, files: Mapping[str, ModelFile]
) -> EnsembleMember | None:
    """Load the booster and calibrator if both files exist; otherwise fall back to the legacy model, or None.

    An uncalibrated booster is not used because the thresholds were tuned on calibrated scores. A corrupt file
    excludes the member rather than triggering a silent fallback to the legacy model.
    """
    booster, calibrator, legacy = (
        files.get(f"{name}.{role}") for role in ("booster", "calibrator", "legacy")
    )
    try:
        if booster and calibrator:
            return _load_calibrated_booster(name, booster.text, _read_curve(calibrator))
        if booster or calibrator:
            logger.warning(
                "%s: the booster of %s is not used, as it needs both its own file and a calibrator",
                source,
                name,
            )
        return legacy and _load_legacy_member(name, legacy)
    except Exception as error:
        logger.warning(
            "%s: member %s drops out, as its files cannot be read: %r",
            source,
            name,
            error,
        )
        return None


def _load_calibrated_booster(
    name: str, booster_text: str, curve: CalibrationCurve
) -> EnsembleMember:
    trees = TREE_READERS[name](booster_text.encode())
    if not trees or not curve:
        raise ValueError("a booster needs trees, and a calibrator knots")
    return EnsembleMember(name, trees, curve)


def _load_legacy_member(name: str, file: ModelFile) -> EnsembleMember:
    if file.is_pickle:
        if not hasattr(load_pickle(io.BytesIO(file.content)), "predict_proba"):
            raise TypeError("the pickled object is no classifier")
        return EnsembleMember(name, pickled=file.content)
    pairs = json.loads(file.text)["pairs"]
    if not pairs:
        raise ValueError("a calibrated model needs at least one booster")
    return EnsembleMember(
        name,
        folds=tuple(
            _load_calibrated_booster(
                name, pair["booster"], _parse_curve(pair["calibrator"])
            )
            for pair in pairs
        ),
    )


def _read_curve(file: ModelFile) -> CalibrationCurve:
    if not file.is_pickle:
        return _parse_curve(json.loads(file.text))
    calibrator = load_pickle(io.BytesIO(file.content))
    return curve_from_knots(zip(calibrator.X_thresholds_, calibrator.y_thresholds_))


def _parse_curve(knots: dict | list) -> CalibrationCurve:
    """Build a calibration curve from numeric pairs, or from parallel ``raw_score`` and ``calibrated`` lists."""
    return curve_from_knots(
        zip(knots["raw_score"], knots["calibrated"], strict=True)
        if isinstance(knots, dict)
        else knots
    )
