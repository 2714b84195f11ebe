"""Extraction of car brands and models from page paths."""

from visitcast.functions import sql

# Catalogue paths: model pages match anywhere in the path, brand pages only at the end.
MODEL_PAGE_PATTERN = r"/cars/(?:all/)?([a-z0-9-]+/[a-z0-9-]+)"
BRAND_PAGE_PATTERN = r"/cars/(?:all/)?([a-z0-9-]+)/?\z"


def page_path(url: str) -> str:
    """Strip the query string from a URL and convert the rest to lower case."""
    return f"lower(substring_index({url}, '?', 1))"


def car_slug(path: str) -> str:
    """Extract the "brand/model" or "brand" slug of a catalogue page, returning null or empty for other pages."""
    model_match = (
        f"nullif(regexp_extract({path}, {sql.string(MODEL_PAGE_PATTERN)}, 1), '')"
    )
    brand_match = f"regexp_extract({path}, {sql.string(BRAND_PAGE_PATTERN)}, 1)"
    return f"coalesce({model_match}, {brand_match})"


def catalogue_path(path: str) -> str:
    """Return the path if it could be a catalogue page, else null, so that other pages skip regex matching."""
    return f"IF(contains({path}, '/cars/'), {path}, NULL)"


def collapse_hyphens(slug: str) -> str:
    """Replace consecutive hyphens in a slug with a single hyphen."""
    return f"IF(contains({slug}, '--'), regexp_replace({slug}, '-+', '-'), {slug})"


def slug_brand(slug: str) -> str:
    """Extract the brand from a slug and trim surrounding hyphens, returning null if it is empty."""
    return _clean_slug_part(f"substring_index({slug}, '/', 1)")


def slug_model(slug: str) -> str:
    """Extract the model from a slug and trim surrounding hyphens, returning null if there is none."""
    return _clean_slug_part(
        f"IF(contains({slug}, '/'), substring_index({slug}, '/', -1), NULL)"
    )


def _clean_slug_part(part: str) -> str:
    return f"nullif(btrim({part}, '-'), '')"
