"""Atomic, versioned replacement of the data at a location.

Each version is written to a new numbered subfolder and committed by publishing its manifest.
Readers therefore see either the old version or the new one, and a job that fails midway has no visible effect.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from kerbline.sources.storage import StoragePath

_MANIFEST_FILE = "_manifest"
_VERSION_NAME_PATTERN = re.compile(r"v\d{9}")


@dataclass(frozen=True)
class Version:
    path: str
    manifest: dict[str, Any]


def current_version(spark: SparkSession, location: str) -> Version | None:
    """Return the latest committed version, or None if there is none."""
    root = StoragePath(spark, location)
    for name in reversed(_list_version_names(root)):
        manifest_path = root / f"{name}/{_MANIFEST_FILE}"
        if manifest_path.exists():
            return Version(f"{root}/{name}", json.loads(manifest_path.read_text()))
    return None


def write_version(
    spark: SparkSession, location: str, write_fn: Callable[[str], None], **manifest: Any
) -> Version:
    """Call ``write_fn`` to populate a new folder, then commit that folder as the current version."""
    root = StoragePath(spark, location)
    version_number = (
        max((int(name[1:]) for name in _list_version_names(root)), default=0) + 1
    )
    folder = root / f"v{version_number:09d}"
    write_fn(str(folder))
    staging_path = folder / f"{_MANIFEST_FILE}.draft"
    staging_path.write_text(json.dumps(manifest))
    staging_path.rename(folder / _MANIFEST_FILE)
    return Version(str(folder), manifest)


def list_superseded_versions(spark: SparkSession, location: str) -> list[str]:
    """List the folders older than the current version. They can be expired once no running query reads them."""
    root = StoragePath(spark, location)
    current = current_version(spark, location)
    folders = [f"{root}/{name}" for name in _list_version_names(root)]
    return [folder for folder in folders if current and folder < current.path]


def _list_version_names(root: StoragePath) -> list[str]:
    return [name for name in root.names() if _VERSION_NAME_PATTERN.fullmatch(name)]
