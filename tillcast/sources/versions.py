"""Numbered JSON manifests that describe each version of a table."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from tillcast.sources.files import Folder

VERSIONS_DIR = "_versions"


def _get_version_path(version: int) -> str:
    return f"{VERSIONS_DIR}/{version:010d}.json"


def has_version(folder: Folder, version: int) -> bool:
    return folder.exists(_get_version_path(version))


def read_latest_version(folder: Folder) -> tuple[int, dict[str, Any]]:
    """Return the latest version and its manifest. Binary search avoids listing a stream's long commit history."""
    if not has_version(folder, 1):
        raise FileNotFoundError(f"There is no table at {folder.location}.")
    upper_bound = 2
    while has_version(folder, upper_bound):
        upper_bound *= 2
    version = bisect_left(
        range(1, upper_bound),
        True,
        key=lambda candidate: not has_version(folder, candidate),
    )
    return version, json.loads(folder.read_text(_get_version_path(version)))


def commit_version(folder: Folder, version: int, manifest: dict[str, Any]) -> None:
    """Write the manifest for a new version. Fails if another writer committed that version first."""
    folder.publish_text(_get_version_path(version), json.dumps(manifest))
