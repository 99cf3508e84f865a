"""Atomically replace stored output using versioned manifests.

Overwriting a directory deletes the old files before the new ones exist, so a job that fails in
between loses both. Instead, new output goes to a new subdirectory, and a small versioned JSON
manifest, written last, records which subdirectories are current.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from closebell.sources import files


class VersionStore:
    """The committed manifests for one location. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._last_seen = "{}"

    def current(self) -> dict[str, Any]:
        """Return the latest manifest, or an empty dict if nothing has been committed."""
        cached_manifest = json.loads(self._last_seen)
        if cached_manifest and not files.exists(
            self.spark, self._entry(cached_manifest["version"] + 1)
        ):
            return cached_manifest
        latest_path = files.last_glob_match(
            self.spark, f"{self.location}/versions/*.json"
        )
        self._last_seen = (
            files.read_text(self.spark, latest_path) if latest_path else "{}"
        )
        return json.loads(self._last_seen)

    def publish(self, previous: dict[str, Any], **changes: Any) -> None:
        """Commit ``changes`` as a new version. Fails if ``previous`` is no longer the latest."""
        version = previous.get("version", 0) + 1
        manifest_json = json.dumps({**previous, **changes, "version": version})
        files.write_text_atomic(self.spark, self._entry(version), manifest_json)
        self._last_seen = manifest_json

    def new_part(self) -> str:
        """Generate a unique name for a new data subdirectory."""
        return uuid.uuid4().hex

    def parts(self) -> list[str]:
        """List the names of all data subdirectories, including unreferenced ones."""
        return files.list_dir(self.spark, f"{self.location}/data")

    def path(self, part: str) -> str:
        """Resolve a data subdirectory name, or an absolute or relative path to external files."""
        if part.startswith("../"):
            return f"{self.location}/{part}"
        return part if "/" in part else f"{self.location}/data/{part}"

    def _entry(self, version: int) -> str:
        return f"{self.location}/versions/{version:012}.json"
