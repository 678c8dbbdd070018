"""Atomic, idempotent writes."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from ordertide.sources.filesystem import Location

_COMMIT_METADATA_FILE = "_commit.json"


def new_commit_label() -> str:
    """Generate a unique label for a write that is not a retry."""
    return f"w{uuid.uuid4().hex}"


class CommitFolder:
    """An append-only folder with one ``commit=<label>`` subfolder per commit.

    Spark writes to a hidden staging folder that is renamed on completion, so readers never see a
    partial write. A write is skipped if its label is already committed. Nothing is ever
    overwritten or deleted. Like Spark's own checkpoints, this requires an atomic rename.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = Location(spark, path)

    def labels(self) -> list[str]:
        return self.root.values_of("commit")

    def location(self, label: str) -> Location:
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        return self.root / f"commit={label}"

    def has(self, label: str) -> bool:
        return self.location(label).exists()

    def notes(self, label: str) -> dict[str, Any]:
        """Return the metadata stored with a commit."""
        return json.loads((self.location(label) / _COMMIT_METADATA_FILE).read_text())

    def commit(
        self,
        label: str,
        write: Callable[[str], object],
        notes: Mapping[str, Any] | None = None,
    ) -> bool:
        """Call ``write`` on a staging path and commit it. Return False if already committed."""
        target = self.location(label)
        if target.exists():
            return False
        staging = self.root / f"_staging-{uuid.uuid4().hex}"
        write(staging.path)
        if notes:
            (staging / _COMMIT_METADATA_FILE).write_text(json.dumps(notes))
        staging.make_folder()
        staging.rename_to(target)
        return True
