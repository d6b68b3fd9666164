"""Stage completion markers that let a multi-job run resume after an interruption."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pairmill.sources import files

log = logging.getLogger(__name__)


class StageRunner:
    """Runs stages in order, skipping those that a previous run completed with the same inputs.

    A stage's completion marker is cleared before it starts and written after it finishes, so
    partial output from an interrupted run is never reused. Each marker's input hash includes the
    previous stage's run ID, so rerunning a stage invalidates all downstream stages.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._previous_run = None

    def run(
        self,
        name: str,
        action: Callable[[], dict[str, int]],
        depends_on: Sequence[object],
        outputs: Sequence[str],
    ) -> dict[str, int]:
        """Run `action` unless the stage is up to date, and return its recorded counts."""
        marker_path = f"{self._folder}/{name}.json"
        input_hash = hashlib.sha256(
            repr((self._previous_run, *depends_on)).encode()
        ).hexdigest()
        marker = files.read_json(self._spark, marker_path)
        if marker.get("inputs") == input_hash and all(
            files.exists(self._spark, out) for out in outputs
        ):
            log.info("Stage %s is already stored", name)
        else:
            files.write_json(self._spark, marker_path, {})
            marker = {"inputs": input_hash, "counts": action(), "run": uuid.uuid4().hex}
            files.write_json(self._spark, marker_path, marker)
        self._previous_run = marker["run"]
        return marker["counts"]
