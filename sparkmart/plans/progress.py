"""Durable step checkpoints for resuming interrupted runs."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from sparkmart.runtime.actions import run_concurrently
from sparkmart.runtime.files import HadoopPath

log = logging.getLogger(__name__)

_ARGUMENTS_FILE = "arguments.json"


class Progress:
    """Track run progress with one marker file per completed step under ``<target>/_runs``.

    With ``resume``, the target's latest run is resumed if it is an incomplete run of the same ``job``;
    otherwise a new run starts. Older runs are never resumed, as a later run may have overwritten their output.
    """

    def __init__(
        self, spark: SparkSession, target: str, job: str, resume: bool = False
    ):
        runs_dir = HadoopPath(spark, target) / "_runs"
        latest_run = max(runs_dir.names(), default="0-")
        run_number, _, latest_job = latest_run.partition("-")
        should_resume = (
            resume
            and latest_job == job
            and not (runs_dir / latest_run / "complete").exists()
        )
        self.run_name = (
            latest_run if should_resume else f"{int(run_number) + 1:08d}-{job}"
        )
        self._folder = runs_dir / self.run_name

    def arguments(self) -> dict[str, str]:
        """Return the run's recorded arguments, or an empty dict for a new run."""
        return (
            json.loads((self._folder / _ARGUMENTS_FILE).read_text())
            if self.is_finished(_ARGUMENTS_FILE)
            else {}
        )

    def bind(self, **arguments: str) -> None:
        """Record the arguments a new run's output depends on. Raise ``ValueError`` if they differ on resume."""
        if not (recorded := self.arguments()):
            (self._folder / _ARGUMENTS_FILE).create_text(json.dumps(arguments))
        elif changed := [
            name
            for name in {**recorded, **arguments}
            if recorded.get(name) != arguments.get(name)
        ]:
            original_args = ", ".join(
                f"{name} = {recorded.get(name)}" for name in changed
            )
            raise ValueError(
                f"run {self.run_name} began with {original_args}; resume with the same, or start a new run"
            )

    def is_finished(self, step: str) -> bool:
        return (self._folder / step).exists()

    def finish(self, step: str) -> None:
        if not self.is_finished(step):
            (self._folder / step).create_text()
            log.info("run %s: %s", self.run_name, step)

    def complete(self) -> None:
        self.finish("complete")

    def run(self, steps: Mapping[str, Callable[[], object]]) -> None:
        """Run pending steps concurrently. Each is checkpointed only after it completes, so it must be idempotent."""

        def run_step(step: str) -> None:
            steps[step]()
            self.finish(step)

        self.finish("started")
        run_concurrently(
            self._folder.spark,
            [partial(run_step, step) for step in steps if not self.is_finished(step)],
        )
