"""Durable tracking of completed steps, so that a restarted job resumes where it stopped."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from marketlens.storage import files


@dataclass(frozen=True)
class Progress:
    """A progress tracker that saves each completed step's result in a JSON marker file."""

    spark: SparkSession
    folder: str

    def is_finished(self, step: str) -> bool:
        return files.exists(self.spark, self._marker(step))

    def nb_finished(self) -> int:
        return files.count_matches(self.spark, self._marker("*"))

    def outcome(self, step: str):
        return files.read_json(self.spark, self._marker(step))

    def finish(self, step: str, result: object = None) -> None:
        files.write_json(self.spark, self._marker(step), result)

    def once[T](self, step: str, run_step: Callable[[], T]) -> T:
        """Run a step, or return its saved result if it has completed. An interrupted step is rerun from the start."""
        if self.is_finished(step):
            return self.outcome(step)
        result = run_step()
        self.finish(step, result)
        return result

    def _marker(self, step: str) -> str:
        return f"{self.folder}/{step}.json"
