"""A file-based registry of fitted models, keyed by name."""

from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from closebell.ml.model import Forecaster
from closebell.session import run_concurrently, map_concurrently
from closebell.sources.versions import VersionStore

RETURN_MODEL = "next_return"


class ModelRegistry:
    """Versioned model storage with atomic saves, so scoring never loads a partial model.

    Trees are stored with the id of the scaling pipeline they were trained with. Preparing new
    training sets therefore does not affect scoring until new trees have been trained on them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def save_pipeline(self, name: str, pipeline: PipelineModel) -> str:
        """Save a fitted pipeline, such as a scaler, as the latest version and return its id."""
        return self._save(name, {"pipeline": pipeline})["pipeline"]

    def save_trees(
        self, name: str, trees: GBTRegressionModel, scaling: str, **notes: Any
    ) -> None:
        """Save a GBT model with the id of the saved scaling pipeline it was trained with."""
        self._save(name, {"trees": trees}, scaling=scaling, notes=notes)

    def save(self, name: str, forecaster: Forecaster, **notes: Any) -> None:
        """Save a scaling pipeline and its trees, with metadata such as settings and metrics."""
        self._save(
            name,
            {"scaling": forecaster.scaling, "trees": forecaster.trees},
            notes=notes,
        )

    def load_pipeline(self, name: str) -> PipelineModel:
        """Load the latest pipeline saved under ``name``."""
        versions, state = self._saved(name, "pipeline")
        return PipelineModel.load(versions.path(state["pipeline"]))

    def load(self, name: str = RETURN_MODEL) -> Forecaster:
        """Load the latest GBT model saved under ``name``, with its scaling pipeline."""
        versions, state = self._saved(name, "trees")
        models = run_concurrently(
            self.spark,
            lambda: PipelineModel.load(versions.path(state["scaling"])),
            lambda: GBTRegressionModel.load(versions.path(state["trees"])),
        )
        return Forecaster(*models)

    def notes(self, name: str = RETURN_MODEL) -> dict[str, Any]:
        """Return the metadata of the latest GBT model saved under ``name``."""
        return self._saved(name, "trees")[1]["notes"]

    def _versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.location}/{name}")

    def _save(
        self, name: str, models: dict[str, MLWritable], **metadata: Any
    ) -> dict[str, str]:
        """Write the models concurrently, publish them atomically, and return their ids."""
        versions = self._versions(name)
        state = versions.current()
        part_ids = {role: versions.new_part() for role in models}
        map_concurrently(
            self.spark,
            lambda role: models[role].save(versions.path(part_ids[role])),
            models,
        )
        versions.publish(state, **part_ids, **metadata)
        return part_ids

    def _saved(self, name: str, role: str) -> tuple[VersionStore, dict[str, Any]]:
        versions = self._versions(name)
        state = versions.current()
        if role not in state:
            raise FileNotFoundError(f"No {role} saved as {name!r} in {self.location}")
        return versions, state
