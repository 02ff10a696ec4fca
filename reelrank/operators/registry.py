"""Model registry that tracks promoted versions and the model currently being served."""

from __future__ import annotations

from typing import NamedTuple

from reelrank.operators.model import FactorModel
from reelrank.sources import files
from reelrank.sources.versions import VersionedFolder


class ModelRelease(NamedTuple):
    """A promoted model and its version number."""

    number: int
    model: FactorModel


class ModelRegistry:
    """Versioned pointers to saved models. The latest committed version identifies the current model.

    Promotion writes only a pointer, after the model is fully saved, so readers never see a partial model.
    """

    def __init__(self, folder: VersionedFolder):
        self._folder = folder

    def promote(self, model_path: str, rank: int, label: str) -> None:
        """Promote a saved model to current. This is a no-op if the latest version already has ``label``."""
        if not self._folder.is_at(label):
            with self._folder.new_version(label) as version:
                files.write_json(
                    self._folder.spark,
                    f"{version.path}/model.json",
                    {"path": model_path, "rank": rank},
                )

    def current(self) -> ModelRelease | None:
        """Return the release being served, or ``None`` if no model has been promoted."""
        version = self._folder.latest()
        if version is None:
            return None
        pointer = files.read_json(self._folder.spark, f"{version.path}/model.json")
        return ModelRelease(
            version.number,
            FactorModel.load(self._folder.spark, pointer["path"], pointer["rank"]),
        )
