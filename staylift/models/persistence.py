"""Spark ML persistence for composite models."""

from __future__ import annotations

import json
from collections.abc import Mapping
from importlib import import_module

from pyspark.ml import Model, Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import SparkSession

from staylift.runtime import map_concurrently
from staylift.sources.files import Folder

MANIFEST = "model.json"


class CompositeModel(Model, MLWritable, MLReadable):
    """A model fully defined by named submodels (``parts``) and JSON-serializable ``details``.

    Each submodel is saved in its own folder. The manifest is written last, so a partially saved
    model cannot be loaded.
    """

    def __init__(self, parts: Mapping[str, Transformer] | None = None, **details):
        super().__init__()
        self.parts = dict(parts or {})
        self.details = details

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader(cls)

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        return Folder(spark, path).exists(MANIFEST)


class _Writer(MLWriter):
    def __init__(self, model: CompositeModel):
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        folder = Folder(self.sparkSession, path)
        parts = self._model.parts
        map_concurrently(
            self.sparkSession,
            lambda name: parts[name].save(folder.path_of(name)),
            parts,
        )
        classes = {
            name: [type(p).__module__, type(p).__name__] for name, p in parts.items()
        }
        manifest = {"details": self._model.details, "parts": classes}
        folder.write_text(MANIFEST, json.dumps(manifest, indent=2))


class _Reader(MLReader):
    def __init__(self, model_type: type[CompositeModel]):
        super().__init__()
        self._model_type = model_type

    def load(self, path: str) -> CompositeModel:
        folder = Folder(self.sparkSession, path)
        if not folder.exists(MANIFEST):
            raise FileNotFoundError(f"There is no complete model in {path}")
        manifest = json.loads(folder.read_text(MANIFEST))

        def load_part(name: str) -> Transformer:
            module, class_name = manifest["parts"][name]
            return (
                getattr(import_module(module), class_name)
                .read()
                .load(folder.path_of(name))
            )

        parts = map_concurrently(self.sparkSession, load_part, manifest["parts"])
        return self._model_type(parts, **manifest["details"])
