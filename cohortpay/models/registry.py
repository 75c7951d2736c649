"""Model persistence, and a registry that maps each model name to its latest saved version.

Every save writes to a new, immutable directory, so a path in the registry or in an experiment
record always refers to the same model.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, datetime
from typing import Any, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortpay.models.classifiers import Classifier, get_classifier_spec
from cohortpay.operators.ordering import first_per_group
from cohortpay.operators.scaling import Scaler
from cohortpay.sources.store import Store, Table
from cohortpay.sources.tables import SCHEMAS, create_small_df

Fitted = TypeVar("Fitted")


def save_model(model_dir: Store, model: Any, metadata: Mapping[str, Any]) -> None:
    """Save a model dataclass: DataFrame fields as tables, then the other fields and ``metadata`` as JSON."""
    values = {field.name: getattr(model, field.name) for field in fields(model)}
    table_names = [
        name for name, value in values.items() if isinstance(value, DataFrame)
    ]
    for name in table_names:
        model_dir.table(name).replace(values.pop(name))
    model_dir.document("model").write(
        {"values": values, "tables": table_names, "description": dict(metadata)}
    )


def load_model(
    model_dir: Store, model_type: type[Fitted]
) -> tuple[Fitted, dict[str, Any]]:
    """Load a saved model and its metadata."""
    manifest = model_dir.document("model").read()
    tables = {name: model_dir.table(name).read() for name in manifest["tables"]}
    return model_type(**manifest["values"], **tables), manifest["description"]


@dataclass(frozen=True)
class ModelRegistry:
    store: Store

    @property
    def table(self) -> Table:
        return self.store.table("registry")

    def apply(self, events_df: DataFrame) -> None:
        """Upsert a batch of save events, keeping the latest per model name and breaking ties by highest ID.

        Only events newer than the existing entry are written, so late and duplicate events have no effect.
        """
        latest_df = first_per_group(
            events_df, ["model_name"], [F.desc("saved_at"), F.desc("save_id")]
        )
        if self.table.exists():
            version = F.struct("saved_at", "save_id")
            existing_df = self.table.read().select("model_name", version.alias("held"))
            latest_df = latest_df.join(existing_df, "model_name", "left").filter(
                F.col("held").isNull() | (version > F.col("held"))
            )
        updates_df = latest_df.select(
            "model_name", "save_id", "saved_at", "model_path", "params"
        )
        self.table.upsert(updates_df, ["model_name"])

    def new_folder(self, name: str) -> Store:
        return self.store.new_child(f"models/{name}")

    def register(
        self, saved_models: Sequence[tuple[str, Store, Mapping[str, Any]]]
    ) -> None:
        """Register each (name, directory, parameters) tuple as the current version of that model."""
        save_id = time.time_ns()
        now = datetime.now(UTC).replace(tzinfo=None)
        events = [
            (
                save_id,
                now,
                name,
                model_dir.path,
                [{"name": key, "value": str(params[key])} for key in params],
            )
            for name, model_dir, params in saved_models
        ]
        self.apply(create_small_df(self.store.spark, events, SCHEMAS["model_saves"]))

    def find(self, name: str) -> Store | None:
        """Return the directory of the model's current version, or None if the name is not registered."""
        if not self.table.exists():
            return None
        entry = self.table.read().filter(F.col("model_name") == name).first()
        return Store(self.store.spark, entry.model_path) if entry else None

    def require(self, name: str) -> Store:
        model_dir = self.find(name)
        if model_dir is None:
            raise LookupError(
                f"no model named {name!r} is registered in {self.store.path}; train it first"
            )
        if not model_dir.document("model").exists():
            raise FileNotFoundError(
                f"the model {name!r} is registered at {model_dir.path}, but is not there"
            )
        return model_dir

    def save_classifiers(
        self, classifiers: Sequence[Classifier], data_paths: Mapping[str, str]
    ) -> None:
        """Save and register classifiers. ``data_paths`` holds the paths of their training features and labels."""
        saved_models = []
        for classifier in classifiers:
            model_dir = self.new_folder(classifier.name)
            metadata = {
                "params": classifier.params,
                "scaler": classifier.scaler.to_json(),
                "classes": classifier.classes,
                "data_paths": dict(data_paths),
            }
            save_model(model_dir, classifier.model, metadata)
            saved_models.append((classifier.name, model_dir, classifier.params))
        self.register(saved_models)

    def load_classifier(self, name: str) -> tuple[Classifier, dict[str, str]]:
        """Load the current version of the named classifier, along with its model and training data paths."""
        model_type = get_classifier_spec(name).model_type
        model_dir = self.require(name)
        model, metadata = load_model(model_dir, model_type)
        scaler = Scaler.from_json(metadata["scaler"])
        paths = {"model_path": model_dir.path, **metadata.get("data_paths", {})}
        return (
            Classifier(name, metadata["params"], scaler, metadata["classes"], model),
            paths,
        )
