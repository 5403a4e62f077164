"""Fitted models side by side in one folder, each under a name and replaced on its own.

Saving a model adds a version of it and touches no other one. Readers find
the earlier version until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tabkit.plans.model import TunedModel, load_tuned, save_tuned
from tabkit.sources.versions import current_folder, publish


def save_model(spark: SparkSession, store: str, name: str, tuned: TunedModel) -> str:
    """Save ``tuned`` as the current model ``name`` and return its folder."""
    return publish(spark, f"{store}/{name}", lambda folder: save_tuned(spark, tuned, folder))


def load_model(spark: SparkSession, store: str, name: str) -> TunedModel:
    """The current model ``name``; a KeyError if none has been saved."""
    folder = current_folder(spark, f"{store}/{name}")
    if folder is None:
        raise KeyError(f"no model {name!r} in {store}")
    return load_tuned(spark, folder)
