"""Persist fitted models and their evaluation metrics in the warehouse."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.ml import PipelineModel

from caredesk.session import create_local_df
from caredesk.storage.table import Draft
from caredesk.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYER = "models"


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> PipelineModel:
    """Save a model as the latest version and return the reloaded copy.

    Reloading drops the training summary, which tasks do not need and which cannot be serialized.
    """
    model_table = warehouse.table(LAYER, name)
    folder = uuid.uuid4().hex
    model.save(f"{model_table.path}/{folder}")
    model_table.publish(Draft(folder, measures={}, based_on=model_table.version()))
    return load_model(warehouse, name)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest version of the named model."""
    model_table = warehouse.table(LAYER, name)
    if not model_table.exists():
        raise FileNotFoundError(f"No model has been stored at {model_table.path}")
    return PipelineModel.load(f"{model_table.path}/{model_table.commits()[-1].folder}")


def report_model_metrics(
    warehouse: Warehouse, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's metrics and write them to the table `quality.<name>`."""
    log.info("Quality of the %s model: %s", name, dict(metrics))
    metrics_df = create_local_df(
        warehouse.spark, metrics.items(), "measure string, value double"
    )
    warehouse.replace("quality", name, metrics_df.coalesce(1))
