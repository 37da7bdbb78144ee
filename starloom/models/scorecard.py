"""Audit log of evaluation metrics for each model run."""

import logging
from collections.abc import Sequence

from starloom.schemas import DOUBLE, TEXT, TIMESTAMP, schema_of
from starloom.sources.tables import create_local_df, utc_now
from starloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Default holdout period before the load date: the number of days from July through December.
HALF_YEAR_DAYS = 184

MODEL_QUALITY_TABLE = "audit.model_quality"
MODEL_QUALITY_SCHEMA = schema_of(
    model=TEXT, metric=TEXT, value=DOUBLE, baseline=DOUBLE, logged_at=TIMESTAMP
)


def record_quality(
    warehouse: Warehouse, model: str, **metrics: Sequence[float | None]
) -> None:
    """Append each metric's model and baseline values to the audit table; null if the holdout set was empty."""
    logger.info("%s: %s", model, metrics)
    rows = [
        {
            "model": model,
            "metric": metric,
            "value": value,
            "baseline": baseline,
            "logged_at": utc_now(),
        }
        for metric, (value, baseline) in metrics.items()
    ]
    warehouse.append(
        create_local_df(warehouse.spark, rows, MODEL_QUALITY_SCHEMA).coalesce(1),
        MODEL_QUALITY_TABLE,
    )
