"""Models that forecast spend, predict tenants of untagged statements and impute task times."""

from costloom.models.spend_forecast import spend_forecast_model
from costloom.models.task_time import (
    cost_per_query_estimated_weights,
    task_time_estimate,
)
from costloom.models.tenant_guess import untagged_tenant_guess

__all__ = [
    "cost_per_query_estimated_weights",
    "spend_forecast_model",
    "task_time_estimate",
    "untagged_tenant_guess",
]
