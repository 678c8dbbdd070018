"""Registry of plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordertide.plans import (
    audits,
    estimates,
    feeds,
    lateness,
    messages,
    replay,
    streams,
    totals,
    trends,
)

Plan = Callable[..., DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        streams,
        totals,
        messages,
        replay,
        feeds,
        lateness,
        audits,
        trends,
        estimates,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}


def takes_output_dir(plan: Plan) -> bool:
    """Return whether the plan accepts ``output_dir`` for tables or checkpoints to resume from."""
    return "output_dir" in inspect.signature(plan).parameters
