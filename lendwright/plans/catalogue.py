"""Registry of all plans, keyed by name."""

import inspect

from lendwright.plans import (
    audits,
    datamart,
    models,
    monitoring,
    portfolio,
    preparation,
    scoring,
)

PLANS = {
    name: plan
    for module in (
        datamart,
        audits,
        portfolio,
        preparation,
        models,
        scoring,
        monitoring,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
