"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.plans.attribution import queries as attribution
from tillstream.plans.enrichment import queries as enrichment
from tillstream.plans.fraud import queries as fraud
from tillstream.plans.landing import queries as landing
from tillstream.plans.operations import queries as operations
from tillstream.plans.privacy import queries as privacy
from tillstream.plans.shopping import queries as shopping

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        landing,
        enrichment,
        privacy,
        fraud,
        attribution,
        shopping,
        operations,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and name[0] != "_"
}
