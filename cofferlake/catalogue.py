"""Registry of jobs by name. A job is a public function that takes ``spark``, followed by paths and parameters."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cofferlake.clearing import jobs as clearing
from cofferlake.gold import jobs as gold
from cofferlake.ingest import jobs as ingest
from cofferlake.marts import jobs as marts
from cofferlake.matching import jobs as matching
from cofferlake.plans import (
    assurance,
    backfill,
    business_day,
    gold_build,
    mart_build,
    release_build,
    silver_build,
)
from cofferlake.privacy import jobs as privacy
from cofferlake.quality import jobs as quality
from cofferlake.silver import jobs as silver
from cofferlake.streaming import jobs as streaming

_JOB_MODULES = (
    ingest,
    clearing,
    privacy,
    silver,
    gold,
    marts,
    matching,
    quality,
    streaming,
)
_PIPELINE_MODULES = (
    silver_build,
    gold_build,
    mart_build,
    release_build,
    assurance,
    backfill,
    business_day,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_JOB_MODULES, *_PIPELINE_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and next(iter(inspect.signature(function).parameters)) == "spark"
}
