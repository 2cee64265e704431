"""Submit independent Spark jobs concurrently, so that small tables don't wait for large ones."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 12


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order.

    All steps finish before the first error is raised. Steps inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def for_each(
    spark: SparkSession, step: Callable[[Any], Any], items: Iterable[Any]
) -> list[Any]:
    """Apply ``step`` to every item concurrently."""
    return run_concurrently(spark, *(partial(step, item) for item in items))


def compute_once(instance: Any, cache_key: Hashable, compute: Callable[[], Any]) -> Any:
    """Cache a value on ``instance``, computing it only once even under concurrent access."""
    lock, cached_result = (
        vars(instance)
        .setdefault("_computed_once", {})
        .setdefault(cache_key, (Lock(), []))
    )
    with lock:
        if not cached_result:
            cached_result.append(compute())
    return cached_result[0]


def shared_property(compute: Callable[[Any], Any]) -> property:
    """Create a thread-safe cached property."""
    return property(
        lambda instance: compute_once(instance, compute, partial(compute, instance)),
        doc=compute.__doc__,
    )
