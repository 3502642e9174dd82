"""How one piece of work is run: settings held for its time, and steps side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ADAPTIVE = "spark.sql.adaptive.enabled"
CACHE_BY_SIZE = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
LEAST_TASK = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@contextmanager
def tasks_by_size(spark: SparkSession, other: SparkSession | None = None) -> Iterator[None]:
    """Deal cached rows to as few tasks as their size needs.

    Otherwise a cached table keeps one task for each of the session's shuffle
    partitions, however small it is, and so does every step after it.  ``other``
    is a second session that takes part, such as the one a stream works in: a
    stream with state turns adaptive execution off there, which what is done with
    a finished micro-batch does not need.  A task may be small, as the windows over
    bars take long for their size: they then use all cores.
    """
    wanted = {CACHE_BY_SIZE: "true", ADAPTIVE: spark.conf.get(ADAPTIVE), LEAST_TASK: "64k"}
    held = [(s.conf, key, s.conf.get(key)) for s in (spark, other or spark) for key in wanted]
    for conf, key, _ in held:
        conf.set(key, wanted[key])
    try:
        yield
    finally:
        for conf, key, before in reversed(held):
            conf.set(key, before)


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run steps that do not need each other at the same time, so that the small
    jobs of one fill the cores that another leaves idle.  All of them have ended
    when this returns or raises the first failure."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()
