"""Spark session helpers and the default settings the jobs are tuned for."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = Lock()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Return the active session, or start one.

    These settings are not required for correctness: the jobs run in any session, regardless of
    time zone or ANSI mode. Adaptive query execution sizes the shuffles and splits skewed joins.
    """
    defaults = {
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Lets streams and loops reuse generated code compiled by earlier batches.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Lets Spark clean up the checkpoints of completed sorts.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    builder = SparkSession.builder.appName("lullwatch").config(
        map=defaults | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Return a new session with the SQL settings of `spark` plus `overrides`; `spark` is unchanged."""
    new_session = spark.newSession()
    for key, value in (spark.conf.getAll | overrides).items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a SQL setting unless the session already sets it.

    If contexts overlap across threads, the value stays set until the last one exits.
    """
    with _defaults_lock:
        if (
            uses_default := (spark, key) in _default_ref_counts
            or spark.conf.get(key, None) is None
        ):
            spark.conf.set(key, value)
            _default_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        if uses_default:
            with _defaults_lock:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)
