"""Build scraper health features from run history for the silence and verdict classifiers.

A site with no new content is still crawled in full, whereas a broken scraper fails, receives error
responses, or makes far fewer requests than it used to. Signals are stored as fixed-point integers,
so they can be summed in any order and subtracted exactly.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log1p,
    struct,
    tanh,
    try_divide,
    when,
    zeroifnull,
)

from lullwatch.functions.runs import (
    is_empty,
    is_productive,
    response_count,
    parse_unsigned_int,
)
from lullwatch.functions.times import DAY, micros_between

_FIXED_POINT_SCALE = 1_000
_FAILURE_SIGNALS = (
    "failed",
    "logged_errors",
    "client_errors",
    "server_errors",
    "redirects",
    "timed_out",
)
SIGNALS = (
    "empty",
    "productive",
    "log_items",
    "log_pages",
    "observed",
    "log_requests",
    *_FAILURE_SIGNALS,
)

SignalSums = Callable[[str], Column]


def extract_signals() -> Column:
    """Return a struct of a run's `SIGNALS` values, in thousandths. Requires the `stats` column."""
    stats = col("stats")
    item_count = col("item_scraped_count")
    request_count = parse_unsigned_int(stats["downloader/request_count"])
    is_observed = is_empty() & request_count.isNotNull()

    def response_rate(status_class: int) -> Column:
        return least(
            response_count(stats, status_class) / greatest(request_count, lit(1)),
            lit(1),
        )

    empty_run_signals = {
        "log_requests": log1p(request_count),
        "failed": col("status").isin("failed", "FAILED"),
        "logged_errors": parse_unsigned_int(stats["log_count/ERROR"]) > 0,
        "client_errors": response_rate(4),
        "server_errors": response_rate(5),
        "redirects": response_rate(3),
        "timed_out": col("finish_reason").contains("timeout"),
    }
    signals = {
        "empty": is_empty(),
        "productive": is_productive(),
        "log_items": log1p(item_count),
        # A productive run's requests for non-document pages.
        "log_pages": when(
            is_productive(), log1p(greatest(request_count - item_count, lit(0)))
        ),
        "observed": is_observed,
        **{name: when(is_observed, value) for name, value in empty_run_signals.items()},
    }
    return struct(
        *[
            zeroifnull(
                (signals[n].cast("double") * _FIXED_POINT_SCALE).cast("bigint")
            ).alias(n)
            for n in SIGNALS
        ]
    )


def build_failure_features(
    prefix: str, recent: SignalSums, overall: SignalSums
) -> dict[str, Column]:
    """Build features for recent empty runs: failure rates and request drop vs. productive runs."""
    baseline_log_pages = try_divide(overall("log_pages"), overall("productive"))
    avg_log_requests = try_divide(recent("log_requests"), recent("observed"))
    shortfall = zeroifnull(baseline_log_pages - avg_log_requests)
    features = {
        name: try_divide(recent(name), recent("observed")) for name in _FAILURE_SIGNALS
    } | {
        "unobserved": recent("observed") == 0,
        "log_requests": avg_log_requests,
        "shortfall": shortfall,
        "clear_shortfall": tanh(2 * greatest(shortfall, lit(0))),
    }
    return {f"{prefix}_{name}": value for name, value in features.items()}


def build_baseline_features(
    recent: SignalSums, overall: SignalSums, last_productive_at: Column, as_of: Column
) -> dict[str, Column]:
    """Build features for empty-run rates, typical yield and time since the last productive run."""

    def empty_rate(sums: SignalSums) -> Column:
        return (sums("empty") + _FIXED_POINT_SCALE / 4) / (
            sums("empty") + sums("productive") + _FIXED_POINT_SCALE
        )

    return {
        "recent_empty_share": empty_rate(recent),
        "earlier_empty_share": empty_rate(lambda name: overall(name) - recent(name)),
        "recent_empty_runs": log1p(recent("empty") / _FIXED_POINT_SCALE),
        "usual_log_items": try_divide(overall("log_items"), overall("productive")),
        "never_productive": last_productive_at.isNull(),
        "log_dry_days": log1p(F.abs(micros_between(last_productive_at, as_of)) / DAY),
    }
