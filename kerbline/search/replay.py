"""Point-in-time replay of logged address requests against each space's state as of the request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.columns import asc_nulls_last
from kerbline.model.events import is_timed, parse_reports, state_at
from kerbline.operators.proximity import TARGET
from kerbline.operators.ranking import rank_top_n_per_group
from kerbline.operators.skew import is_hot_key, join_dimension
from kerbline.schemas import VACANT
from kerbline.search.near import SEARCH_KEYS, find_candidate_spots
from kerbline.search.spots import get_max_limit
from kerbline.sources.scratch import materialize

# The initial shortlist of nearest spaces covers a few blocks, plus extra spaces for each requested result.
_SHORTLIST_BASE = 20
_SHORTLIST_PER_RESULT = 4

# While a request has too few results, the search expands by one ring, growing the shortlist by this factor.
_RING_GROWTH = 8

# Requests with the same search keys and timestamp are deduplicated under one ``moment`` ID and replayed once.
_TIMED_SEARCH_KEYS = [*SEARCH_KEYS, "requested_at"]
_PROBE_COLUMNS = [
    "moment",
    "requested_at",
    "status",
    "max_results",
    "spaceid",
    "distance_meters",
]
_ANSWER_COLUMNS = ["rank", "spaceid", "distance_meters", "event_timestamp"]


def nearest_at_request_time(
    resolved: DataFrame, reports: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Find the nearest spaces whose latest event at or before each request has the requested status.

    ``reports`` may contain either raw reports or history rows.
    """
    requests = resolved.where(
        F.col("error").isNull() & (F.col("max_results") > 0)
    ).select("request_id", *_TIMED_SEARCH_KEYS)
    timed_searches = materialize(
        requests.groupBy(*_TIMED_SEARCH_KEYS).agg(F.min("request_id").alias("moment"))
    )
    max_limit = get_max_limit(timed_searches)
    candidates = _find_spaces_in_status(timed_searches, reports, inventory, max_limit)
    ranked = rank_top_n_per_group(
        candidates, ["moment"], asc_nulls_last("distance_meters", "spaceid"), max_limit
    )
    search_results = (
        ranked.where(F.col("rank") <= F.col("max_results"))
        .select("moment", *_ANSWER_COLUMNS)
        .join(timed_searches, "moment")
    )
    request_results = join_dimension(
        requests, search_results, _TIMED_SEARCH_KEYS, "inner"
    ).select("request_id", *_ANSWER_COLUMNS)
    return request_results.withColumn("distance_meters", F.round("distance_meters", 1))


def compute_unmet_demand(
    resolved: DataFrame, reports: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Count, per address, the requests for a vacant space that had none within their radius at request time."""
    vacancy_requests = resolved.where(
        F.col("error").isNull() & (F.col("status") == VACANT)
    )
    matches = nearest_at_request_time(
        vacancy_requests.withColumn("max_results", F.lit(1)), reports, inventory
    )
    return (
        vacancy_requests.join(
            matches.select("request_id", "spaceid"), "request_id", "left"
        )
        .groupBy(F.col("place").alias("address"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("spaceid").isNull()).alias("unmet"),
        )
        .withColumn("unmet_share", F.col("unmet") / F.col("requests"))
    )


def _find_spaces_in_status(
    timed_searches: DataFrame, reports: DataFrame, inventory: DataFrame, max_limit: int
) -> DataFrame:
    """Find spaces matching each search's radius and status at request time, including the nearest ones.

    Reports are parsed and materialized once. Most searches are satisfied by the first ring, and each
    stops expanding as soon as it has enough results.
    """
    parsed = parse_reports(reports) if "eventtime" in reports.columns else reports
    events = materialize(parsed.where(is_timed()))
    is_hot = is_hot_key(events, ["spaceid"])
    statuses = events.select(
        "spaceid", F.col("occupancystate").alias("status")
    ).distinct()
    spaces = materialize(statuses.join(inventory.select("spaceid", *TARGET), "spaceid"))
    is_match = F.col("occupancystate").eqNullSafe(F.col("status"))

    pending = timed_searches.withColumn("lacking", F.col("max_results"))
    ring_results = []
    while not ring_results or not pending.isEmpty():
        candidates = _get_ring_candidates(pending, spaces, max_limit, len(ring_results))
        probes = materialize(
            join_dimension(pending, candidates, SEARCH_KEYS, "inner").select(
                *_PROBE_COLUMNS, "lacking", "is_last"
            )
        )
        probe_states = materialize(
            state_at(probes, events, "requested_at", is_hot).where(
                is_match | F.col("is_last")
            )
        )
        ring_results.append(probe_states.where(is_match))
        remaining_count = F.when(
            F.max("is_last"), F.max("lacking") - F.count_if(is_match)
        ).alias("lacking")
        incomplete_searches = (
            probe_states.groupBy("moment")
            .agg(remaining_count)
            .where(F.col("lacking") > 0)
        )
        pending = materialize(
            pending.drop("lacking").join(incomplete_searches, "moment")
        )
    return reduce(DataFrame.unionByName, ring_results)


def _get_ring_candidates(
    requests: DataFrame, spaces: DataFrame, max_limit: int, number: int
) -> DataFrame:
    """Return each distinct search's spaces in ring ``number``. ``is_last`` flags the last one if more rings may follow."""
    max_shortlist_size = (
        _SHORTLIST_BASE + _SHORTLIST_PER_RESULT * max_limit
    ) * _RING_GROWTH**number
    shortlist_size = (
        _SHORTLIST_BASE + _SHORTLIST_PER_RESULT * F.col("max_results").cast("long")
    ) * _RING_GROWTH**number
    candidates = find_candidate_spots(
        requests, spaces, shortlist_size, max_shortlist_size
    )
    ranked = rank_top_n_per_group(
        candidates.drop(*TARGET),
        SEARCH_KEYS,
        asc_nulls_last("distance_meters", "spaceid"),
        max_shortlist_size,
    )
    is_in_ring = F.col("rank").between(
        shortlist_size / _RING_GROWTH + 1 if number else 1, shortlist_size
    )
    return ranked.where(is_in_ring).withColumn(
        "is_last", F.col("rank") == shortlist_size
    )
