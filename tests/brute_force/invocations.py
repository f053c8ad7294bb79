"""Reference implementations of function log parsing and cost calculations, using exact fractions."""

import base64
import math
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from statistics import linear_regression
from types import SimpleNamespace

from tests.brute_force.common import group_by, deduplicate, product_name
from tests.brute_force.messages import deliveries

# Nanodollars per 100 ms, by memory size.
PRICES_BY_MEMORY_MB = {
    128: 208,
    256: 417,
    512: 834,
    1024: 1667,
    1536: 2501,
    2048: 3334,
    2560: 4168,
    3008: 4897,
}


def parse_log(encoded_log):
    """Parse a base64-encoded log into (status, duration, timed_out)."""
    if encoded_log is None:
        return "no_log", None, False
    try:
        text = base64.b64decode(encoded_log, validate=True).decode()
    except ValueError:
        return "bad_log", None, False
    timed_out = "Task timed out" in text
    reports = [line for line in text.split("\n") if line.startswith("REPORT")]
    if not reports:
        return "no_report", None, timed_out
    tokens = next(
        (
            field.split(" ")
            for field in reports[0].split("\t")
            if field.startswith("Duration")
        ),
        [],
    )
    if len(tokens) < 2 or not re.fullmatch(r"[0-9]+(\.[0-9]+)?", tokens[1]):
        return "no_duration", None, timed_out
    return "ok", Fraction(tokens[1]), timed_out


@cache
def calls(tables):
    fields = ("status", "duration", "timed_out")
    return {
        row.invocation_id: SimpleNamespace(
            **vars(row), **dict(zip(fields, parse_log(row.log_result), strict=True))
        )
        for row in deduplicate(tables.function_logs, "invocation_id")
    }


def batch_sizes(tables):
    return Counter(row.invocation_id for row in deliveries(tables))


def compute_cost_usd(duration_ms, memory_mb):
    return Fraction(
        math.ceil(duration_ms / 100) * PRICES_BY_MEMORY_MB[memory_mb], 10**9
    )


def cost(call):
    is_priced = (
        call is not None
        and call.duration is not None
        and call.memory_mb in PRICES_BY_MEMORY_MB
    )
    return compute_cost_usd(call.duration, call.memory_mb) if is_priced else None


def invocation_durations(tables):
    return [
        (call.invocation_id, call.status, call.duration, call.timed_out)
        for call in calls(tables).values()
    ]


def run_cost_report(tables):
    priced_calls = [
        call
        for call in calls(tables).values()
        if call.run_id is not None and cost(call) is not None
    ]
    for (run_id, memory_mb), group_calls in group_by(
        priced_calls, lambda call: (call.run_id, call.memory_mb)
    ).items():
        mean_ms = sum(call.duration for call in group_calls) / len(group_calls)
        yield run_id, memory_mb, f"{memory_mb}MB", len(
            group_calls
        ), mean_ms, compute_cost_usd(mean_ms, memory_mb) * 10**6


def memory_size_choice(tables):
    for run_id, rows in group_by(run_cost_report(tables), lambda row: row[0]).items():
        mean_durations, costs = {row[1]: row[4] for row in rows}, {
            row[1]: row[5] for row in rows
        }
        cheapest = min(sorted(costs), key=costs.get)
        fastest = min(sorted(mean_durations), key=mean_durations.get)
        candidates = [
            (costs[memory_mb], mean_durations[memory_mb])
            for memory_mb in mean_durations
        ]
        pareto_dominated = [
            a
            for a in candidates
            if any(b != a and b[0] <= a[0] and b[1] <= a[1] for b in candidates)
        ]
        metrics = (
            costs[cheapest],
            costs[fastest],
            mean_durations[cheapest],
            mean_durations[fastest],
        )
        yield run_id, len(rows), cheapest, fastest, *metrics, len(candidates) - len(
            pareto_dominated
        )


def invocation_batch_counts(tables):
    for invocation_id, rows in group_by(
        deliveries(tables), lambda row: row.invocation_id
    ).items():
        outcome_counts = Counter(row.outcome for row in rows)
        accepted = outcome_counts["accepted"]
        malformed = outcome_counts["bad_json"] + outcome_counts["no_key"]
        duration_ms = getattr(calls(tables).get(invocation_id), "duration", None)
        ms_per_accepted = (
            duration_ms / accepted if accepted and duration_ms is not None else None
        )
        yield invocation_id, len(rows), accepted, len(
            rows
        ) - accepted - malformed, malformed, duration_ms, ms_per_accepted


def conversion_cost_by_product(tables):
    sizes = batch_sizes(tables)
    costs = {key: cost(call) for key, call in calls(tables).items()}
    groups = group_by(
        deliveries(tables),
        lambda row: (
            product_name(tables, row.key, "(none)"),
            f"{row.received_at:%Y%m}",
        ),
    )
    for group_key, rows in groups.items():
        priced_rows = [row for row in rows if costs.get(row.invocation_id) is not None]
        cost_shares = [
            (row.receive_count > 1, costs[row.invocation_id] / sizes[row.invocation_id])
            for row in priced_rows
        ]
        total_cost = sum(share for _, share in cost_shares)
        retry_cost = sum(share for is_retry, share in cost_shares if is_retry)
        yield *group_key, len(rows), len(rows) - len(
            priced_rows
        ), total_cost, retry_cost


def get_calls_with_metrics(tables):
    return [
        call
        for call in calls(tables).values()
        if call.memory_mb is not None and call.duration is not None
    ]


def duration_model(tables):
    sizes = batch_sizes(tables)
    valid_calls = [
        call
        for call in get_calls_with_metrics(tables)
        if sizes[call.invocation_id] and not call.timed_out
    ]
    for memory_mb, group_calls in group_by(
        valid_calls, lambda call: call.memory_mb
    ).items():
        xs = [sizes[call.invocation_id] for call in group_calls]
        if len(set(xs)) == 1:
            yield memory_mb, len(group_calls), None, None, None
        else:
            slope, intercept = linear_regression(
                xs, [float(call.duration) for call in group_calls]
            )
            yield memory_mb, len(group_calls), intercept, slope, intercept + 10 * slope


def function_cost_stream(tables):
    for group_key, group_calls in group_by(
        calls(tables).values(),
        lambda call: (call.invoked_at.date(), call.function_name),
    ).items():
        billed_ms = sum(
            math.ceil(call.duration / 100) * 100
            for call in group_calls
            if call.duration is not None
        )
        costs = [cost(call) for call in group_calls]
        yield *group_key, len(group_calls), sum(
            call.timed_out for call in group_calls
        ), billed_ms, sum(filter(None, costs)), costs.count(None)
