"""Row-by-row reference implementations of jobs that SQL cannot express. They favour clarity over speed."""

from __future__ import annotations

import math
import operator
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

from duckdb import DuckDBPyConnection

from eddyline.plans.learning.ad_features import CATEGORICAL_COLUMNS
from eddyline.plans.statements import statement

COMPARISONS = {
    "EQUAL": operator.eq,
    "NOT_EQUAL": operator.ne,
    "GREATER": operator.gt,
    "GREATER_EQUAL": operator.ge,
    "LESS": operator.lt,
    "LESS_EQUAL": operator.le,
}
AGGREGATES = {
    "SUM": sum,
    "MIN": min,
    "MAX": max,
    "AVG": lambda values: (sum(values) / len(values)).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    ),
}
GROUPING_COLUMNS = {
    "payeeId": "payee_id",
    "beneficiaryId": "beneficiary_id",
    "paymentType": "payment_type",
}
TRANSITIONS = {
    "Initial a": "W",
    "Initial c": "X",
    "W b": "Y",
    "X b": "Y",
    "X d": "Z",
    "Y e": "Z",
    "Z g": "Initial",
}


def fetch_in_arrival_order(db: DuckDBPyConnection, sql: str) -> list[dict]:
    result = db.sql(f"SELECT * FROM ({sql}) ORDER BY arrived_at, msg_id")
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def replay_rules(messages: Iterable[dict]) -> Iterator[tuple[dict, int, list[tuple]]]:
    """Yield each transaction with the number of stored rules and its alerts as (rule id, key, value) tuples."""
    rules = {}
    histories = defaultdict(lambda: defaultdict(list))
    for message in messages:
        rule_id = message.get("rule_id")
        if "transaction_id" in message:
            alerts = (
                _evaluate_rule(rule, histories[stored_id], message)
                for stored_id, rule in rules.items()
            )
            yield message, len(rules), [alert for alert in alerts if alert]
        elif message["rule_state"] in ("ACTIVE", "PAUSE"):
            if (
                rules.get(rule_id, {}).get("grouping_names")
                != message["grouping_names"]
            ):
                histories.pop(rule_id, None)
            rules[rule_id] = message
        elif message["rule_state"] == "DELETE":
            rules.pop(rule_id, None)
        elif message["control_type"] == "DELETE_RULES_ALL":
            rules.clear()
        elif message["control_type"] == "CLEAR_STATE_ALL":
            histories.clear()


def _evaluate_rule(rule: dict, histories: dict, transaction: dict) -> tuple | None:
    key = (
        "{"
        + ";".join(
            f"{name}={transaction[GROUPING_COLUMNS[name]]}"
            for name in rule["grouping_names"]
        )
        + "}"
    )
    event_time = transaction["event_time"]
    histories[key].append((event_time, transaction["payment_amount"]))
    if rule["rule_state"] != "ACTIVE":
        return None
    window_start = event_time - rule["window_minutes"] * 60_000
    values = [
        amount for ts, amount in histories[key] if window_start <= ts <= event_time
    ]
    if rule["aggregate_field"] != "paymentAmount":
        values = [Decimal(1)] * len(values)
    aggregate = AGGREGATES[rule["aggregator"]](values)
    if not COMPARISONS[rule["limit_operator"]](aggregate, rule["rule_limit"]):
        return None
    if rule["aggregate_field"] == "COUNT_WITH_RESET":
        histories[key].clear()
    return rule["rule_id"], key, aggregate


def fraud_count_reset_alerts(db: DuckDBPyConnection) -> Iterator[tuple]:
    histories = defaultdict(list)
    for row in fetch_in_arrival_order(db, statement("counted_payments")):
        history = histories[row["payment_type"]]
        history.append(row["event_time"])
        if (
            count := sum(0 <= row["event_time"] - ts <= 86_400_000 for ts in history)
        ) >= 100:
            history.clear()
            yield row["transaction_id"], row["payment_type"], count


def fraud_rule_backtest(db: DuckDBPyConnection) -> Iterator[tuple]:
    payments = fetch_in_arrival_order(db, statement("counted_payments"))
    for rule in fetch_in_arrival_order(
        db, f"SELECT * FROM ({statement('stored_rules')}) WHERE valid_to IS NULL"
    ):
        evaluations = replay_rules([{**rule, "rule_state": "ACTIVE"}, *payments])
        alert_keys = [key for _, _, alerts in evaluations for _, key, _ in alerts]
        yield rule["rule_id"], len(payments), len(alert_keys), len(set(alert_keys))


def state_machine_alerts(db: DuckDBPyConnection) -> Iterator[tuple]:
    states = defaultdict(lambda: "Initial")
    decoded_events_sql = f"SELECT * FROM ({statement('machine_event_decode')}) JOIN machine_events USING (msg_id) WHERE accepted"
    for row in fetch_in_arrival_order(db, decoded_events_sql):
        address = row["address"]
        if next_state := TRANSITIONS.get(f"{states[address]} {row['event_type']}"):
            states[address] = next_state
        else:
            yield row["msg_id"], address, states[address], row["event_type"]


def car_top_speed(db: DuckDBPyConnection) -> Iterator[tuple]:
    last_trigger_distances = {}
    readings = defaultdict(list)
    valid_line_predicate = (
        r"regexp_full_match(line, '\(-?\d+,-?\d+,-?\d+(\.\d+)?,-?\d+\)')"
    )
    for row in fetch_in_arrival_order(
        db, f"SELECT * FROM raw_lines WHERE feed = 'cars' AND {valid_line_predicate}"
    ):
        fields = row["line"][1:-1].split(",")
        car_id, speed, distance, ts = (
            parse(field) for parse, field in zip((int, int, float, int), fields)
        )
        readings[car_id].append((speed, distance, ts))
        if distance - last_trigger_distances.setdefault(car_id, distance) > 50:
            last_trigger_distances[car_id] = distance
            latest_ts = max(reading[2] for reading in readings[car_id])
            window_readings = (
                reading
                for reading in readings[car_id]
                if reading[2] > latest_ts - 10_000
            )
            yield row["msg_id"], car_id, *max(
                window_readings, key=operator.itemgetter(0)
            )


def ftrl_weights(db: DuckDBPyConnection) -> Iterator[tuple]:
    z = defaultdict(float)
    n = defaultdict(float)
    weights = defaultdict(float)
    impression_counts = Counter()
    rows = fetch_in_arrival_order(
        db, "SELECT * FROM ad_impressions WHERE feed = 'live' AND click IN ('0', '1')"
    )
    for _, mini_batch in groupby(rows, lambda row: row["arrived_at"].timestamp() // 10):
        gradient = defaultdict(float)
        for row in mini_batch:
            features = [
                "intercept",
                *(
                    f"{name}={row[name]}"
                    for name in CATEGORICAL_COLUMNS
                    if row[name] is not None
                ),
            ]
            impression_counts.update(features)
            error = 1 / (
                1 + math.exp(-sum(weights[feature] for feature in features))
            ) - int(row["click"])
            for feature in features:
                gradient[feature] += error
        for feature, g in gradient.items():
            z[feature] += (
                g
                - weights[feature]
                * (math.sqrt(n[feature] + g * g) - math.sqrt(n[feature]))
                / 0.1
            )
            n[feature] += g * g
            soft_thresholded_z = math.copysign(
                max(abs(z[feature]) - 0.01, 0), z[feature]
            )
            weights[feature] = -soft_thresholded_z / (
                (0.1 + math.sqrt(n[feature])) / 0.1 + 0.01
            )
    return (
        (feature, weights[feature], count)
        for feature, count in impression_counts.items()
    )


def session_close_emissions(db: DuckDBPyConnection) -> Iterator[tuple]:
    gap, open_sessions, watermark = timedelta(milliseconds=3), [], None
    valid_events_sql = "SELECT * FROM sequenced_events WHERE event_key IS NOT NULL AND event_time IS NOT NULL"
    for row in fetch_in_arrival_order(db, valid_events_sql):
        key, event_time = row["event_key"], row["event_time"]
        if matched_session := next(
            (
                session
                for session in open_sessions
                if session[0] == key and session[1] - gap <= event_time <= session[2]
            ),
            None,
        ):
            matched_session[1:] = (
                min(matched_session[1], event_time),
                max(matched_session[2], event_time + gap),
                matched_session[3] + 1,
            )
        elif watermark is None or watermark < event_time + gap:
            open_sessions.append([key, event_time, event_time + gap, 1])
        watermark = max(watermark or event_time, event_time)
        yield from (
            (*session, row["msg_id"])
            for session in open_sessions
            if session[2] <= event_time
        )
        open_sessions = [
            session for session in open_sessions if session[2] > event_time
        ]
    yield from ((*session, None) for session in open_sessions)
