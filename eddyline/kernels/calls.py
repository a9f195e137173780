"""Executor-side calls to user-supplied external services."""

from __future__ import annotations

import asyncio
import hashlib
import inspect
import itertools
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple, TypeVar

import pyarrow as pa

Result = TypeVar("Result")

# Called with a delivery id and its messages. Raises to reject the delivery, and may return a receipt.
Receiver = Callable[[str, list[str]], str | None]

_DELIVERIES_PER_BATCH = 100


class Retry(NamedTuple):
    """Exponential backoff policy: up to ``attempts`` calls, with a delay that doubles from ``pause`` seconds."""

    attempts: int = 3
    pause: float = 0.5

    def call(self, action: Callable[..., Result], *args: Any) -> Result:
        """Call ``action`` with retries, raising the last exception if all attempts fail."""
        for attempt in range(self.attempts - 1):
            try:
                return action(*args)
            except Exception:
                time.sleep(self.pause * 2**attempt)
        return action(*args)


def deliver_groups(
    batches: Iterable[pa.RecordBatch], receiver: Receiver, group_size: int, retry: Retry
) -> Iterator[pa.RecordBatch]:
    """Send a partition's messages in groups and emit one row per delivery. The last group may be smaller."""

    def send(group: list[str]) -> dict:
        delivery_id = hashlib.sha256("\n".join(group).encode()).hexdigest()[:32]
        receipt = retry.call(receiver, delivery_id, group)
        return {
            "delivery_id": delivery_id,
            "group_size": len(group),
            "receipt": receipt,
        }

    schema = pa.schema(
        {"delivery_id": pa.string(), "group_size": pa.int32(), "receipt": pa.string()}
    )
    messages = itertools.chain.from_iterable(
        batch["message"].to_pylist() for batch in batches
    )
    deliveries = (
        send(list(group)) for group in itertools.batched(messages, group_size)
    )
    for delivery_batch in itertools.batched(deliveries, _DELIVERIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(delivery_batch), schema)


def look_up_batches(
    batches: Iterable[pa.RecordBatch],
    key: str,
    lookup: Callable[[Any], Any],
    answer: pa.Field,
    capacity: int,
    timeout: float,
    ordered: bool,
) -> Iterator[pa.RecordBatch]:
    """Append each row's ``lookup`` result as the ``answer`` field, with up to ``capacity`` concurrent calls."""
    thread_pool = ThreadPoolExecutor(capacity)
    is_async = inspect.iscoroutinefunction(lookup)

    async def run_worker(
        pending: Iterator[tuple[int, Any]], results: dict[int, Any]
    ) -> None:
        loop = asyncio.get_running_loop()
        for index, value in pending:
            async with asyncio.timeout(timeout):
                results[index] = await (
                    lookup(value)
                    if is_async
                    else loop.run_in_executor(thread_pool, lookup, value)
                )

    async def look_up_keys(keys: list) -> dict[int, Any]:
        pending, results = enumerate(keys), {}
        await asyncio.gather(*(run_worker(pending, results) for _ in range(capacity)))
        return results

    try:
        with asyncio.Runner() as runner:
            for batch in batches:
                results = runner.run(look_up_keys(batch[key].to_pylist()))
                row_indices = sorted(results) if ordered else list(results)
                column = pa.array(
                    [results[index] for index in row_indices], answer.type
                )
                yield batch.take(pa.array(row_indices, pa.int64())).append_column(
                    answer, column
                )
    finally:
        thread_pool.shutdown(wait=False, cancel_futures=True)
