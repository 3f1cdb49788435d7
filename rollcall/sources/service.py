"""Put requests to a service that the caller supplies: one row is one request.

The caller's ``send`` gets a request's columns as a dict, with ``attempt``
counted from 1, and returns an HTTP status and a body. It runs in Spark's
tasks, so it must be picklable and may hold what the service needs to know of
its caller. None of that gets into rows or logs: of an exception only its class
is kept, since messages may quote addresses and tokens.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rollcall.config import ship_package

Send = Callable[[dict[str, Any]], tuple[int, str | None]]
#: A first try and two more.
ATTEMPTS = 3
#: Tasks that ask at the same time, so that the service is not overrun.
AT_ONCE = 8


def is_object(status: int, body: str | None) -> bool:
    """A successful answer whose body is a JSON object."""
    try:
        return status == 200 and isinstance(json.loads(body or ""), dict)
    except ValueError:
        return False


def ask(requests: DataFrame, send: Send, good: Callable[[int, str | None], bool] = is_object, attempts: int = ATTEMPTS, at_once: int = AT_ONCE, wait: float = 1.0) -> DataFrame:
    """All columns of ``requests``, then ``attempts``, ``http_status``, ``body`` and ``error`` of the last answer.

    A request is repeated until its answer is ``good``, at most ``attempts``
    times, after a pause that doubles each time from ``wait`` seconds. Requests
    are dealt evenly over ``at_once`` tasks. A lost task asks again, and so does
    each use of the result: write it once and read that.
    """
    ship_package(requests.sparkSession)
    added = [("attempts", T.IntegerType()), ("http_status", T.IntegerType()), ("body", T.StringType()), ("error", T.StringType())]

    def one(request: dict[str, Any]) -> tuple[int, int | None, str | None, str | None]:
        status, body, error = None, None, None
        for attempt in range(1, attempts + 1):
            try:
                status, body = send({**request, "attempt": attempt})
                error = None
                if good(status, body):
                    break
            except Exception as e:  # any failure of the caller's client is a failed attempt
                status, body, error = None, None, type(e).__name__
            if attempt < attempts:
                time.sleep(wait * 2 ** (attempt - 1))
        return attempt, status, body, error

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, request in enumerate(batch.to_pylist()):
                answer = zip(one(request), (pa.int32(), pa.int32(), pa.string(), pa.string()), strict=True)
                columns = [*batch.slice(k, 1).columns, *(pa.array([value], kind) for value, kind in answer)]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, *(name for name, _ in added)])

    schema = T.StructType([*requests.schema.fields, *(T.StructField(name, kind) for name, kind in added)])
    return requests.repartition(at_once).mapInArrow(run, schema)
