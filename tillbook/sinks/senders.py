"""Senders that submit documents to the accounting service.

A sender is any picklable callable that takes a :class:`Request` and returns a status code, a
response body and, optionally, the service's retry delay in seconds. Senders run on the executors.
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark import cloudpickle

from tillbook.operators.ledger.documents import NUMBER_FIELDS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Request(NamedTuple):
    """A document to send. ``key`` is an idempotency key that is stable across retries."""

    key: str
    doc_kind: str
    body: str


Reply = tuple[int, str] | tuple[int, str, float]
Sender = Callable[[Request], Reply]


def http_sender(
    endpoints: Mapping[str, str], headers: Mapping[str, str], timeout: float = 60
) -> Sender:
    """POST each document to the endpoint for its kind. Pass credentials in ``headers``."""

    def send(request: Request) -> Reply:
        http_request = urllib.request.Request(
            endpoints[request.doc_kind], request.body.encode()
        )
        default_headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": request.key,
        }
        for name, value in {**default_headers, **headers}.items():
            http_request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(http_request, timeout=timeout)
        except urllib.error.HTTPError as error:
            response = error
        with response:
            result = response.status, response.read().decode(errors="replace")
        retry_after = response.headers.get("Retry-After", "")
        return (*result, int(retry_after)) if retry_after.isdecimal() else result

    return send


def rehearse(request: Request) -> Reply:
    """Simulate the service's basic validation for a dry run, without sending anything."""
    document = json.loads(request.body, parse_float=Decimal)
    if all(document.get(field) is None for field in NUMBER_FIELDS):
        return 400, "the document has no number"
    if not document["line_items"]:
        return 400, "the document has no lines"
    if (
        sum(line["rate"] for line in document["line_items"])
        + document.get("adjustment", 0)
        <= 0
    ):
        return 422, "the total must be above zero"
    return 201, "created"
