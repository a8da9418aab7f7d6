"""Job-wide rate limiting across tasks that cannot communicate with each other.

The token bucket is based on wall-clock time: token n becomes available at n times the spacing and
expires shortly after. Tokens are assigned to connections round-robin, so none is used twice and the
limit holds across tasks, waves (batches of requests), task retries and restarts. No coordinator is
needed, but executor clocks must be synchronized. If the service still throttles a connection, a
backoff signal on shared storage pauses the others too.
"""

from __future__ import annotations

import math
import random
import sys
import time
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus

from pyspark import cloudpickle

from tillbook.sinks.receipts import SharedBackoff
from tillbook.sinks.senders import Request, Sender

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Assumed response latency, used to estimate how many connections a given rate requires.
_REPLY_SECONDS = 2


@dataclass(frozen=True)
class RateLimit:
    """Rate limit, batching and retry settings for requests to the service.

    Attributes:
        pause: Minimum seconds between any two requests across the job.
        rate: Maximum requests per second across the job. The stricter of this and ``pause`` applies.
        burst: Maximum requests sent in a burst to catch up after slow responses.
        connections: Maximum concurrent requests. Defaults to as many as the rate requires, up to
            one per core.
        wave_size: Approximate number of documents sent before their outcomes are persisted.
        wave_seconds: Approximate maximum duration of a wave when ``pause`` or ``rate`` is set.
        min_waves: Minimum number of waves, so even small runs persist outcomes this often.
        retries: Maximum retries for a request that gets no response, is throttled or hits a server
            error. Retries count towards the rate limit.
        backoff: Seconds to wait before the first retry. The delay doubles on each retry, up to
            ``longest_backoff``, unless the service requests a longer one.
    """

    pause: float = 0
    rate: float = math.inf
    burst: int = 1
    connections: int | None = None
    wave_size: int = 100_000
    wave_seconds: float = 600
    min_waves: int = 1
    retries: int = 0
    backoff: float = 1
    longest_backoff: float = 120

    def __post_init__(self) -> None:
        if (
            self.rate <= 0
            or self.burst < 1
            or min(self.pause, self.retries, self.backoff) < 0
        ):
            raise ValueError(
                "rate and burst must be positive, and waits and retries not negative"
            )

    @property
    def interval(self) -> float:
        return max(self.pause, 1 / self.rate)

    def waves(self, documents: int) -> int:
        waves_by_time = documents * min(self.interval / self.wave_seconds, 1)
        return min(
            math.ceil(max(documents / self.wave_size, waves_by_time, self.min_waves)),
            documents,
        )

    def connections_on(self, cores: int) -> int:
        required_connections = (
            math.ceil(_REPLY_SECONDS / self.interval) if self.interval else cores
        )
        return self.connections or min(required_connections, cores)

    def wait_before(self, repeat: int) -> float:
        """Return the exponential backoff delay, with jitter so tasks do not all retry at once."""
        delay = self.backoff * 2 ** min(repeat - 1, 64)
        return min(delay, self.longest_backoff) * random.uniform(1, 1.25)


class TokenBucket:
    """One connection's share of the job's tokens. The bucket starts empty."""

    def __init__(self, pace: RateLimit, connection_id: int, connections: int):
        # Add a margin to the token spacing to tolerate late wake-ups and clock skew.
        margin = min(pace.interval / 20, 0.05)
        self._spacing = pace.interval + 2 * margin
        self._lifetime = (pace.burst - 1) * self._spacing + max(margin, 0.001)
        self._connection = connection_id
        self._connections = connections
        self._unspent = math.ceil(time.time() / self._spacing) if self._spacing else 0

    def take(self) -> None:
        """Block until this connection acquires its next token. Expired tokens are discarded."""
        while self._spacing:
            now = time.time()
            oldest_valid = max(
                math.ceil((now - self._lifetime) / self._spacing), self._unspent
            )
            token = oldest_valid + (self._connection - oldest_valid) % self._connections
            if token * self._spacing <= now:
                self._unspent = token + 1
                return
            time.sleep(token * self._spacing - now)


def with_rate_limit(
    sender: Sender,
    pace: RateLimit,
    connection_id: int,
    connections: int,
    shared_backoff: SharedBackoff | None = None,
) -> Callable[[Request], tuple[int | None, str]]:
    """Wrap ``sender`` with rate limiting and retries. Its exceptions yield a ``None`` status.

    A throttled request triggers ``shared_backoff``, even if it will not be retried. Each connection
    then pauses after sending at most the one request that was already waiting for a token.
    """
    bucket = TokenBucket(pace, connection_id, connections)

    def send_once(request: Request) -> tuple[int | None, str, float]:
        if shared_backoff:
            shared_backoff.wait()
        bucket.take()
        try:
            status, response_body, *retry_after = sender(request)
            return int(status), str(response_body), sum(retry_after)
        except Exception as error:
            return None, f"{type(error).__name__}: {error}", 0

    def send_with_retries(request: Request) -> tuple[int | None, str]:
        for attempt in range(1, pace.retries + 2):
            status, response_body, retry_after = send_once(request)
            throttled = status == HTTPStatus.TOO_MANY_REQUESTS
            if status is not None and status < 500 and not throttled:
                break
            delay = max(pace.wait_before(attempt), retry_after)
            if shared_backoff and throttled:
                shared_backoff.pull(delay)
            if attempt <= pace.retries:
                time.sleep(delay)
        return status, response_body

    return send_with_retries
