"""Tests for job-wide rate limiting and retry backoff, using a fake clock."""

from __future__ import annotations

import itertools
import random

import pytest

from tillbook.sinks import pacing
from tillbook.sinks.pacing import RateLimit, with_rate_limit
from tillbook.sinks.senders import Request

REQUEST = Request("key", "bill", "{}")


class FakeClock:
    """A clock that occasionally oversleeps to simulate scheduling delays under load."""

    def __init__(self, seed: int):
        self.now = 1_700_000_000.0
        self.chance = random.Random(seed)

    def time(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds + self.chance.choices([0.0002, 0.3], [30, 1])[0]


def simulate_request_times(
    monkeypatch, rate_limit: RateLimit, connections: int, reply_seconds: float
) -> list[float]:
    """Return sorted request timestamps for connections that start together and restart once."""
    timestamps = []
    for connection_id in range(connections):
        monkeypatch.setattr(pacing, "time", clock := FakeClock(connection_id))

        def fake_send(_, clock=clock):
            timestamps.append(clock.now)
            clock.now += clock.chance.uniform(0, 2 * reply_seconds)
            return 201, ""

        for _ in range(2):
            send = with_rate_limit(fake_send, rate_limit, connection_id, connections)
            for _ in range(50):
                send(REQUEST)
    return sorted(timestamps)


@pytest.mark.parametrize("connections", [1, 3, 16])
@pytest.mark.parametrize("reply_seconds", [0, 0.1, 9])
def test_enforces_minimum_interval_between_requests(
    monkeypatch, connections, reply_seconds
):
    timestamps = simulate_request_times(
        monkeypatch, RateLimit(pause=0.5), connections, reply_seconds
    )
    assert (
        min(later - earlier for earlier, later in itertools.pairwise(timestamps)) >= 0.5
    )


def test_concurrent_connections_approach_rate_limit_despite_slow_responses(monkeypatch):
    rate_limit = RateLimit(rate=5)
    timestamps = simulate_request_times(
        monkeypatch, rate_limit, rate_limit.connections_on(cores=100), reply_seconds=1
    )
    assert 4 < len(timestamps) / (timestamps[-1] - timestamps[0]) <= 5


def test_bursts_respect_burst_size_and_rate_limit(monkeypatch):
    timestamps = simulate_request_times(
        monkeypatch, RateLimit(rate=2, burst=4), 4, reply_seconds=2
    )
    assert (
        min(later - earlier for earlier, later in itertools.pairwise(timestamps)) < 0.5
    )
    for (first, start), (last, end) in itertools.combinations(enumerate(timestamps), 2):
        assert last - first + 1 <= 4 + 2 * (end - start)


def test_exponential_backoff_is_capped_unless_retry_after_is_longer(monkeypatch):
    delays = []
    responses = [
        (429, ""),
        (503, ""),
        (429, ""),
        (429, ""),
        (429, "", 60),
        (201, "done"),
    ]
    monkeypatch.setattr(pacing.time, "sleep", delays.append)
    send = with_rate_limit(
        lambda _: responses.pop(0),
        RateLimit(retries=9, backoff=1, longest_backoff=5),
        0,
        1,
    )
    assert send(REQUEST) == (201, "done")
    assert len(delays) == 5
    assert all(
        min_delay <= delay <= 1.25 * min_delay
        for min_delay, delay in zip([1, 2, 4, 5, 60], delays)
    )


def test_low_rate_limit_uses_more_batches_and_fewer_connections():
    assert (RateLimit(pause=6).waves(1000), RateLimit(pause=6).connections_on(64)) == (
        10,
        1,
    )
    assert (RateLimit().waves(1000), RateLimit().connections_on(64)) == (1, 64)
    with pytest.raises(ValueError):
        RateLimit(rate=0)
