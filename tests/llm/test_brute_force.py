"""Chunk borders and host reputations worked out again step by step."""

import random
from collections import defaultdict

import numpy as np
import pytest

from galena.llm import chunks, url_reputation


def borders(data):
    """Walks over the bytes, with the hash of the last 16 summed anew at each."""
    ends, start = [], 0
    for end in range(1, len(data) + 1):
        window = data[max(0, end - 16):end]
        value = sum(int(chunks.GEAR[b]) << age for age, b in enumerate(reversed(window))) % 2**32
        size = end - start
        bits = chunks.RARE_BITS if size < chunks.NORMAL else chunks.COMMON_BITS
        if size == chunks.LARGEST or size >= chunks.SMALLEST and value < 2**(32 - bits):
            ends.append(end)
            start = end
    return ends if not data or start == len(data) else [*ends, len(data)]


@pytest.mark.parametrize("letters", [256, 26, 3, 1])
def test_chunk_borders_equal_a_walk_over_the_bytes(letters):
    draw = random.Random(letters)
    for size in (1, 15, 16, 17, 127, 128, 129, 256, 5000):
        data = bytes(draw.randrange(letters) for _ in range(size))
        assert chunks.boundaries(data) == borders(data)


def posterior(groups):
    """Mean and deviation of each group's bad share, from (n, k, prior mean): the beta
    density is summed over a grid, the prior's strength found by halving."""
    def surplus(rho):
        expected = sum(p * (1 - p) * (1 + (n - 1) * rho) for n, _, p in groups.values())
        return sum(n * (k / n - p) ** 2 for n, k, p in groups.values()) - expected

    low, high = 0.001, 0.9
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if surplus(middle) > 0 else (low, middle)
    strength = 1 / low - 1
    grid = (np.arange(200_000) + 0.5) / 200_000
    found = {}
    for name, (n, k, p) in groups.items():
        logs = (k + strength * p - 1) * np.log(grid) + (n - k + strength * (1 - p) - 1) * np.log(1 - grid)
        weights = np.exp(logs - logs.max())
        mean = np.average(grid, weights=weights)
        found[name] = mean, np.average((grid - mean) ** 2, weights=weights) ** 0.5
    return found


def test_reputation_equals_the_summed_posterior(spark):
    counts = {"a.one.com": (40, 30), "b.one.com": (6, 3), "one.com": (12, 9), "two.com": (30, 2), "x.two.com": (5, 2),
              "three.org": (50, 5), "y.three.org": (8, 2), "four.org": (20, 10)}
    rows = [(host, int(i < k)) for host, (n, k) in counts.items() for i in range(n)]
    found = {r.host: (r.bad_share, r.bound) for r in url_reputation.host_reputation(
        spark.createDataFrame(rows, "host string, bad int")).collect()}

    def totals(labels):
        sums = defaultdict(lambda: (0, 0))
        for host, (n, k) in counts.items():
            name = ".".join(host.split(".")[-labels:])
            sums[name] = sums[name][0] + n, sums[name][1] + k
        return sums

    overall = sum(k for _, k in counts.values()) / sum(n for n, _ in counts.values())
    suffixes = posterior({s: (n, k, overall) for s, (n, k) in totals(1).items()})
    domains = posterior({d: (n, k, suffixes[d.split(".")[-1]][0]) for d, (n, k) in totals(2).items()})
    hosts = posterior({h: (n, k, domains[".".join(h.split(".")[-2:])][0]) for h, (n, k) in counts.items()})
    assert found.keys() == hosts.keys()
    for host, (mean, deviation) in hosts.items():
        assert found[host] == pytest.approx((mean, mean - url_reputation.DEVIATIONS * deviation), abs=2e-4)
