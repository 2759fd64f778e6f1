"""Plain-Python versions of the ring computations, for checking the Spark jobs."""

from __future__ import annotations

import bisect
import os

import pyarrow.parquet as pq

from ringtally.functions.murmur import token_of_bytes


def load(tables: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def ring_of(tables: str) -> list[tuple[int, str]]:
    return sorted((r["ring_token"], r["host"]) for r in load(tables, "ring_tokens"))


def owner_index(ring: list[tuple[int, str]], token: int) -> int:
    """Range id holding ``token``: the first ring token >= it, wrapping to 0."""
    tokens = [t for t, _ in ring]
    i = bisect.bisect_left(tokens, token)
    return 0 if i == len(tokens) else i


def replicas(ring: list[tuple[int, str]], range_id: int, rf: int) -> list[str]:
    out: list[str] = []
    n = len(ring)
    hosts = {h for _, h in ring}
    for step in range(n):
        h = ring[(range_id + step) % n][1]
        if h not in out:
            out.append(h)
        if len(out) == min(rf, len(hosts)):
            break
    return out


def messages(tables: str, topics: set[str] | None = None, keyed: bool = True) -> list[dict]:
    seen = {}
    for r in load(tables, "topic_records"):
        if topics is not None and r["topic"] not in topics:
            continue
        if keyed and r["key"] is None:
            continue
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def host_topic(host: str) -> str:
    return host.replace(".", "")


def token(key: str) -> int:
    return token_of_bytes(key.encode("utf-8"))
