"""Dedup keys taken from a decoded event's ``event_id``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fresh_key(namespace: str, *identity: Column) -> Column:
    """A UUID-shaped key derived from a delivery's identity.

    It differs for every identity, yet is the same when a job reruns or a task
    is retried, unlike a random UUID.
    """
    h = F.sha2(F.concat_ws("|", F.lit(namespace), *[c.cast("string") for c in identity]), 256)
    return F.regexp_replace(h, r"^(.{8})(.{4})(.{4})(.{4})(.{12}).*$", "$1-$2-$3-$4-$5")
