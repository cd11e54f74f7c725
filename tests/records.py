"""Build topic record DataFrames from payload dicts, for tests.

Every record built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from tokoflow.schemas import RECORD_SCHEMA

BASE_TIME = dt.datetime(2024, 8, 30, 1, 0, 0)


def envelope(payload: dict | None) -> bytes:
    return json.dumps({"schema": {"type": "struct", "optional": False, "name": "row", "fields": []},
                       "payload": payload}).encode()


def topic_frame(spark, records: list[tuple]):
    """``records``: (topic, payload-or-raw-bytes, optional partition, offset, time)."""
    rows = []
    for n, rec in enumerate(records):
        topic, payload = rec[0], rec[1]
        partition = rec[2] if len(rec) > 2 else 0
        offset = rec[3] if len(rec) > 3 else n
        ts = rec[4] if len(rec) > 4 else BASE_TIME + dt.timedelta(seconds=n)
        value = payload if isinstance(payload, (bytes, type(None))) else envelope(payload)
        key = None
        if isinstance(payload, dict) and "id" in payload:
            key = str(payload["id"]).encode()
        rows.append((key, value, topic, partition, offset, ts, 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)
