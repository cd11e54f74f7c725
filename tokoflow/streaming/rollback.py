"""Return a fact table and the stream that fills it to where they once stood.

Every merge notes in its version of the table which micro-batch it was. To go
back, the stream's checkpoint is copied as it was after that micro-batch, and the
earlier version of the table is added again together with the name of the copy.
That is one step: whoever starts the stream finds its checkpoint in the table, so
table and position always belong together. A rollback that was stopped has
changed nothing and can be run again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from tokoflow.sources.versions import Files, Version, VersionedTable
from tokoflow.streaming.fact_stream import stream_id

CHECKPOINT_NOTE = "checkpoint"


def checkpoint_of(table: VersionedTable, first: str) -> str:
    """The checkpoint to start the table's stream with: ``first``, unless the table was rolled back."""
    return table.latest().notes.get(CHECKPOINT_NOTE, first)


def copy_checkpoint(spark: SparkSession, checkpoint: str, batch: int, target: str) -> None:
    """Copy a stream's checkpoint as it was after ``batch``, for streams without state."""
    files = Files(spark, checkpoint)
    if files.names("state"):
        raise ValueError("a stream with state can't be returned to an earlier position")
    copied = ["metadata"]
    for log in ("offsets", "commits"):
        copied += [f"{log}/{name}" for name in files.names(log) if name.isdigit() and int(name) <= batch]
    # After two lines of settings, each source has a line with its position.
    for source, line in enumerate(files.text(f"offsets/{batch}").splitlines()[2:]):
        position = json.loads(line)
        read = position.get("logOffset", float("inf")) if isinstance(position, dict) else float("inf")
        copied += [f"sources/{source}/{name}" for name in files.names(f"sources/{source}") if name[0].isdigit() and int(name.split(".")[0]) <= read]
    copies = Files(spark, target)
    for name in copied:
        files.jvm.org.apache.hadoop.fs.FileUtil.copy(files.system, files.path(name), copies.system, copies.path(name), False, files.conf)


def roll_back(table: VersionedTable, number: int, checkpoint: str) -> Version:
    """Return to version ``number`` of the table, and its stream to where it stood then.

    ``checkpoint`` is the one the stream ran with; stop the stream first. Start
    it again with ``checkpoint_of`` the table, and it reads what came since.
    """
    batch = table.version(number).notes[stream_id(table.spark, checkpoint)]
    target = f"{checkpoint}-{uuid.uuid4().hex}"
    copy_checkpoint(table.spark, checkpoint, batch, target)
    return table.restore(number, {CHECKPOINT_NOTE: target})
