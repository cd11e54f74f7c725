"""The library stays JVM-side and distributed: no Python UDFs, no rows
pulled to the driver beyond a short manifest, no lineage-losing shortcuts."""

import pathlib
import re

LIBRARY = pathlib.Path(__file__).resolve().parents[1] / "tokoflow"


def sources():
    return {p.relative_to(LIBRARY).as_posix(): p.read_text() for p in LIBRARY.rglob("*.py") if "llm" not in p.parts}


def test_no_python_udfs():
    for name, text in sources().items():
        assert not re.search(r"\b(pandas_udf|udf\(|mapInPandas|applyInPandas|\.rdd\.map|mapPartitions)", text), name


def test_rows_reach_the_driver_only_for_short_lists():
    """The manifest of CSV exports, and the numbers of the parts that a merge touches."""
    for name, text in sources().items():
        if ".collect()" in text:
            assert name in ("sources/csv_exports.py", "sources/versions.py", "streaming/fact_stream.py", "streaming/aggregates.py"), name


def test_no_local_checkpoints_cross_joins_or_row_caps():
    for name, text in sources().items():
        assert "localCheckpoint" not in text, name
        assert "crossJoin" not in text, name
        assert not re.search(r"\.limit\(|\.sample\(", text), name
