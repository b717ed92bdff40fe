"""Documents with their middles last: against plain string slicing, and rebuilt to the original text."""

import hashlib
import random

import numpy as np
import pytest
from compare import data_dir, diff
from pyspark.sql import functions as F

from geoforge.llm import reference_sql
from geoforge.llm.fill_in_middle import ExceptionIndex, fill_in_middle, restored_text
from geoforge.llm.queries import documents_with_middles_last

SCHEMA = "doc_id bigint, text string, output int, form string"


def expected(doc_id, text):
    """(n, form, prefix length, middle length, output) by slicing strings."""
    text = text or ""
    h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[8 * k : 8 * k + 8], 16) for k in range(4))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_slicing_and_rebuild_the_text(spark):
    rnd = random.Random(5)
    rows = [(i, "".join(rnd.choices("ab <>PSM\nß€𝄞é", k=rnd.randrange(0, 60))), i, "x") for i in range(400)]
    # Markers in the text, nothing, repeated rows, no id, and texts longer than a chunk of bytes.
    rows += [(500, "a<P>b", 0, None), (501, "<M>", 0, None), (502, None, 0, None), (503, "", 0, None), rows[3], rows[3], (None, "no id, but a text", 0, None)]
    rows += [(600 + i, unit * 700_000, 0, None) for i, unit in enumerate(("long ", "€𝄞a"))]
    done = fill_in_middle(spark.createDataFrame(rows, SCHEMA)).withColumn("restored", restored_text(F.col("form"), F.col("output"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in done))) == sorted(repr((i, *expected(i, t))) for i, t, *_ in rows)
    assert {r.form for r in done} == {"plain", "psm", "spm"}
    assert sorted((r.doc_id or -1, r.restored) for r in done) == sorted((i or -1, t or "") for i, t, *_ in rows)


def test_index_converts_both_ways():
    text = "aß€𝄞z" * 3 + "plain" + "€"
    index = ExceptionIndex(np.frombuffer(text.encode(), dtype=np.uint8))
    points = np.arange(len(text) + 1)
    at = np.array([len(text[:p].encode()) for p in points])
    assert index.to_bytes(points).tolist() == at.tolist()
    assert index.to_points(at).tolist() == points.tolist()
    assert len(index.bytes_at) == 10


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], SCHEMA)).count() == 0


def test_markers_that_could_be_confused_are_refused(spark):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([], SCHEMA), markers=("<a<", "<b>", "<c>"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, scale):
    assert diff(documents_with_middles_last(spark, data_dir(scale)), reference_sql.MIDDLES, data_dir(scale)) == []
