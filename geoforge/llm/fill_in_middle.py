"""Fill-in-middle: documents reordered so that a model learns to write what is missing between two parts.

Cuts are drawn in code points, but texts are cut as bytes.  A sparse index makes
the step between the two cheap: it lists only a text's multibyte characters, by their
position and the bytes they have beyond one.  A binary search in it converts a cut;
between the listed characters a code point is a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoforge.llm.tokens import text_chunks

MARKERS = ("<P>", "<S>", "<M>")
# Bytes beyond the first of a character, by its first byte; the bytes after the first begin no character.
EXCESS = np.zeros(256, dtype=np.int64)
EXCESS[0xC0:0xE0], EXCESS[0xE0:0xF0], EXCESS[0xF0:] = 1, 2, 3


class ExceptionIndex:
    """The multibyte characters of UTF-8 texts that lie one after the other in ``data``."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        self.excess = np.concatenate([[0], np.cumsum(EXCESS[data[self.bytes_at]])])
        # Code points that come before each multibyte character.
        self.points_at = self.bytes_at - self.excess[:-1]

    def to_bytes(self, points: np.ndarray) -> np.ndarray:
        """Byte positions of code-point positions."""
        return points + self.excess[np.searchsorted(self.points_at, points)]

    def to_points(self, at: np.ndarray) -> np.ndarray:
        """Code-point positions of byte positions at which a character begins or the data ends."""
        return at - self.excess[np.searchsorted(self.bytes_at, at)]


def _draw(seed: int, id_col: str, part: int) -> Column:
    """A reproducible 32-bit number per document, from the given eight hex digits of a hash."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, percent: int = 90,
                   percent_suffix_first: int = 20, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """One row per document: id, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Two cuts split the ``n`` code points of a text into prefix, middle and suffix.  They
    depend on the seed and the id alone, so repeated rows are cut alike.  ``output`` holds the parts
    behind their markers: prefix, suffix, middle (form 'psm') or suffix, prefix, middle ('spm').
    Texts that are null (read as empty), empty, hold a marker or aren't among the ``percent`` drawn stay as they are
    ('plain', lengths of parts null).  A null id is drawn like an empty one.  Other columns are ignored.
    """
    if any(not m or m.find(n[0], 1) > 0 for m in markers for n in markers):
        raise ValueError("a marker's first character must not occur later in a marker")
    held = F.lit(False)
    for marker in markers:
        held = held | F.contains("text", F.lit(marker))
    plain = (F.col("text") == "") | held | (_draw(seed, "id", 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, "id", 3) % 100 < percent_suffix_first, "spm").otherwise("psm")
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.select("id", "text", form.alias("form"), _draw(seed, "id", 0).alias("h1"), _draw(seed, "id", 1).alias("h2"))
    begin_prefix, begin_suffix, begin_middle = (m.encode() for m in markers)

    def reorder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, borders in text_chunks(batch.column(1)):
                part = batch.slice(a, b - a)
                index = ExceptionIndex(data)
                first = index.to_points(borders[:-1])
                n = np.diff(index.to_points(borders))
                cuts = np.sort([part.column(c).to_numpy() % (n + 1) for c in (3, 4)], axis=0)
                at = index.to_bytes(first + cuts)
                outputs = []
                for form, start, one, two, end in zip(part.column(2).to_pylist(), borders, *at, borders[1:]):
                    prefix, middle, suffix = (data[s:e].tobytes() for s, e in ((start, one), (one, two), (two, end)))
                    if form == "psm":
                        outputs.append(b"".join((begin_prefix, prefix, begin_suffix, suffix, begin_middle, middle)))
                    elif form == "spm":
                        outputs.append(b"".join((begin_suffix, suffix, begin_prefix, prefix, begin_middle, middle)))
                    else:
                        outputs.append(data[start:end].tobytes())
                whole = np.array([f == "plain" for f in part.column(2).to_pylist()])
                lengths = [pa.array(c, pa.int64(), mask=whole) for c in (cuts[0], cuts[1] - cuts[0])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64()), part.column(2), *lengths, pa.array(outputs, pa.binary()).cast(pa.string())],
                                                 ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = rows.schema["id"].dataType.simpleString()
    done = rows.mapInArrow(reorder, f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    return done.withColumnRenamed("id", id_col)


def restored_text(form: Column, output: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made an output of."""
    begin_prefix, begin_suffix, begin_middle = markers
    middle = F.substring_index(output, begin_middle, -1)
    head = F.substring_index(output, begin_middle, 1)
    after_prefix, after_suffix = (F.substring_index(head, m, -1) for m in (begin_prefix, begin_suffix))
    return (
        F.when(form == "psm", F.concat(F.substring_index(after_prefix, begin_suffix, 1), middle, after_suffix))
        .when(form == "spm", F.concat(after_prefix, middle, F.substring_index(after_suffix, begin_prefix, 1)))
        .otherwise(output)
    )
