"""Benchmark decontamination: find and remove passages of test items in training documents.

The benchmark's word windows (ten words by default) are normalised and sent to
all executors as a hash set.  Documents are scanned once: window hashes that are in the set
are verified word by word.  The set has a fixed limit; a larger benchmark is split into
parts that are scanned for one after the other, so no window is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from geoforge.llm.tokens import ALPHANUMERIC, Words, find_words, text_chunks
from geoforge.session import stored

WINDOW = 10
# Windows sent to executors at once: about 30 MB.
WINDOWS_AT_ONCE = 200_000


def item_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Distinct ``(item, words, n)``: every run of ``window`` words of each item, or all words of a shorter one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, texts, lengths = [], [], []
            for a, b, data, borders in text_chunks(batch.column(1)):
                found = find_words(data, borders, ALPHANUMERIC)
                for row in range(b - a):
                    first, end = found.first[row : row + 2]
                    n = min(window, end - first)
                    for at in range(first, end - n + 1) if n else ():
                        items.append(batch.column(0)[a + row].as_py())
                        texts.append(_words_at(found, at, n).decode())
                        lengths.append(n)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(texts, pa.string()), pa.array(lengths, pa.int64())], ["item", "words", "n"])

    return benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).mapInArrow(cut, "item string, words string, n bigint").distinct()


def _words_at(found: Words, first: int, n: int) -> bytes:
    return b" ".join(found.data[s:e].tobytes() for s, e in zip(found.starts[first : first + n], found.ends[first : first + n]))


class _WindowSet:
    """Windows by their text, and a bit table of their hashes that rules most document windows out."""

    BITS = 24

    def __init__(self, rows: list[tuple[str | None, str, int]]):
        self.items: dict[bytes, list[str]] = {}
        for item, words, _ in rows:
            self.items.setdefault(words.encode(), []).extend([item] if item is not None else [])
        self.tables: dict[int, np.ndarray] = {}
        for n in sorted({n for _, _, n in rows}):
            text = [w for _, w, m in rows if m == n]
            for _, _, data, borders in text_chunks(pa.array(text, pa.large_string())):
                table = self.tables.setdefault(n, np.zeros(1 << self.BITS >> 3, dtype=np.uint8))
                at = find_words(data, borders, ALPHANUMERIC).windows(n)[1] >> np.uint64(64 - self.BITS)
                np.bitwise_or.at(table, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def find(self, found: Words) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, number of words, items) of every occurrence of a window."""
        for n, table in self.tables.items():
            at, h = found.windows(n)
            h = h >> np.uint64(64 - self.BITS)
            maybe = (table[h >> np.uint64(3)] >> (h & np.uint64(7)).astype(np.uint8)) & 1
            for first in at[maybe.astype(bool)]:
                items = self.items.get(_words_at(found, first, n))
                if items is not None:
                    yield int(first), n, items


def _window_sets(benchmark: DataFrame, id_col: str, text_col: str, window: int, at_once: int) -> Iterator:
    """The benchmark's windows as broadcast sets of bounded size."""
    windows = stored(item_windows(benchmark, id_col, text_col, window), "windows")
    parts = -(-windows.count() // at_once)
    for part in range(parts):
        # Hashing spreads windows evenly; a part exceeds its share by a few per cent at most.
        rows = windows.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).collect()
        yield part + 1 == parts, windows.sparkSession.sparkContext.broadcast(_WindowSet([tuple(r) for r in rows]))


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW, at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """One row per document: id, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the merged spans of words, as [first, end) pairs in one list, that lie inside an
    occurrence of a benchmark window; ``items`` the sorted ids, as strings, of the items found.
    Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.  A null or
    empty text has no words; a null or wordless item matches nothing; an item without an id marks words but isn't
    listed.  Repeated rows are judged alike.  Other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    rows = documents.select(F.col(id_col).alias("id"), text.alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                            F.array().cast("array<bigint>").alias("hits"), F.array().cast("array<string>").alias("items"))
    schema = StructType([rows.schema["id"], StructField("text", StringType()), StructField("n_words", LongType()),
                         StructField("hits", ArrayType(LongType())), StructField("items", ArrayType(StringType()))])

    def scanner(windows, last):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b, data, borders in text_chunks(batch.column(1)):
                    found = find_words(data, borders, ALPHANUMERIC)
                    hit = np.zeros(len(found.starts), dtype=bool)
                    items: dict[int, set[str]] = {}
                    for row in range(b - a):
                        for first, end in _pairs(batch.column(3)[a + row].as_py()):
                            hit[found.first[row] + first : found.first[row] + end] = True
                    for first, n, names in windows.value.find(found) if windows else ():
                        hit[first : first + n] = True
                        items.setdefault(int(np.searchsorted(found.first, first, side="right")) - 1, set()).update(names)
                    spans = [_spans(hit[s:e]) for s, e in zip(found.first, found.first[1:])] if hit.any() else [[]] * (b - a)
                    names = [sorted(items.get(r, set()) | set(old)) for r, old in enumerate(batch.column(4).slice(a, b - a).to_pylist())]
                    texts = pa.nulls(b - a, pa.string()) if last else batch.column(1).slice(a, b - a)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), texts, pa.array(found.counts), pa.array(spans, pa.list_(pa.int64())),
                                                      pa.array(names, pa.list_(pa.string()))], ["id", "text", "n_words", "hits", "items"])
        return scan

    done = False
    for done, windows in _window_sets(benchmark, item_id_col, item_text_col, window, at_once):
        rows = rows.mapInArrow(scanner(windows, done), schema)
        rows = rows if done else stored(rows, "scanned")
    if not done:
        rows = rows.mapInArrow(scanner(None, True), schema)
    return rows.select(F.col("id").alias(id_col), "n_words", "hits", "items")


def _pairs(flat: list[int]) -> Iterator[tuple[int, int]]:
    return zip(flat[::2], flat[1::2])


def _spans(hit: np.ndarray) -> list[int]:
    """Borders of the runs of true values: first, end, first, end and so on."""
    return np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))).tolist()


def remove_contamination(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                         window: int = WINDOW, at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """``documents`` without benchmark passages; a document is dropped only if nothing but them was in it.

    Cutting goes on until no window is left, also none that a cut brought together.
    Documents without a hit, null and empty texts included, stay as they are.
    """
    place = documents.columns.index(text_col)

    def cleaner(windows):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for a, b, data, borders in text_chunks(batch.column(place)):
                    part, found = batch.slice(a, b - a), find_words(data, borders, ALPHANUMERIC)
                    rows = {int(np.searchsorted(found.first, first, side="right")) - 1 for first, _, _ in windows.value.find(found)}
                    if rows:
                        changed = {r: _cut(data[borders[r] : borders[r + 1]].tobytes(), windows.value) for r in rows}
                        texts = [changed[r] if r in changed else t.as_py() for r, t in enumerate(part.column(place))]
                        keep = pa.array([changed.get(r, "") is not None for r in range(len(texts))])
                        part = part.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type)).filter(keep)
                    yield part
        return clean

    for done, windows in _window_sets(benchmark, item_id_col, item_text_col, window, at_once):
        documents = documents.mapInArrow(cleaner(windows), documents.schema)
        documents = documents if done else stored(documents, "cleaned")
    return documents


def _cut(text: bytes, windows: _WindowSet) -> str | None:
    """The text without windows, or None if no word is left."""
    while True:
        data = np.frombuffer(text, dtype=np.uint8)
        found = find_words(data, np.array([0, len(data)]), ALPHANUMERIC)
        if not len(found.starts):
            return None
        hit = np.zeros(len(found.starts), dtype=bool)
        for first, n, _ in windows.find(found):
            hit[first : first + n] = True
        if not hit.any():
            return text.decode()
        parts, at = [], 0
        for first, end in _pairs(_spans(hit)):
            parts.append(text[at : found.starts[first]])
            at = found.ends[end - 1]
        text = b"".join([*parts, text[at:]])
