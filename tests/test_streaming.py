"""Streams over arriving files: dedup of re-sent lines, restarts, late data, change merges."""

import os
import time
from datetime import timedelta

from pyspark.sql import functions as F

from geoforge.operators import gazetteer, lookup
from geoforge.operators import members as mem
from geoforge.streaming import jobs as sj

from helpers import LINE_SCHEMA, T0, gaz_df

GAZ = [("1 A ST", "T", "MA", "01001", "USA", 42.0, -71.0)]


def _drop(spark, folder, rows, schema, k):
    path = f"{folder}/f{k:03d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (time.time() + k, time.time() + k))


def _line(i, source, no, text, delay_h=0.1):
    return (i, source, no, T0, T0 + timedelta(hours=delay_h), text)


def test_resent_lines_emitted_once_across_restart(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(src)
    g = gaz_df(spark, GAZ)
    first = [_line(0, "a", 1, "u,1 A ST,,T,MA,01001,USA"), _line(1, "a", 2, "v,9 Z ST,,T,MA,01001,USA"),
             _line(2, "a", 1, "changed,1 A ST,,T,MA,01001,USA"), _line(3, "a", 3, "  ")]
    _drop(spark, src, first, LINE_SCHEMA, 0)
    stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    sj.geocode_upload_stream(stream, g, out, ck).awaitTermination()
    resent = [_line(10, "a", 1, "u,1 A ST,,T,MA,01001,USA"), _line(11, "a", 2, "v,9 Z ST,,T,MA,01001,USA"),
              _line(12, "b", 1, "w,1 A ST,,T,MA,01001,USA")]
    _drop(spark, src, resent, LINE_SCHEMA, 1)
    stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    sj.geocode_upload_stream(stream, g, out, ck).awaitTermination()
    got = {(r["source"], r["line_no"]): (r["line_id"], r["status"]) for r in sj.read_geocoded_uploads(spark, out).collect()}
    assert got == {("a", 1): (0, "ok"), ("a", 2): (1, "not_found"), ("b", 1): (12, "ok")}


def test_micro_batches_share_one_keyed_gazetteer(spark, scratch, monkeypatch):
    keyed, keys = [], gazetteer.gazetteer_keys
    monkeypatch.setattr(gazetteer, "gazetteer_keys", lambda gaz: keyed.append(1) or keys(gaz))
    src, gaz = f"{scratch}/in", gaz_df(spark, [("1 A ST", "T", "MA", "01001", "USA", 42.0, -71.0)])
    for k in range(2):
        _drop(spark, src, [_line(k, "a.csv", k, "u,1 A St,,T,MA,01001,USA")], LINE_SCHEMA, k)
    stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(src)
    sj.geocode_upload_stream(stream, gaz, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert [r.status for r in sj.read_geocoded_uploads(spark, f"{scratch}/out").collect()] == ["ok", "ok"]
    assert len(keyed) == 1


def test_upload_volume_drops_late_lines(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    rows = [_line(0, "a", 1, "x", 0.5), _line(1, "a", 2, "", 23.5), _line(2, "a", 3, "y", 30.0)]
    _drop(spark, src, rows, LINE_SCHEMA, 0)
    stream = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    sj.upload_volume_stream(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = sj.read_upload_volume(spark, f"{scratch}/out").collect()
    assert [(r["window_start"], r["lines"]) for r in got] == [(T0, 2)]


CHANGE_SCHEMA = ("change_id bigint, member_id bigint, op string, address string, address2 string, city string, "
                 "state string, zip string, country string, changed_at timestamp, ingested_at timestamp")


def test_change_stream_equals_batch_merge(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    members = spark.createDataFrame([(1,), (2,), (3,)], "member_id bigint")

    def ch(cid, mid, op, addr, hours):
        return (cid, mid, op, addr, None, "T", "MA", "01001", "USA", T0 + timedelta(hours=hours), T0 + timedelta(days=30))

    batches = [
        [ch(0, 1, "upsert", "1 A ST", 1), ch(1, 2, "upsert", "2 B ST", 1)],
        [ch(2, 1, " UPSERT", "3 C ST", 5), ch(3, 2, "delete", None, 6), ch(9, 9, "upsert", "x", 1)],
        [ch(4, 2, "upsert", "late older", 2), ch(2, 1, " UPSERT", "3 C ST", 5), ch(5, 3, None, "y", 1),
         ch(6, 1, "upsert", "tie lower", 5)],
    ]
    for k, b in enumerate(batches):
        _drop(spark, src, b, CHANGE_SCHEMA, k)
    stream = spark.readStream.schema(CHANGE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    sj.address_change_stream(stream, members, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    streamed = sorted(map(tuple, sj.read_current_addresses(spark, f"{scratch}/out").collect()))
    all_changes = spark.createDataFrame([c for b in batches for c in b], CHANGE_SCHEMA)
    batch = sorted(map(tuple, mem.apply_address_changes(all_changes, members).collect()))
    assert streamed == batch
    assert [r[0] for r in batch] == [1] and batch[0][1] == "tie lower"


CALL_SCHEMA = ("call_id bigint, location string, requested_at timestamp, status string, place string, "
               "lat double, lng double, latency_ms int, attempt int")


def test_provider_alerts_per_five_minutes(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)

    def call(i, minute, status):
        return (i, "x", T0 + timedelta(minutes=minute, seconds=i % 50), status, None, None, None, 10, 1)

    # Made-up bursts: window 0 has 25 calls, 6 failing (an alert); window 1 has 30 calls, 3 failing;
    # window 2 has 10 calls, all failing (too few calls).  One call is logged twice.
    rows = [call(i, 0, "TIMEOUT" if i < 6 else "OK") for i in range(25)]
    rows += [call(100 + i, 5, "UNKNOWN_ERROR" if i < 3 else "ZERO_RESULTS") for i in range(30)]
    rows += [call(200 + i, 10, "REQUEST_DENIED") for i in range(10)]
    rows += [rows[0]]
    _drop(spark, src, rows[:40], CALL_SCHEMA, 0)
    _drop(spark, src, rows[40:], CALL_SCHEMA, 1)
    stream = spark.readStream.schema(CALL_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    sj.provider_error_stream(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = [tuple(r) for r in sj.read_provider_alerts(spark, f"{scratch}/out").collect()]
    assert got == [(T0, 25, 6, 6 / 25)]
