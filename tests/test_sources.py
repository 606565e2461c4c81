"""Readers against files the tests write themselves, including odd lines."""

import os
import tempfile

from tessera.sources import clicks as click_io
from tessera.sources import records, sparse


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write(path, body, mode="w"):
    with open(path, mode) as fh:
        fh.write(body)
    return path


def test_click_lines_with_wrong_field_count_are_rejected(spark):
    good = "\t".join(["1"] + ["5", "NA", ""] + [""] * 10 + ["ab"] + [""] * 25)
    bad = "\t".join(["0"] * 39)
    path = write(os.path.join(scratch(), "clicks.tsv"), good + "\n" + bad + "\n" + good + "\n")
    rows, rejected = click_io.read_clicks(spark, path)
    got = sorted((r["row_no"], r["label"], r["i1"], r["i2"], r["i3"], r["c1"], r["c2"])
                 for r in rows.collect())
    assert got == [(1, 1, 5, None, None, "ab", None), (3, 1, 5, None, None, "ab", None)]
    assert [r["row_no"] for r in rejected.collect()] == [2]


def test_sparse_text_in_both_separators(spark):
    d = scratch()
    a = write(os.path.join(d, "space.txt"), "1 1:0.5 3:0\n0\n1  2:1.25\n")
    b = write(os.path.join(d, "comma.txt"), "1,1:0.5,3:0\n0\n1,2:1.25\n")
    want = [(1, 1, [0, 2], [0.5, 0.0]), (2, 0, [], []), (3, 1, [1], [1.25])]
    for path, sep in ((a, " "), (b, ",")):
        got = sorted((r["row_no"], r["label"], r["indices"], r["values"])
                     for r in sparse.read_sparse_text(spark, path, sep).collect())
        assert got == want


def test_record_shards_round_trip(spark):
    d = scratch()
    shards = {3: [(1, [0, 7], [1.0, 0.5]), (-1, [2], [])], 12: [(1, [], [])]}
    for shard, rows in shards.items():
        blob = b"".join(records.frame(records.encode_example(*r)) for r in rows)
        write(os.path.join(d, f"shard-{shard:03d}.tfrecord"), blob, "wb")
    got = sorted((r["shard"], r["label"], r["index"], r["value"])
                 for r in records.read_record_shards(spark, d, verify=True).collect())
    assert got == [(3, -1, [2], []), (3, 1, [0, 7], [1.0, 0.5]), (12, 1, [], [])]
    assert records.masked_crc(b"") == records.masked_crc(b"")
    assert records._crc32c(b"123456789") == 0xE3069283
