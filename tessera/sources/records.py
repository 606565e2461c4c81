"""Sharded binary training records: TFRecord files of ``tf.train.Example``
messages with features ``label`` (int64, one value), ``index`` (int64 list)
and ``value`` (float list).

Reading is a Python data source with one input partition per shard file, so
shards are decoded in parallel on executors; the shard number comes from the
digits in the file name.  Messages are decoded with the protobuf runtime from
a descriptor of the public ``Example`` layout.  Files must be reachable by
path from every executor (shared or mounted storage).

TFRecord framing: little-endian uint64 length, masked CRC-32C of the length,
payload, masked CRC-32C of the payload.
"""

from __future__ import annotations

import os
import re
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RECORD_SCHEMA = "shard int, label bigint, index array<bigint>, value array<float>"

_CRC_TABLE = None
_EXAMPLE = None


def _crc32c(data: bytes) -> int:
    """CRC-32C (Castagnoli polynomial, reflected 0x82F63B78)."""
    global _CRC_TABLE
    if _CRC_TABLE is None:
        table = []
        for n in range(256):
            c = n
            for _ in range(8):
                c = (c >> 1) ^ 0x82F63B78 if c & 1 else c >> 1
            table.append(c)
        _CRC_TABLE = table
    crc = 0xFFFFFFFF
    for b in data:
        crc = _CRC_TABLE[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    crc = _crc32c(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def example_class():
    """The ``Example`` message class, built once per process."""
    global _EXAMPLE
    if _EXAMPLE is not None:
        return _EXAMPLE
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fd = descriptor_pb2.FieldDescriptorProto
    f = descriptor_pb2.FileDescriptorProto(name="tessera_records.proto", package="tensorflow",
                                           syntax="proto3")

    def message(name, fields):
        m = f.message_type.add(name=name)
        for fname, number, ftype, label, type_name, oneof in fields:
            field = m.field.add(name=fname, number=number, type=ftype, label=label)
            if type_name:
                field.type_name = type_name
            if oneof is not None:
                field.oneof_index = oneof
        return m

    rep, opt = fd.LABEL_REPEATED, fd.LABEL_OPTIONAL
    message("BytesList", [("value", 1, fd.TYPE_BYTES, rep, None, None)])
    message("FloatList", [("value", 1, fd.TYPE_FLOAT, rep, None, None)])
    message("Int64List", [("value", 1, fd.TYPE_INT64, rep, None, None)])
    feature = message("Feature", [
        ("bytes_list", 1, fd.TYPE_MESSAGE, opt, ".tensorflow.BytesList", 0),
        ("float_list", 2, fd.TYPE_MESSAGE, opt, ".tensorflow.FloatList", 0),
        ("int64_list", 3, fd.TYPE_MESSAGE, opt, ".tensorflow.Int64List", 0)])
    feature.oneof_decl.add(name="kind")
    features = message("Features", [
        ("feature", 1, fd.TYPE_MESSAGE, rep, ".tensorflow.Features.FeatureEntry", None)])
    entry = features.nested_type.add(name="FeatureEntry")
    entry.field.add(name="key", number=1, type=fd.TYPE_STRING, label=opt)
    entry.field.add(name="value", number=2, type=fd.TYPE_MESSAGE, label=opt,
                    type_name=".tensorflow.Feature")
    entry.options.map_entry = True
    message("Example", [("features", 1, fd.TYPE_MESSAGE, opt, ".tensorflow.Features", None)])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(f)
    _EXAMPLE = message_factory.GetMessageClass(pool.FindMessageTypeByName("tensorflow.Example"))
    return _EXAMPLE


def encode_example(label: int, index, value) -> bytes:
    """Serialise one example."""
    ex = example_class()()
    feats = ex.features.feature
    feats["label"].int64_list.value.append(int(label))
    feats["index"].int64_list.value.extend(int(i) for i in index)
    feats["value"].float_list.value.extend(float(v) for v in value)
    return ex.SerializeToString()


def frame(payload: bytes) -> bytes:
    """One TFRecord: length, masked CRC of length, payload, masked CRC of payload."""
    length = struct.pack("<Q", len(payload))
    return (length + struct.pack("<I", masked_crc(length)) + payload
            + struct.pack("<I", masked_crc(payload)))


def iter_records(data: bytes, verify: bool = False):
    """Payloads of the TFRecords in ``data``; a truncated tail is an error."""
    pos, end = 0, len(data)
    while pos < end:
        if pos + 12 > end:
            raise ValueError("truncated record header")
        (length,) = struct.unpack_from("<Q", data, pos)
        if verify and struct.unpack_from("<I", data, pos + 8)[0] != masked_crc(data[pos:pos + 8]):
            raise ValueError("corrupt record length")
        start = pos + 12
        payload = data[start:start + length]
        if len(payload) != length or start + length + 4 > end:
            raise ValueError("truncated record")
        if verify and struct.unpack_from("<I", data, start + length)[0] != masked_crc(payload):
            raise ValueError("corrupt record payload")
        yield payload
        pos = start + length + 4


def _shard_of(path: str) -> int | None:
    digits = re.findall(r"[0-9]+", os.path.basename(path))
    return int(digits[-1]) if digits else None


class _ShardFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class _RecordReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.verify = options.get("verify", "false").lower() == "true"

    def partitions(self):
        if os.path.isdir(self.path):
            names = sorted(n for n in os.listdir(self.path)
                           if not n.startswith((".", "_")))
            return [_ShardFile(os.path.join(self.path, n)) for n in names]
        return [_ShardFile(self.path)]

    def read(self, partition):
        cls = example_class()
        shard = _shard_of(partition.path)
        with open(partition.path, "rb") as fh:
            data = fh.read()
        for payload in iter_records(data, self.verify):
            ex = cls()
            ex.ParseFromString(payload)
            feats = ex.features.feature
            labels = list(feats["label"].int64_list.value)
            yield (shard, labels[0] if labels else None,
                   list(feats["index"].int64_list.value),
                   list(feats["value"].float_list.value))


class RecordShardSource(DataSource):
    """``spark.read.format("record_shards").load(folder)``."""

    @classmethod
    def name(cls):
        return "record_shards"

    def schema(self):
        return RECORD_SCHEMA

    def reader(self, schema):
        return _RecordReader(self.options)


def read_record_shards(spark: SparkSession, folder: str, verify: bool = False) -> DataFrame:
    """``(shard, label, index, value)``: every record of every shard file."""
    spark.dataSource.register(RecordShardSource)
    return (spark.read.format("record_shards").option("verify", str(verify).lower())
            .load(folder))
