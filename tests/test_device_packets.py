"""Avro decoding against a small encoder, and loads of packets that add nothing twice."""

import datetime as dt
import json
import os
import random
import struct

import pyarrow as pa
import pytest

from driftwood.functions import avro
from driftwood.plans import device_packets
from driftwood.session import work_path


def number(n):
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def text(s):
    return number(len(s.encode())) + s.encode()


def blocks(dice, items):
    """Encode an array in blocks of random length, some stating their size in bytes."""
    out = b""
    while items:
        n = dice.randint(1, len(items))
        body, items = b"".join(items[:n]), items[n:]
        out += number(-n) + number(len(body)) + body if dice.random() < 0.5 else number(n) + body
    return out + number(0)


def packet(dice, value):
    fw = value["device"]["fw"]
    readings = [text(r["name"]) + (number(0) if r["value"] is None else number(1) + struct.pack("<d", r["value"]))
                for r in value["readings"]]
    return (text(value["event_id"]) + number(value["ts"]) + number(value["device"]["id"])
            + (number(0) if fw is None else number(1) + text(fw)) + blocks(dice, readings))


def made_up(dice):
    word = lambda: "".join(dice.choice("aé😀 ") for _ in range(dice.randint(0, 6)))
    return {"event_id": word(), "ts": dice.choice([0, -5, 1_741_000_000_123]),
            "device": {"id": dice.choice([0, -1, 2 ** 63 - 1, -2 ** 63]), "fw": dice.choice([None, word()])},
            "readings": [{"name": word(), "value": dice.choice([None, 1.5, -0.0])} for _ in range(dice.choice([0, 1, 3, 70]))]}


def test_packets_and_every_cut_of_them():
    dice = random.Random(9)
    decode, _ = avro.compile_decoder(device_packets.PACKET_SCHEMA)
    values = [made_up(dice) for _ in range(200)]
    bodies = [packet(dice, value) for value in values]
    got, reasons = decode(pa.array(bodies, pa.binary()))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for value in values:
        value["ts"] = epoch + dt.timedelta(milliseconds=value["ts"])
    assert got.to_pylist() == values and reasons.null_count == 200

    body = max(bodies[:20], key=len)
    spoilt = [body[:n] for n in range(len(body))] + [body + b"\0", None, b'{"event_id": "x"}', b"\x02\xff" + body[3:], b"\xff" * 30]
    got, reasons = decode(pa.array([*spoilt, body], pa.binary()).slice(0))
    assert got.null_count == len(spoilt) and reasons.null_count == 1
    assert reasons.to_pylist()[len(body):len(body) + 2] == [avro.LEFT_OVER, avro.MISSING]


def test_other_types():
    schema = {"type": "record", "name": "R", "fields": [
        {"name": "i", "type": "int"}, {"name": "f", "type": "float"}, {"name": "b", "type": "boolean"},
        {"name": "raw", "type": "bytes"}, {"name": "day", "type": {"type": "int", "logicalType": "date"}},
        {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["x", "y"]}}, {"name": "again", "type": ["E", "null"]},
        {"name": "two", "type": {"type": "fixed", "name": "Two", "size": 2}},
        {"name": "grid", "type": {"type": "array", "items": {"type": "array", "items": "long"}}}]}
    decode, kind = avro.compile_decoder(json.dumps(schema))
    dice = random.Random(2)
    grid = blocks(dice, [blocks(dice, [number(5), number(6)]), blocks(dice, []), blocks(dice, [number(7)])])
    body = number(-3) + struct.pack("<f", 0.5) + b"\1" + text("ab") + number(1) + number(1) + number(0) + number(0) + b"zz" + grid
    got, _ = decode(pa.array([body, number(2 ** 40) + body[1:]], pa.binary()))
    assert got.to_pylist() == [{"i": -3, "f": 0.5, "b": True, "raw": b"ab", "day": dt.date(1970, 1, 2), "e": "y",
                                "again": "x", "two": b"zz", "grid": [[5, 6], [], [7]]}, None]
    assert "`grid`: array<array<bigint>>" in kind
    for wrong in ('["int", "string"]', '{"type": "map", "values": "int"}', '{"type": "record", "name": "N", "fields": []}'):
        with pytest.raises(ValueError):
            avro.compile_decoder(wrong)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_packet_is_read_or_set_aside_once(spark, data_root, scale):
    packets = spark.read.parquet(os.path.join(data_root, scale, "device_packets.parquet"))
    table = device_packets.PacketTable(spark, work_path(spark, "packet-test"))
    assert table.load(packets.limit(0)) == 0 and table.readings().count() == 0
    table.load(packets.where("packet_id % 2 = 0"))
    table.load(packets)
    assert table.load(packets) == 0
    good = {r["packet_id"] for r in table.readings().select("packet_id").collect()}
    bad = [tuple(r) for r in table.quarantine().select("packet_id", "reason").collect()]
    assert good | {i for i, _ in bad} == {r["packet_id"] for r in packets.select("packet_id").collect()}
    assert len(bad) < 0.1 * len(good) and all(reason for _, reason in bad)
    again = device_packets.load_device_packets(spark, os.path.join(data_root, scale))
    assert again.exceptAll(table.readings()).isEmpty() and again.count() == table.readings().count()
    assert device_packets.unbox_avro_field(spark, os.path.join(data_root, scale)).count() == packets.count()
