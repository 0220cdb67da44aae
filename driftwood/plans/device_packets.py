"""Binary messages of devices: decoded, loaded into a readings table, or set aside.

A packet's body is one record in Avro's binary encoding, without header, so it can only
be read by its writer schema.  Packets that cannot be decoded keep their bytes and the
reason in a quarantine.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.operators import nested
from driftwood.session import cut_lineage, read_table, spread_small_input, work_path
from driftwood.sources.load_log import LoadLog

PACKET_SCHEMA = json.dumps({"type": "record", "name": "Packet", "fields": [
    {"name": "event_id", "type": "string"},
    {"name": "ts", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "device", "type": {"type": "record", "name": "Device", "fields": [
        {"name": "id", "type": "long"}, {"name": "fw", "type": ["null", "string"]}]}},
    {"name": "readings", "type": {"type": "array", "items": {"type": "record", "name": "Reading", "fields": [
        {"name": "name", "type": "string"}, {"name": "value", "type": ["null", "double"]}]}}}]})
READINGS = ("packet_id long, index int, event_id string, event_time timestamp, device_id long, fw string, "
            "name string, value double")
REJECTS = "packet_id long, received_at timestamp, body binary, reason string"


def decode_packets(packets: DataFrame) -> DataFrame:
    """Packets with ``packet``, their decoded body, and ``reason`` where there is none."""
    return nested.unbox_avro(spread_small_input(packets), "body", PACKET_SCHEMA, into="packet", error="reason")


def unbox_avro_field(spark: SparkSession, tables: str) -> DataFrame:
    """Every packet with its body as a nested value, or why it has none."""
    return decode_packets(read_table(spark, tables, "device_packets")).select("packet_id", "packet", "reason")


def packet_readings(decoded: DataFrame) -> DataFrame:
    """One row per reading; a packet without readings keeps one row with nulls."""
    return (decoded.select("packet_id", "packet", F.posexplode_outer("packet.readings").alias("index", "reading"))
            .select("packet_id", "index", "packet.event_id", F.col("packet.ts").alias("event_time"),
                    F.col("packet.device.id").alias("device_id"), "packet.device.fw", "reading.name", "reading.value"))


class PacketTable:
    """Readings and quarantined packets under ``root``; no packet is ever loaded twice."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.log = LoadLog(spark, root)

    def readings(self) -> DataFrame:
        return self.log.read("readings", READINGS)

    def quarantine(self) -> DataFrame:
        return self.log.read("quarantine", REJECTS)

    def load(self, packets: DataFrame) -> int:
        """Add the packets that no earlier load took; returns how many.

        Repeated rows count once.  Of different packets under one number, all are kept.
        """
        spark = packets.sparkSession
        seen = self.readings().select("packet_id").union(self.quarantine().select("packet_id")).distinct()
        new = packets.select("packet_id", "received_at", "body").join(seen, "packet_id", "left_anti").distinct()
        decoded = cut_lineage(decode_packets(new), spark, "decoded-packets")
        count = decoded.count()
        if count:
            self.log.write(f"packets-{uuid.uuid4().hex[:12]}", {
                "readings": packet_readings(decoded.where("reason IS NULL")),
                "quarantine": decoded.where("reason IS NOT NULL").select("packet_id", "received_at", "body", "reason")})
        return count


def load_device_packets(spark: SparkSession, tables: str) -> DataFrame:
    """All messages of devices as one typed readings table."""
    table = PacketTable(spark, work_path(spark, "device-packets"))
    table.load(read_table(spark, tables, "device_packets"))
    return table.readings()
