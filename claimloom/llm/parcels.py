"""Message rows that shuffle integer arrays between groups using far fewer bytes than one row per entry."""

import struct
from collections.abc import Sequence
from itertools import pairwise
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimloom.llm.arrays import lengths_to_bounds, mix64, concat_ranges, run_bounds

MESSAGE_SCHEMA = "address bigint, sender bigint, length bigint, payload array<binary>"

Columns = Sequence[np.ndarray]

# Header of an encoded array: its length and the byte width of its largest value.
_HEADER_FORMAT = "<IB"
_MIN_COMPRESSION_SIZE = 64


class Mail(NamedTuple):
    """Decoded message entries in ``columns``, in runs of the given ``lengths`` with one recipient and sender each."""

    recipients: np.ndarray
    senders: np.ndarray
    lengths: np.ndarray
    columns: Columns

    @classmethod
    def to(cls, recipients: np.ndarray, sender: int, columns: Columns) -> "Mail":
        """Group a single sender's entries into runs, given the recipient of each entry."""
        bounds = run_bounds(recipients)
        return cls(
            recipients[bounds[:-1]],
            np.full(len(bounds) - 1, sender),
            np.diff(bounds),
            columns,
        )

    @classmethod
    def of(cls, messages: pa.Table | pa.RecordBatch) -> "Mail":
        """Decode one or more messages and order their entries by sender."""
        arrays = zip(*messages.sort_by("sender")["payload"].to_pylist())
        recipients, senders, lengths, *columns = map(_decode, arrays)
        return cls(recipients, senders, lengths, columns).ordered_by(senders)

    def ordered_by(self, keys: np.ndarray) -> "Mail":
        """Return the runs stably sorted by ``keys``."""
        if (keys[1:] >= keys[:-1]).all():
            return self
        order = np.argsort(keys, kind="stable")
        entry_idx = concat_ranges(
            lengths_to_bounds(self.lengths)[order], self.lengths[order]
        )
        columns = [column[entry_idx] for column in self.columns]
        return Mail(
            self.recipients[order], self.senders[order], self.lengths[order], columns
        )


class Route(NamedTuple):
    """An all-to-all routing plan that uses ``hops`` shuffles, with a fan-out of ``fan`` per group.

    If a million blocks each wrote directly to a million buckets, every message would hold a single entry. Extra hops
    keep messages large: each hop replaces one sender digit in the address with one more recipient digit.
    """

    fan: int = 1
    hops: int = 1

    @classmethod
    def among(cls, num_groups: int, max_fan_out: int) -> "Route":
        """Return the route with the fewest hops for ``num_groups`` senders and recipients within ``max_fan_out``."""
        hops = max(1, ceil(log(max(num_groups, 1), max_fan_out)))
        return cls(ceil(num_groups ** (1 / hops)), hops)

    def post(self, entries: Mail, hop: int = 1) -> pa.Table:
        """Encode ``entries`` as messages addressed for the given hop."""
        addresses = entries.recipients
        if hop < self.hops:
            recipient_buckets = self.fan**hop
            sender_buckets = self.fan ** (self.hops - hop)
            recipient_hashes = mix64(entries.recipients.view(np.uint64))
            sender_hashes = mix64(entries.senders.view(np.uint64))
            addresses = (
                recipient_hashes % recipient_buckets * sender_buckets
                + sender_hashes % sender_buckets
            ).view(np.int64)
        entries, addresses = entries.ordered_by(addresses), np.sort(addresses)
        address_bounds = run_bounds(addresses)
        entry_bounds = lengths_to_bounds(entries.lengths)[address_bounds]
        arrays = [
            *(_encode(array, address_bounds) for array in entries[:3]),
            *(_encode(array, entry_bounds) for array in entries.columns),
        ]
        return pa.table(
            build_message_batch(
                addresses[address_bounds[:-1]],
                entries.senders[address_bounds[:-1]],
                np.diff(entry_bounds),
                [*zip(*arrays)],
            )
        )

    def forward(self, messages: DataFrame, hop: int = 2) -> DataFrame:
        """Shuffle messages through the remaining hops, after which ``address`` is the final recipient."""

        def relay_messages(received: pa.Table) -> pa.Table:
            return self.post(Mail.of(received), hop)

        if hop > self.hops:
            return messages
        return self.forward(
            messages.groupBy("address").applyInArrow(relay_messages, MESSAGE_SCHEMA),
            hop + 1,
        )


def build_direct_messages(
    recipients: np.ndarray, sender: int, columns: Columns
) -> pa.Table:
    """Build single-hop messages addressed directly to each entry's recipient."""
    return Route().post(Mail.to(recipients, sender, columns))


def build_message_batch(
    addresses: Sequence, senders: Sequence, lengths: Sequence, payloads: Sequence
) -> pa.RecordBatch:
    """Build a record batch that matches ``MESSAGE_SCHEMA``."""
    int_columns = [
        pa.array(column, pa.int64()) for column in (addresses, senders, lengths)
    ]
    names = ["address", "sender", "length", "payload"]
    return pa.record_batch(
        [*int_columns, pa.array(payloads, pa.list_(pa.binary()))], names
    )


def _encode(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Encode each slice of an array as byte planes, so that small integers compress to a few bits."""
    values = np.ascontiguousarray(values).astype("<u8", copy=False)
    codec = pa.Codec("zstd")
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    planes = values.view(np.uint8).reshape(-1, 8).T[:width]
    pieces = []
    for start, end in pairwise(bounds.tolist()):
        raw = planes[:, start:end].tobytes()
        payload = (
            raw
            if len(raw) < _MIN_COMPRESSION_SIZE
            else codec.compress(raw, asbytes=True)
        )
        pieces.append(struct.pack(_HEADER_FORMAT, end - start, width) + payload)
    return pieces


def _decode(pieces: Sequence[bytes]) -> np.ndarray:
    headers = [struct.unpack_from(_HEADER_FORMAT, piece) for piece in pieces]
    codec = pa.Codec("zstd")
    values = np.zeros((sum(length for length, _ in headers), 8), np.uint8)
    start = 0
    for (length, width), piece in zip(headers, pieces):
        payload = piece[struct.calcsize(_HEADER_FORMAT) :]
        raw = (
            payload
            if length * width < _MIN_COMPRESSION_SIZE
            else codec.decompress(payload, length * width)
        )
        values[start : start + length, :width] = (
            np.frombuffer(raw, np.uint8).reshape(width, length).T
        )
        start += length
    return values.view("<i8")[:, 0]
