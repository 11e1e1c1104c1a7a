"""Packing documents into token sequences of fixed capacity by best-fit decreasing.

Each document becomes its token ids and an end token; only documents longer
than a sequence are cut, into full pieces and a rest.  Pieces are dealt at
random over groups large enough that a group's last, partly filled sequence
hardly counts, and each group is packed on its own: longest pieces first,
each into the open sequence whose free room exceeds it least.  A segment tree
over the possible amounts of free room finds that sequence in a number of
steps that is logarithmic in the capacity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.bpe import LibraryEncoder, encoder
from velostar.llm.common import giving_back, slices, text_or_empty

CAPACITY = 4096
END_TOKEN = 1
# Text per packing group: a few million tokens, about a thousand sequences.
GROUP_BYTES = 16 << 20


class OpenSequences:
    """Sequences by free room, with a segment tree that counts them per range of room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (sequence, room) with the least room of at least ``length``."""
        count, node = self.count, length + self.leaves
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not count[node]:
                node += 1
        room = node - self.leaves
        self._add(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece; pieces must not exceed ``capacity``."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free, opened = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = free.take_tightest(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[i], room = found
        offset[i] = capacity - room
        if room > length:
            free.put(found[0], room - length)
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY,
                   end_token: int = END_TOKEN, id_column: str = "doc_id",
                   text_column: str = "text", group_bytes: int = GROUP_BYTES) -> DataFrame:
    """One row per piece: (id, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``).

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the
    document's ids before the piece and ``offset`` the ids before it in its
    sequence, which is filled without gaps.  A missing or empty text is just
    its end token.  Repeated rows and missing ids are packed like any other;
    other columns are ignored; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_token], "<u4")

    def pieces(batches):
        known = encoder(LibraryEncoder, vocabulary.value)
        narrow = "<u2" if max(known.names) < 1 << 16 else "<u4"
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(np.frombuffer(known.encode(text), "<u4"), end).astype(narrow)
                    rows += [(doc, n, at, min(capacity, len(ids) - at), ids[at:at + capacity].tobytes())
                             for n, at in enumerate(range(0, len(ids), capacity))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                 pa.binary()))],
                    names=[id_column, "piece", "start", "length", "ids"])

    def pack(key, table):
        lengths = table["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        ids = [i if len(i) == 4 * n else np.frombuffer(i, "<u2").astype("<u4").tobytes()
               for i, n in zip((x.as_py() for x in table["ids"]), lengths.tolist())]
        return pa.table({id_column: table[id_column], "piece": table["piece"], "start": table["start"],
                         "length": table["length"], "ids": pa.array(ids, pa.binary()),
                         "sequence_id": sequence + (key[0].as_py() << 32), "offset": offset})

    text = text_or_empty(text_column)
    groups = 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // group_bytes
    columns = f"`{id_column}` long, piece int, start long, length long, ids binary"
    cut = docs.select(F.col(id_column).cast("long"), text.alias("text")).mapInArrow(giving_back(pieces), columns)
    return (cut.withColumn("group", F.pmod(F.xxhash64(id_column, "piece"), F.lit(groups)))
            .groupBy("group").applyInArrow(pack, f"{columns}, sequence_id long, offset long"))
