"""Packing tokenised documents into sequences of fixed length with bounded-space best fit.

Each partition keeps a fixed number of open sequences. A piece goes into the
one that it fills best; when it fits none, the fullest is closed. What is still
open at a partition's end is merged with that of other partitions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handlog.llm.arrow import pieces
from handlog.plans.staging import stored

#: A fullest sequence with at least this much room is filled with the head of the piece that did not fit.
WORTH_A_CUT = 16
OPEN = 64
#: So many partitions merge their open sequences in one task.
MERGED = 64
END = 1
KNOWN_WORDS = 200_000
#: How byte-level BPE splits texts before it merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = re.compile(r" (?=\S)")
#: White space as Unicode defines it, in runs that would overflow the splitter's stack.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class Words:
    """Token ids of texts, as little-endian 32-bit numbers, with a memory of frequent words.

    `tokenizer` is the JSON text of a byte-level BPE tokenizer that splits texts
    by the usual pattern. Its merges are handed to tiktoken, which gives the same
    ids several times faster. Text that looks like a special token is ordinary.

    A new word starts at every space before a visible character, so what stands
    between two such spaces has the same ids in any text.
    """

    def __init__(self, tokenizer: str):
        import tiktoken

        model = json.loads(tokenizer)["model"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        tokens = [*_byte_letters(), *("".join(m) for m in merges)]
        values = {letter: value for value, letter in enumerate(_byte_letters())}
        ranks = {bytes(values[x] for x in token): rank for rank, token in enumerate(tokens)}
        self.ids = [model["vocab"][token].to_bytes(4, "little") for token in tokens]
        encoding = lambda name, split: tiktoken.Encoding(name, pat_str=split, mergeable_ranks=ranks, special_tokens={})
        self.encode_word = encoding("words", SPLIT).encode_ordinary
        self.encode_space = encoding("space", r"\s+").encode_ordinary
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [_SPACE.split(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known, self.before = {}, self.known
        for word in set().union(*split):
            if word not in self.known:
                self.known[word] = self.before.get(word) or self._ids(f" {word}")
        look = self.known.__getitem__
        return [self._ids(words[0]) + b"".join(map(look, words[1:])) for words in split]

    def _ids(self, text: str) -> bytes:
        ranks, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last white space before a word is split off.
            end = run.end() - (run.end() < len(text))
            ranks += self.encode_word(text[done : run.start()]) + self.encode_space(text[run.start() : end])
            done = end
        ranks += self.encode_word(text[done:] if done else text)
        return b"".join([self.ids[rank] for rank in ranks])


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Packer:
    """Open sequences of one partition. A piece is (document, start, ids, document's tokens)."""

    def __init__(self, length: int):
        self.length, self.open, self.closed = length, [], []

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids) >= self.length:
            self.closed.append([(doc, start, ids[: self.length], total)])
            start, ids = start + self.length, ids[self.length :]
        while len(ids):
            room = [self.length - used for used, _ in self.open]
            fitting = [(r, i) for i, r in enumerate(room) if r >= len(ids)]
            if fitting:
                place, taken = min(fitting)[1], len(ids)
            elif len(self.open) < OPEN:
                self.open.append((0, []))
                place, taken = len(self.open) - 1, len(ids)
            else:
                taken, place = min((r, i) for i, r in enumerate(room))
                taken = taken if taken >= WORTH_A_CUT else 0
            used, inside = self.open[place]
            if taken:
                inside.append((doc, start, ids[:taken], total))
            self.open[place] = (used + taken, inside)
            if taken < len(ids) or used + taken == self.length:
                self.closed.append(self.open.pop(place)[1])
            start, ids = start + taken, ids[taken:]

    def finish(self) -> None:
        """Close everything: what is open is cut to fill whole sequences, and one may stay short."""
        left, self.open = [p for _, inside in sorted(self.open, key=lambda x: -x[0]) for p in inside], []
        inside, used = [], 0
        for doc, start, ids, total in left:
            while len(ids):
                taken = min(len(ids), self.length - used)
                inside.append((doc, start, ids[:taken], total))
                start, ids, used = start + taken, ids[taken:], used + taken
                if used == self.length:
                    self.closed.append(inside)
                    inside, used = [], 0
        if inside:
            self.closed.append(inside)


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence, and its token ids.

    `tokenizer` is the JSON text of a byte-level BPE tokenizer. Every document's
    ids are followed by the id 1; a NULL or empty text is that id alone. Columns:
    the document's id, start (its ids before the piece), length, ids (32-bit
    little-endian), doc_tokens, sequence_id and offset (place in the sequence).
    Each id lies in exactly one piece, and every sequence is full but for gaps of
    under 16 ids and one short sequence for each 64 partitions. Repeated rows are
    packed as often as they occur. Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    schema = f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        words, packer, done = Words(shared.value), Packer(length), 0
        for batch in batches:
            for piece in pieces(batch, "text", 1 << 20):
                texts = [t or "" for t in piece.column("text").to_pylist()]
                for doc, ids in zip(piece.column("id").to_pylist(), words.encode(texts)):
                    ids = np.append(np.frombuffer(ids, dtype="<u4"), np.uint32(END))
                    packer.add(doc, 0, ids, len(ids))
                closed, packer.closed = packer.closed, []
                yield _rows(closed, partition << 32 | done, piece.schema.field("id").type)
                done += len(closed)
        open_ones = [inside for _, inside in packer.open]
        if open_ones:
            yield _rows(open_ones, None, piece.schema.field("id").type, partition)

    filled = stored(rows.mapInArrow(fill, schema), "sequences")

    def merge(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        packer = Packer(length)
        columns = [table.column(c).to_pylist() for c in ("id", "start", "ids", "doc_tokens")]
        for doc, start, ids, total in sorted(zip(*columns), key=lambda p: (-len(p[2]), repr(p[0]), p[1])):
            packer.add(doc, start, np.frombuffer(ids, dtype="<u4"), total)
        packer.finish()
        batch = _rows(packer.closed, 1 << 62 | key[0].as_py() << 32, table.schema.field("id").type)
        return pa.Table.from_batches([batch])

    left = filled.where("sequence_id < 0").withColumn("merged", F.expr(f"(-1 - sequence_id) div {MERGED}"))
    merged = left.groupBy("merged").applyInArrow(merge, schema)
    return filled.where("sequence_id >= 0").unionByName(merged).withColumnRenamed("id", doc_id)


def _rows(sequences: list[list[tuple]], first: int | None, kind: pa.DataType, partition: int = 0) -> pa.RecordBatch:
    """The pieces as rows; those of open sequences carry minus their partition's number, less one, as sequence."""
    out: list[tuple] = []
    for k, inside in enumerate(sequences):
        offset = 0
        for doc, start, ids, total in inside:
            out.append((doc, start, len(ids), ids.tobytes(), total, -1 - partition if first is None else first + k, offset))
            offset += len(ids)
    columns = list(zip(*out)) or [()] * 7
    kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds)], names=names)
