"""Packing of documents into training windows of several context sizes.

Documents are routed to tiers of power-of-two context sizes.  Every tier
packs its own documents into windows; what stays open in a long window is
filled with whole documents of shorter tiers where they fit, and with a cut
of one where they don't, so windows leave no padding.  Windows of one tier
are numbered into step groups that hold the same number of tokens each.

Each task packs the documents that it reads: nothing is shuffled, and the only
windows shorter than their tier are those of a task's last few documents,
which end in windows of smaller powers of two.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_bytes
from .tokens import read_tokenizer, worker_encoder

TIERS = (512, 1024, 2048, 4096)
BLOCK_TOKENS = 1 << 21  # tokens that a task holds before it packs them
STEP_TOKENS = 1 << 15  # tokens of a full step group, whatever its tier
PIECES = ("doc_id long, start long, length long, doc_tokens long, window long, step_group long, "
          "sequence_id long, offset long, ids binary")


class Packer:
    """Packs (length, document, start) pieces of one task; ``emit`` gets each window's pieces."""

    def __init__(self, tiers: tuple[int, ...], emit):
        self.tiers, self.emit, self.waiting = tuple(sorted(tiers)), emit, []

    def add(self, document, length: int) -> None:
        """Cut whole longest windows from a document; the rest waits in its tier."""
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            self.emit(longest, [(longest, document, start)])
            start += longest
        if length > start:
            insort(self.waiting, (length - start, document, start))

    def pack(self, last: bool = False) -> None:
        """Fill windows from the longest tier down; pieces that fill no window wait for more."""
        for i in range(len(self.tiers) - 1, -1, -1):
            size, shorter = self.tiers[i], self.tiers[i - 1] if i else 0
            while self.waiting and self.waiting[-1][0] > shorter and self._total() >= size:
                self._fill(size)
        if last:
            size = self.tiers[-1]
            while self.waiting:
                while size > self._total():
                    size //= 2
                self._fill(size)

    def _total(self) -> int:
        """Tokens waiting, counted only as far as the longest window."""
        total = 0
        for length, _, _ in reversed(self.waiting):
            total += length
            if total >= self.tiers[-1]:
                break
        return total

    def _fill(self, size: int) -> None:
        window, gap = [], size
        while gap:
            fits = bisect_right(self.waiting, gap, key=lambda p: p[0])
            if fits:
                piece = self.waiting.pop(fits - 1)
            else:
                length, document, start = self.waiting.pop(0)
                piece = (gap, document, start)
                insort(self.waiting, (length - gap, document, start + gap))
            window.append(piece)
            gap -= piece[0]
        self.emit(size, window)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2,
                   tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """The pieces of all documents, each at its place in a training window.

    A document's tokens are the tokenizer's ids of its whole text (NULL:
    empty) and then ``end_id``; every one lies in exactly one piece.  Columns:
    doc_id, start (in the document), length, doc_tokens, window (context
    size), step_group, sequence_id, offset (in the window, without gaps) and
    ids (little-endian unsigned 32-bit).  Repeated rows are packed as
    documents of their own; other columns are ignored.
    """
    spec = read_tokenizer(tokenizer_path)
    schema = PIECES.replace("doc_id long", f"doc_id {docs.select('doc_id').schema[0].dataType.simpleString()}")
    names = [c.split()[0] for c in schema.split(", ")]

    def run(stream):
        encoder, end = worker_encoder(spec), int(end_id).to_bytes(4, "little")
        task = TaskContext.get().partitionId() << 33
        tokens, doc_ids, rows, steps, made = {}, {}, [], {}, 0

        def emit(size, pieces):
            nonlocal made
            at, full = 0, steps.get(size, 0)
            steps[size] = full + 1
            group = task + ((full * size // STEP_TOKENS) << 13) + size
            for length, doc, start in pieces:
                ids = tokens[doc]
                rows.append((doc_ids[doc], start, length, len(ids) // 4, size, group, task + made, at,
                             ids[4 * start:4 * (start + length)]))
                at += length
            made += 1

        packer, held, number = Packer(tiers, emit), 0, 0

        def packed(last=False):
            nonlocal held
            packer.pack(last)
            waiting = {doc for _, doc, _ in packer.waiting}
            for doc in [d for d in tokens if d not in waiting]:
                del tokens[doc], doc_ids[doc]
            held = 0
            columns = list(zip(*rows)) or [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=names)

        types = None
        for batch in stream:
            types = types or [batch.column(0).type] + [pa.int64()] * 7 + [pa.binary()]
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.ids(text.as_py()) + end
                tokens[number], doc_ids[number] = ids, doc_id.as_py()
                packer.add(number, len(ids) // 4)
                number, held = number + 1, held + len(ids) // 4
                if held >= BLOCK_TOKENS:
                    yield packed()
        if types:
            yield packed(last=True)

    return docs.select("doc_id", text_bytes().alias("_text")).mapInArrow(run, schema)
