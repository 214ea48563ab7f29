"""Packing token ids into fixed-length training sequences by first-fit decreasing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.llm import byte_bpe
from somnolake.sources.tables import cut_lineage

END_ID = 0
PIECES_PER_GROUP = 4096


class CapacityTree:
    """Tournament tree over bins: every inner node holds the larger room of its two children."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item in the first bin with room for it; returns the bin and the place in it."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.room[2 * node] < size)
        left = self.room[node]
        self.room[node] = left - size
        bin_number = node - self.leaves
        while node > 1:
            node //= 2
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
        return bin_number, left


def first_fit_decreasing(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of every item; no item may exceed the capacity."""
    tree, bins, offsets = CapacityTree(len(sizes), capacity), np.zeros(len(sizes), "int64"), np.zeros(len(sizes), "int64")
    for i in np.argsort(-np.asarray(sizes), kind="stable").tolist():
        bins[i], left = tree.place(sizes[i])
        offsets[i] = capacity - left
    return bins, offsets


class LibraryEncoder(byte_bpe.TextEncoder):
    """Text encoder whose distinct stretches are encoded by the tiktoken library, each when it first occurs."""

    def __init__(self, bpe: byte_bpe.ByteBPE) -> None:
        library = tiktoken.Encoding("packing", pat_str=byte_bpe.WORDS.pattern, mergeable_ranks=bpe.ids, special_tokens={})
        super().__init__(lambda stretch: byte_bpe.packed(library.encode_ordinary(stretch)), bpe.special)
        self.after_space = AfterSpace(self.encode)

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        known = self.after_space
        for text in texts:
            if len(known) > byte_bpe.CACHED_STRETCHES:
                known.clear()
            ids = []
            for i, part in enumerate(self.cut.split(text or "")):
                if i % 2:
                    ids.append(self.special[part])
                else:
                    stretches = iter(self._stretches(part))
                    ids.append(self.encode(next(stretches)))
                    ids += map(known.__getitem__, stretches)
            yield b"".join(ids)


class AfterSpace(dict):
    """Packed ids of stretches that follow a space, encoded on first use."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, stretch: str) -> bytes:
        ids = self[stretch] = self.encode(" " + stretch)
        return ids


@lru_cache(maxsize=1)
def library_encoder(tokenizer: str | None) -> LibraryEncoder:
    return LibraryEncoder(byte_bpe.load(tokenizer)[0])


def token_pieces(documents: DataFrame, length: int, tokenizer: str | None) -> DataFrame:
    """Cut the ids of each whole text, closed by one end id, every ``length`` ids."""

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = library_encoder(tokenizer), byte_bpe.packed([END_ID])
        for frame in frames:
            rows = []
            for doc_id, ids in zip(frame["doc_id"].tolist(), encoder.encode_all(frame["text"])):
                ids += end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at : at + 4 * length]
                    rows.append((doc_id, at // 4, len(piece) // 4, crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        pieces, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    )


def pack_documents(documents: DataFrame, length: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Long documents are cut; every id lies in exactly one piece.  Pieces are
    dealt to random groups of a few thousand, and each group is packed on its
    own, largest pieces first, each into the first sequence with room.  A group
    leaves about one sequence partly filled, so padding does not depend on the
    size of the corpus.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset.  A NULL or empty text is its end id alone; repeated
    rows are packed as often as they occur.
    """
    pieces = token_pieces(documents, length, tokenizer).withColumn("draw", F.xxhash64(F.monotonically_increasing_id()))
    pieces = cut_lineage(pieces)
    groups = max(1, round(pieces.count() / PIECES_PER_GROUP))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        bins, frame["offset"] = first_fit_decreasing(frame["length"].tolist(), length)
        frame["sequence_id"] = bins * groups + frame["group"]
        return frame

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (
        pieces.withColumn("group", F.pmod("draw", F.lit(groups)))
        .groupBy("group")
        .applyInPandas(lambda f: pack(f)[[c.split()[0] for c in schema.split(", ")]], schema)
    )
