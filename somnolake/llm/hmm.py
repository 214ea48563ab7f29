"""Hidden Markov language model over word classes, trained with Baum-Welch across partitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.sources.tables import lake_root

#: No word holds white space, so a line feed can stand for the end of a text.
END = b"\n"
STATES = 8
CLASSES = 2048
ROUNDS = 3
WINDOW = 256
TOKENS_AT_ONCE = 250_000
BLOCK_TOKENS = 1_000_000
SMOOTHING = 0.1

BLOCKS = pa.schema({
    "block": pa.int64(), "doc_id": pa.list_(pa.int64()), "held_out": pa.list_(pa.bool_()), "size": pa.list_(pa.int32()),
    "tokens": pa.binary(), "word": pa.list_(pa.int64()), "class": pa.list_(pa.int32()), "n": pa.list_(pa.int64()),
})
BLOCK_COLUMNS = "block long, doc_id array<long>, held_out array<boolean>, size array<int>, tokens binary, word array<long>, class array<int>, n array<long>"
SCORES = pa.schema({
    "doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
    "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64(),
})
SCORE_COLUMNS = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z lower-cased, then the end mark."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def word_class(word: bytes) -> int:
    """Class 0 is the end; short words have classes of their own, longer ones share one by their ending."""
    return 0 if word == END else 1 + crc32(word if len(word) <= 4 else b" " + word[-3:]) % (CLASSES - 1)


def word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


@dataclass
class HMM:
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray

    @classmethod
    def around(cls, classes: np.ndarray) -> HMM:
        """States that tend to last, each near the overall class frequencies."""
        noise = np.random.default_rng(0).uniform(0.5, 1.5, (STATES, CLASSES))
        emit = noise * (classes + SMOOTHING)
        step = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), step, emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> HMM:
        """Next round's parameters from the expected counts of all partitions."""
        start, step, emit = np.split(counts + SMOOTHING / CLASSES, [STATES, STATES + STATES**2])
        step, emit = step.reshape(STATES, STATES), emit.reshape(STATES, CLASSES)
        return cls(start / start.sum(), step / step.sum(axis=1, keepdims=True), emit / emit.sum(axis=1, keepdims=True))

    def _forward(self, classes: np.ndarray, alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled forward recursion over sequences laid out position by position (see ``by_position``)."""
        alpha, scale = self.emit[:, classes], np.empty(len(classes))
        before, at, onward = 0, 0, self.step.T.copy()
        for n in alive.tolist():
            here = alpha[:, at : at + n]
            here *= onward @ alpha[:, before : before + n] if at else self.start[:, None]
            here /= np.sum(here, axis=0, out=scale[at : at + n])
            before, at = at, at + n
        return alpha, scale

    def forward(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log likelihood of each class sequence."""
        sizes = np.array([len(t) for t in texts])
        place, alive = by_position(sizes)
        classes = np.empty(len(place), dtype=np.int32)
        classes[place] = np.concatenate(texts)
        _, scale = self._forward(classes, alive)
        return np.add.reduceat(np.log(scale)[place], np.cumsum(sizes) - sizes)

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Forward-backward over class sequences: starts, steps and emissions in one array."""
        place, alive = by_position(np.array([len(t) for t in texts]))
        classes = np.empty(len(place), dtype=np.int32)
        classes[place] = np.concatenate(texts)
        alpha, scale = self._forward(classes, alive)
        onward, beta, steps = self.emit[:, classes] / scale, np.ones_like(alpha), np.zeros((STATES, STATES))
        at = len(classes)
        for n, earlier in zip(alive[:0:-1].tolist(), alive[-2::-1].tolist()):
            at -= n
            here = onward[:, at : at + n]
            here *= beta[:, at : at + n]
            steps += alpha[:, at - earlier : at - earlier + n] @ here.T
            beta[:, at - earlier : at - earlier + n] = self.step @ here
        alpha *= beta
        emissions = [np.bincount(classes, weights=share, minlength=CLASSES) for share in alpha]
        return np.concatenate([alpha[:, : alive[0]].sum(axis=1), (steps * self.step).ravel(), *emissions])


def by_position(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each token goes when all first tokens come first, then all second ones, longest sequence first.

    Also returns how many sequences reach each position.
    """
    rank = np.empty(len(sizes), dtype=np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    alive = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
    position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return (np.cumsum(alive) - alive)[position] + np.repeat(rank, sizes), alive


def numbered_blocks(documents: DataFrame) -> DataFrame:
    """Split every text into words once: blocks of documents, each with its own numbered vocabulary.

    ``documents`` has doc_id, text and held_out.  A block ends with the
    document that brings it to BLOCK_TOKENS tokens.  ``tokens`` are places in
    the block's ``word``, ``class`` and ``n`` (count in its training texts).
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)

        def block(place: dict[bytes, int], rows: list[tuple]) -> pa.RecordBatch:
            ids, held, texts = zip(*rows)
            sizes, tokens = [len(t) for t in texts], np.concatenate(texts)
            n = np.bincount(tokens[np.repeat(~np.array(held), sizes)], minlength=len(place))
            columns = [next(number), ids, held, sizes, tokens.astype(token_type(len(place))).tobytes(), list(map(word_key, place)), list(map(word_class, place)), n]
            return pa.RecordBatch.from_arrays([pa.array([c], field.type) for c, field in zip(columns, BLOCKS)], schema=BLOCKS)

        place, rows, size = defaultdict(count().__next__), [], 0
        for batch in batches:
            for doc_id, text, held in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "held_out"))):
                words = words_of(text)
                rows.append((doc_id, held, np.fromiter(map(place.__getitem__, words), dtype=np.int32, count=len(words))))
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield block(place, rows)
                    place, rows, size = defaultdict(count().__next__), [], 0
        if rows:
            yield block(place, rows)

    return documents.select("doc_id", "text", "held_out").mapInArrow(blocks, BLOCK_COLUMNS)


def token_type(words: int) -> type:
    """Smallest type that numbers so many words."""
    return np.uint16 if words <= 1 << 16 else np.uint32


def block_tokens(block: dict) -> list[np.ndarray]:
    """A block's documents as places in its vocabulary."""
    tokens = np.frombuffer(block["tokens"], dtype=token_type(len(block["class"])))
    return np.split(tokens, np.cumsum(block["size"])[:-1])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one; lists are numpy arrays, or plain lists if they hold NULLs, and empty if they are NULL."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield {name: list_values(x) if isinstance(x, pa.ListScalar) else x.as_py() for name, x in row.items()}


def list_values(found: pa.ListScalar) -> np.ndarray | list:
    if not found.is_valid:
        return np.zeros(0, dtype=np.int64)
    return found.values.to_pylist() if found.values.null_count else found.values.to_numpy(zero_copy_only=False)


def batches_of(texts: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Runs of sequences with about TOKENS_AT_ONCE tokens in all."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= TOKENS_AT_ONCE:
            yield run
            run, size = [], 0
    if run:
        yield run


def train(blocks: DataFrame, classes: np.ndarray) -> HMM:
    """Baum-Welch over windows of all training texts; only sums over all partitions reach the driver."""
    model = HMM.around(classes)
    for _ in range(ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], model: HMM = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES**2 + STATES * CLASSES)
            for block in rows_of(batches):
                classes = block["class"]
                texts = [classes[t] for t, held in zip(block_tokens(block), block["held_out"]) if not held]
                for run in batches_of([t[i : i + WINDOW] for t in texts for i in range(0, len(t), WINDOW)]):
                    total += model.expected_counts(run)
            at = np.flatnonzero(total).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["at", "n"])

        expected = blocks.select("held_out", "size", "tokens", "class").mapInArrow(expect, "at int, n double")
        counts = np.zeros(STATES + STATES**2 + STATES * CLASSES)
        for row in expected.groupBy("at").agg(F.sum("n").alias("n")).collect():
            counts[row["at"]] = row["n"]
        model = HMM.from_counts(counts)
    return model


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probability of every whole text, learned from the nine tenths of the ids not held out.

    A word's probability is that of its class, from the hidden Markov model,
    times its smoothed share of the class.  Texts are split into words once and
    stored as numbered blocks.  Word counts cover all training texts and stay
    distributed: a block knows the count of words that no other block has, and
    asks once for each of the others.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a
    smoothed unigram model) and score.  NULL and empty texts are their end mark
    alone; rows with a NULL doc_id count as held out.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    spark, folder = documents.sparkSession, f"{lake_root(documents.sparkSession)}/word-blocks-{uuid4().hex}"
    numbered_blocks(documents.select("doc_id", "text", held.alias("held_out"))).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")

    asked = blocks.select("block", F.posexplode(F.arrays_zip("word", "class", "n")).alias("place", "of")).select("block", "place", "of.*")
    in_training = F.count_if(F.col("n") > 0)
    by_word = asked.groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("c"), in_training.alias("blocks"), F.count(F.lit(1)).alias("asking"))
    by_word.where("asking > 1 AND c > 0").drop("asking").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in asked.groupBy("class").agg(F.sum("n").alias("tokens"), in_training.alias("words")).collect():
        tokens[row["class"]], distinct[row["class"]] = row["tokens"], row["words"]
    for row in shared.groupBy("class").agg(F.sum(F.col("blocks") - 1).alias("repeated")).collect():
        distinct[row["class"]] -= row["repeated"]
    total, known_words = int(tokens.sum()), int(distinct.sum())
    model = train(blocks, tokens)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rows_of(batches):
            k, texts = block["class"], block_tokens(block)
            c = block["n"].astype("f8")
            c[block["places"]] = block["counts"]
            base = np.log10((c + SMOOTHING) / (total + SMOOTHING * (known_words + 1)))
            within = np.log10((c + SMOOTHING) / (tokens[k] + SMOOTHING * (distinct[k] + 1)))
            found = model.forward([k[t] for t in texts]) / np.log(10)
            columns = [
                block["doc_id"], block["held_out"], block["size"], [np.count_nonzero(c[t]) for t in texts],
                [total] * len(texts), [base[t].sum() for t in texts], found + [within[t].sum() for t in texts],
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, SCORES)], schema=SCORES)

    known = asked.select("block", "place", "word").join(shared.select("word", "c"), "word").groupBy("block").agg(F.collect_list(F.struct("place", "c")).alias("known"))
    answered = blocks.select("block", "doc_id", "held_out", "size", "tokens", "class", "n").join(known, "block", "left")
    return answered.select("*", F.col("known.place").alias("places"), F.col("known.c").alias("counts")).drop("block", "known").mapInArrow(score, SCORE_COLUMNS)
