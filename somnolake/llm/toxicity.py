"""Toxicity scores from a subsequence string-kernel support vector machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.sources.tables import cut_lineage

#: a-z are 1 to 26; letters beyond ASCII count by the last bits of their code.  0 ends a word, 255 is skipped.
CLASS = np.full(256, 255, dtype=np.uint8)
CLASS[[9, 10, 11, 12, 13, 32]] = 0
CLASS[65:91] = CLASS[97:123] = np.arange(1, 27)
CLASS[128:192] = 27 + np.arange(64) % 32
WORD_START = 63

#: Subsequences of four letters are numbered by a hash of this many bits.
BITS = 16
SPAN = 6
DECAY = 0.6
#: Places of the second to fourth letter of a subsequence, counted from the first.
GAPS = [(i, j, k) for k in range(3, SPAN) for j in range(2, k) for i in range(1, j)]
SLICE_BYTES = 2_000_000
LANDMARKS = 256
TOP_WORDS = 3
FEWEST_TEXTS = 3
#: Letters of the shortest words to learn from; with the mark before it, such a word has one subsequence.
SHORTEST = 3
SIGNIFICANT = 5.0
WORDS_AT_ONCE = 1000
#: Near copies agree in over this share of the bins of their sketches.
SKETCH_BINS = 64
ALIKE = 0.2


def slices(raw: bytes) -> Iterator[bytes]:
    """The whole text in parts of bounded size, cut between words."""
    at = 0
    while at < len(raw):
        end = at + SLICE_BYTES
        if end < len(raw):
            end = max(raw.rfind(b" ", at, end), raw.rfind(b"\n", at, end)) + 1 or end
        yield raw[at:end]
        at = end


def letter_runs(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Letters of a text, and where each word starts among them.

    Signs and digits inside a word are skipped, and single letters in a row
    are one word, so ``i.d-i o t`` reads like ``idiot``.  A mark before every
    word tells its start from the same letters inside another word.
    """
    kind = CLASS[np.frombuffer(text, dtype=np.uint8)]
    word = np.cumsum(kind == 0, dtype=np.int32)
    seen = (kind != 0) & (kind != 255)
    letters, word = kind[seen], word[seen]
    if not len(letters):
        return letters, np.zeros(0, dtype=np.int64)
    starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    single = np.diff(np.r_[starts, len(letters)]) == 1
    starts = starts[~np.r_[False, single[1:] & single[:-1]]]
    return np.insert(letters, starts, WORD_START), starts + np.arange(len(starts))


def subsequence_sums(letters: np.ndarray, starts: np.ndarray, weights: np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
    """For every word, the decayed weights of all its subsequences of four letters within SPAN.

    Scaled by the size of the word's own subsequence vector, so long words do
    not score higher than short ones.  ``weights`` has a number or a row of
    numbers for each subsequence; with ``place``, it holds them where that says.
    """
    size = np.diff(np.r_[starts, len(letters)])
    left = np.repeat(np.r_[starts[1:], len(letters)], size) - np.arange(len(letters))
    letter, total = letters.astype(np.uint32), np.zeros((len(letters), *weights.shape[1:]), dtype=np.float32)
    for i, j, k in GAPS:
        n = len(letter) - k
        if n > 0:
            code = ((letter[:n] << 18) | (letter[i : i + n] << 12) | (letter[j : j + n] << 6) | letter[k:]) * np.uint32(2654435761)
            code >>= np.uint32(32 - BITS)
            found = weights[code if place is None else place[code]]
            found *= np.float32(DECAY ** (k + 1))
            found[left[:n] <= k] = 0
            total[:n] += found
    norm = word_norm(size)
    return np.add.reduceat(total, starts, axis=0) / (norm if weights.ndim == 1 else norm[:, None])


def word_norm(size: np.ndarray) -> np.ndarray:
    """Length of the subsequence vector of words of the given sizes; 1 for words without subsequences."""
    squares = sum(np.maximum(size - k, 0) * DECAY ** (2 * k + 2) for *_, k in GAPS)
    return np.sqrt(np.where(squares > 0, squares, 1.0)).astype(np.float32)


def subsequence_vector(word: str) -> np.ndarray:
    """The word's own scaled subsequence vector, entry by entry."""
    letters, vector = [ord(c) - 96 for c in word], np.zeros(1 << BITS, dtype=np.float32)
    for start in range(len(letters)):
        for i, j, k in GAPS:
            if start + k < len(letters):
                a, b, c, d = (letters[start + at] for at in (0, i, j, k))
                code = (((a << 18) | (b << 12) | (c << 6) | d) * 2654435761) & 0xFFFFFFFF
                vector[code >> (32 - BITS)] += DECAY ** (k + 1)
    return vector / word_norm(np.array([len(word)]))


def subsequence_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' subsequence vectors as columns, without the entries that all of them lack, and the numbers of the others."""
    entries, values = [], []
    for word in words:
        vector = subsequence_vector(word)
        entries.append(np.flatnonzero(vector))
        values.append(vector[entries[-1]])
    used = np.unique(np.concatenate(entries))
    table = np.zeros((len(used), len(words)), dtype=np.float32)
    for column, (found, value) in enumerate(zip(entries, values)):
        table[np.searchsorted(used, found), column] = value
    return table, used


def kernel_rows(words: list[str], table: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Products of many words' subsequence vectors with the columns of a table that has the ``used`` entries only."""
    place = np.full(1 << BITS, len(used))
    place[used] = np.arange(len(used))
    table = np.concatenate([table, np.zeros_like(table[:1])])
    rows = np.empty((len(words), table.shape[1]), dtype=np.float32)
    for i in range(0, len(words), WORDS_AT_ONCE):
        part = words[i : i + WORDS_AT_ONCE]
        letters = np.frombuffer("".join(part).encode("latin-1"), dtype=np.uint8) - 96
        rows[i : i + len(part)] = subsequence_sums(letters, np.cumsum([0, *map(len, part[:-1])]), table, place)
    return rows


def word_numbers(letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit number for every word, the same wherever the word stands."""
    size = np.diff(np.r_[starts, len(letters)])
    powers = np.cumprod(np.full(size.max(), 0x9E3779B97F4A7C15, dtype=np.uint64))
    return np.add.reduceat(letters * powers[np.arange(len(letters)) - np.repeat(starts, size)], starts)


@dataclass
class Model:
    """Weights of all subsequences, the learned insults, and what a text's highest values of both add to its log odds.

    The subsequences find insults in spellings that were not learned.  Where
    many insults are built like harmless words, subsequences alone cannot part
    them; the numbers of the learned ones (ascending) and the log odds of each do.
    """

    weights: np.ndarray
    line: np.ndarray
    insults: np.ndarray
    odds: np.ndarray

    def highest(self, text: str | None) -> np.ndarray:
        """The highest word scores of the whole text (-1 for words that it lacks), the highest log odds of its insults (0 without any), and a 1."""
        best, known = np.full(TOP_WORDS, -1.0), 0.0
        for part in slices((text or "").encode("utf-8", "replace")):
            letters, starts = letter_runs(part)
            if len(starts):
                best = np.partition(np.r_[best, subsequence_sums(letters, starts, self.weights)], -TOP_WORDS)[-TOP_WORDS:]
                known = self.odds[np.isin(self.insults, word_numbers(letters, starts))].max(initial=known)
        return np.r_[np.sort(best), known, 1.0]

    def probability(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.highest(text) @ self.line, -50, 50))))


def insult_odds(words: list[str], toxic: pd.Series, clean: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The words' numbers in ascending order, and the log odds that a text with the word is toxic."""
    if not words:
        return np.zeros(0, dtype=np.uint64), np.zeros(0)
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8) - 96
    numbers = word_numbers(letters, np.cumsum([0, *map(len, words[:-1])]))
    order = np.argsort(numbers)
    return numbers[order], np.log((toxic.to_numpy("f8") + 0.5) / (clean.to_numpy("f8") + 0.5))[order]


def words_of(part: bytes) -> list[str]:
    """The words of a part of a text, spelled as the model sees them."""
    letters, starts = letter_runs(part)
    run, at = (letters + 96).tobytes().decode("latin-1"), starts.tolist()
    return [run[a:b] for a, b in zip(at, [*at[1:], len(run)])]


def text_number(whole: bytes) -> int:
    return xxhash.xxh64_intdigest(whole) - (1 << 63)


def sketch(whole: bytes) -> np.ndarray:
    """The smallest hash in each bin of a text's pairs of neighbouring words; 0 in empty bins."""
    pairs = {xxhash.xxh64_intdigest(a + b) for part in slices(whole) for a, b in pairwise(words_of(part))}
    hashes, smallest = np.fromiter(pairs, dtype=np.uint64), np.full(SKETCH_BINS, 1 << 32, dtype=np.uint64)
    np.minimum.at(smallest, (hashes % SKETCH_BINS).astype(int), hashes >> np.uint64(32))
    return np.where(smallest < 1 << 32, smallest % 65535 + 1, 0).astype(np.uint16)


def copy_groups(sketches: np.ndarray) -> np.ndarray:
    """For each text (a row), the number of the first text that it is a near copy of, or its own."""
    bins, filled = np.ascontiguousarray(sketches.T), (sketches > 0).sum(axis=1)
    group = np.full(len(sketches), -1)
    for i in range(len(sketches)):
        if group[i] < 0:
            own = bins[bins[:, i] > 0]
            same = (own == own[:, i : i + 1]).sum(axis=0, dtype=np.uint8)
            group[(group < 0) & (same > ALIKE * np.maximum(filled, filled[i]))] = i
            group[i] = i
    return group


def near_copies(texts: DataFrame) -> DataFrame:
    """(source, copied): the number of every text and of the group of near copies that it is in."""

    @F.pandas_udf("source long, sketch binary")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        whole = [(t or "").encode("utf-8", "replace") for t in texts]
        return pd.DataFrame({"source": [text_number(t) for t in whole], "sketch": [sketch(t).tobytes() for t in whole]})

    found = texts.select(sketches("text").alias("s")).select("s.*").toPandas().drop_duplicates("source").sort_values("source")
    rows = np.frombuffer(b"".join(found["sketch"]), dtype=np.uint16).reshape(-1, SKETCH_BINS)
    groups = pd.DataFrame({"source": found["source"].astype("int64"), "copied": copy_groups(rows).astype("int64")})
    return texts.sparkSession.createDataFrame(groups, "source long, copied long")


def word_contexts(texts: DataFrame) -> DataFrame:
    """(word, context, source, toxic): every word once for each pair of neighbours it has in a text."""

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = set()
            for text, toxic in zip(frame["text"], frame["toxic"]):
                whole = (text or "").encode("utf-8", "replace")
                source = text_number(whole)
                for part in slices(whole):
                    words = ["", *words_of(part), ""]
                    for before, word, after in zip(words, words[1:], words[2:]):
                        if len(word) > SHORTEST:
                            rows.add((word, xxhash.xxh64_intdigest(before + after) - (1 << 63), source, toxic))
            yield pd.DataFrame(list(rows), columns=["word", "context", "source", "toxic"]).astype({"context": "int64", "source": "int64", "toxic": "int32"})

    return texts.select("text", "toxic").mapInPandas(of, "word string, context long, source long, toxic int")


def fit(documents: DataFrame, labels: DataFrame, sample: int = 8000, words: int = 40_000) -> Model:
    """Train on the words of at most ``sample`` documents with a label (doc_id, toxic 0 or 1).

    The sample is drawn from ids alone and broadcast, so no text is shuffled.

    A word found in toxic sentences more often than chance explains is a
    positive example, however rare; of all others the ``words`` most common ones
    are negative.  A word counts once for
    each group of near copies, and where several texts have it between the same
    neighbours, for one of them.  So near copies of a toxic text do not make its
    harmless words look toxic.  Landmarks from both classes span the feature space (Nyström); a
    squared-hinge machine is solved there, then written as one weight for each
    subsequence, which gives the same scores without the landmarks.  The positive
    examples are also kept as whole words, with their odds.
    """
    drawn = documents.select("doc_id").join(labels, "doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
    chosen = documents.join(F.broadcast(drawn), "doc_id").select("text", "toxic")
    first = word_contexts(chosen).groupBy("word", "context").agg(F.min(F.struct("source", "toxic")).alias("first")).select("word", "first.*")
    first = first.join(F.broadcast(near_copies(chosen)), "source").select("word", "copied", "toxic")
    counts = first.distinct().groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    counts = cut_lineage(counts.where(F.col("toxic") + F.col("clean") >= FEWEST_TEXTS))
    total, share = F.col("toxic") + F.col("clean"), counts.agg(F.sum("toxic") / F.sum(F.col("toxic") + F.col("clean"))).first()[0] or 0.0
    excess = (F.col("toxic") - share * total) / F.sqrt(F.greatest(share * (1 - share) * total, F.lit(1e-9)))
    marked = counts.withColumn("positive", (excess > SIGNIFICANT) & (F.col("toxic") > 2 * F.col("clean")))
    common = marked.where("NOT positive").orderBy(F.desc(total), "word").limit(words)
    found = marked.where("positive").unionByName(common).toPandas().sort_values(["toxic", "clean", "word"], ascending=False)
    positive = found["positive"].to_numpy(bool)
    insults = found[positive]
    model = Model(np.zeros(1 << BITS, dtype=np.float32), np.zeros(TOP_WORDS + 2), *insult_odds(insults["word"].tolist(), insults["toxic"], insults["clean"]))
    if positive.any() and not positive.all():
        model.weights = _support_vector_weights(found["word"].tolist(), positive)
    _calibrate(model, chosen)
    return model


def _support_vector_weights(words: list[str], positive: np.ndarray, penalty: float = 1e-6, rounds: int = 12) -> np.ndarray:
    yes, no = np.flatnonzero(positive)[: LANDMARKS // 2], np.flatnonzero(~positive)
    alike = kernel_rows([words[i] for i in no], *subsequence_table([words[i] for i in yes])).max(axis=1)
    marks = [*yes, *no[np.argsort(-alike)[: LANDMARKS - len(yes)]]]
    basis, used = subsequence_table([words[i] for i in marks])
    values, vectors = np.linalg.eigh((basis.T @ basis).astype("f8"))
    keep = values > 1e-4 * values.max()
    table = (basis @ (vectors[:, keep] / np.sqrt(values[keep]))).astype("f4")
    x = kernel_rows(words, table, used)
    y, weight = np.where(positive, 1.0, -1.0), np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum())
    solution = np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        square, target = penalty * np.eye(len(solution)), np.zeros(len(solution))
        for i in range(0, len(x), WORDS_AT_ONCE):
            part, side = np.pad(x[i : i + WORDS_AT_ONCE].astype("f8"), ((0, 0), (0, 1)), constant_values=1), y[i : i + WORDS_AT_ONCE]
            active = side * (part @ solution) < 1
            weighted = part[active] * weight[i : i + WORDS_AT_ONCE][active, None]
            square += weighted.T @ part[active]
            target += weighted.T @ side[active]
        solution = np.linalg.solve(square, target)
    weights = np.zeros(1 << BITS, dtype=np.float32)
    weights[used] = table @ solution[:-1].astype("f4")
    return weights


def _calibrate(model: Model, labelled: DataFrame) -> None:
    """Logistic regression of the labels on the highest word scores, then of what these leave open on the odds."""
    highest = F.pandas_udf(lambda texts: pd.Series([model.highest(t) for t in texts]), "array<double>")
    scores = labelled.select(highest("text").alias("x"), "toxic").toPandas()
    if scores["toxic"].nunique() == 2:
        x, toxic = np.stack(scores["x"]), scores["toxic"].to_numpy("f8")
        model.line = logistic_line(x * (np.arange(x.shape[1]) != TOP_WORDS), toxic)
        model.line[TOP_WORDS:] += logistic_line(x[:, TOP_WORDS:], toxic, x @ model.line)
    else:
        model.line[-1] = 1.0 if scores["toxic"].eq(1).any() else -1.0


def shorter_step(loss: Callable[[np.ndarray], float], start: np.ndarray, goal: np.ndarray) -> np.ndarray:
    """The goal, or a point halfway back and so on, that has a lower loss than the start; the start if none has."""
    most = loss(start) * (1 - 1e-6)
    points = (start + (goal - start) * 0.5**halvings for halvings in range(20))
    return next((point for point in points if loss(point) < most), start)


def logistic_line(x: np.ndarray, y: np.ndarray, given: np.ndarray | float = 0.0) -> np.ndarray:
    def loss(line: np.ndarray) -> float:
        return np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ line + given)).sum() + 5e-3 * line @ line

    line = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ line + given, -30, 30)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(line))
        before, line = line, shorter_step(loss, line, line - np.linalg.solve(slope, x.T @ (p - y) + 1e-2 * line))
        if line is before:
            break
    return line


def held_out(doc_id: str = "doc_id", parts: int = 5):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def learn(documents: DataFrame, labels: DataFrame) -> Model:
    """Model of the labels (0 or 1; others do not count) of the documents that are not held out."""
    known = labels.where("toxic IN (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return fit(documents.select("doc_id", "text").where(~held_out()), known)


def probability(model: Model):
    return F.pandas_udf(lambda texts: pd.Series([model.probability(t) for t in texts], dtype="float64"), "double")


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text for toxicity, learning from the labelled four fifths of the ids.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    NULL, empty and letterless texts get the score of a text without any
    resemblance to an insult.  Rows with a NULL doc_id count as held out.
    """
    score = probability(learn(documents, labels))("text")
    scored = documents.select("doc_id", F.coalesce(held_out(), F.lit(True)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score under 0.5, with all their columns."""
    return documents.where(probability(learn(documents, labels))("text") < 0.5)
