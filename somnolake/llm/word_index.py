"""Passages of benchmark items in training documents, from a positional inverted index."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.sources.tables import lake_root

#: ASCII characters other than digits and small letters; all others belong to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: One text of the index: the id and a digest of the text, so rows that repeat an id stay apart.
TEXT = ["doc", "digest"]
SMALL_BYTES = 8_000_000
MATCH = ["phrase", *TEXT, "start"]


def word_parts(text: Column) -> Column:
    """The words of a text, A-Z in lower case; before the first and after the last may stand an empty one."""
    return F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BETWEEN_WORDS)


def stored(rows: DataFrame) -> DataFrame:
    """Write rows below the shared folder and read them back.

    Later steps start from the files, also when executors are lost.
    """
    folder = f"{lake_root(rows.sparkSession)}/word-index-{uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def handy(rows: DataFrame) -> DataFrame:
    """Rows to join the postings with: sent to every executor if measured to be small, else left to a shuffle."""
    rows = stored(rows)
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in rows.columns), F.lit(0))
    return F.broadcast(rows) if (rows.agg(F.sum(size)).first()[0] or 0) <= SMALL_BYTES else rows


def store_postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """Write where each word of ``terms`` (term) stands in every document, sorted by word in each file.

    Returns the stored rows: term, doc, digest and ``at``, the word's place.
    The row with place 0 exists for every document, with a NULL term if no
    wanted word stands there; it alone carries doc_id and n_words.
    """
    parts = word_parts(F.coalesce("text", F.lit("")))
    texts = documents.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"), F.xxhash64("text").alias("digest"), parts.alias("parts"))
    size, last = F.size("parts"), F.element_at("parts", -1)
    n_words = size - (F.get("parts", F.lit(0)) == "").cast("int") - ((size > 1) & (last == "")).cast("int")
    placed = texts.select("*", n_words.cast("long").alias("n_words"), F.posexplode("parts").alias("at", "part")).drop("parts")
    first = F.col("at") == 0
    postings = (
        placed.join(terms.select("term"), F.col("part") == F.col("term"), "left")
        .where(F.col("term").isNotNull() | first)
        .select("term", *TEXT, "at", F.when(first, F.col("doc_id")).alias("doc_id"), F.when(first, F.col("n_words")).alias("n_words"))
    )
    return stored(postings.sortWithinPartitions("term"))


def count_terms(postings: DataFrame) -> DataFrame:
    """Number of postings of every word that occurs: term, count."""
    return stored(postings.where("term IS NOT NULL").groupBy("term").agg(F.count(F.lit(1)).alias("count")))


def rarest_first(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Phrases (phrase, words) whose words all occur, with ``places``: (count, offset, term), rarest first."""
    places = phrases.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term")).join(counts, "term")
    ranked = places.groupBy("phrase", "size").agg(F.array_sort(F.collect_list(F.struct("count", "offset", "term"))).alias("places"))
    return stored(ranked.where(F.size("places") == F.col("size")).drop("size"))


def lists_of(wanted: DataFrame, postings: DataFrame) -> DataFrame:
    """The postings of the words in ``wanted`` (term)."""
    return postings.join(handy(wanted.select("term").distinct()), "term", "left_semi").select("term", *TEXT, "at")


def phrase_matches(phrases: DataFrame, postings: DataFrame, counts: DataFrame) -> DataFrame:
    """Every place where a phrase (phrase, words) stands word for word: phrase, doc, digest, start.

    The list of a phrase's rarest word, moved back by its offset, gives the
    possible starts.  The list of the second rarest thins them, and what is
    left is held against the lists of all other words in those texts.
    """
    ranked = rarest_first(phrases, counts)
    rarest, second = (F.get("places", F.lit(rank)) for rank in (0, 1))
    seeds = ranked.select("phrase", rarest["term"].alias("term"), rarest["offset"].alias("offset"), second["term"].alias("next"), second["offset"].alias("ahead"))
    starts = postings.join(handy(seeds), "term").withColumn("start", F.col("at") - F.col("offset")).where("start >= 0")
    starts = starts.select(*MATCH, F.col("next").alias("term"), (F.col("start") + F.col("ahead")).alias("at"))
    paired = starts.where("term IS NOT NULL").join(lists_of(seeds.select(F.col("next").alias("term")), postings), ["term", *TEXT, "at"], "left_semi")
    likely = stored(paired.unionByName(starts.where("term IS NULL")).select(*MATCH).distinct())

    others = ranked.select("phrase", F.slice("places", 3, F.greatest(F.size("places"), F.lit(1))).alias("others"))
    texts = postings.join(handy(likely.select(*TEXT).distinct()), TEXT, "left_semi").select("term", *TEXT, "at")
    likely = likely.join(others, "phrase").withColumn("size", F.size("others"))
    wanted = likely.select(*MATCH, "size", F.explode("others").alias("place"))
    wanted = wanted.select(*MATCH, "size", F.col("place.term").alias("term"), (F.col("start") + F.col("place.offset")).alias("at"))
    seen = wanted.join(texts, ["term", *TEXT, "at"], "left_semi").groupBy(*MATCH, "size").agg(F.count(F.lit(1)).alias("seen"))
    return likely.where("size = 0").select(*MATCH).unionByName(seen.where("seen = size").select(*MATCH))


def proximity_matches(phrases: DataFrame, postings: DataFrame, counts: DataFrame, reach: int) -> DataFrame:
    """Texts where all of a phrase's words, in any order, stand within ``reach`` words of its rarest: phrase, doc, digest.

    Stretches of ``reach`` words are part of the join key, so a word that is
    frequent in a long text meets its neighbours only.
    """
    ranked = rarest_first(phrases.select("phrase", F.array_distinct("words").alias("words")), counts)
    others = F.transform(F.slice("places", 2, F.size("places")), lambda p: p["term"])
    seeds = ranked.select("phrase", F.get("places", F.lit(0))["term"].alias("term"), others.alias("others"))
    anchors = stored(postings.join(handy(seeds), "term").select("phrase", *TEXT, F.col("at").alias("anchor"), "others"))
    wanted = anchors.select("phrase", *TEXT, "anchor", F.size("others").alias("size"), F.explode("others").alias("term"))
    near = F.floor(F.col("anchor") / reach)
    wanted = wanted.withColumn("stretch", F.explode(F.sequence(near - 1, near + 1)))
    lists = lists_of(ranked.select(F.explode("places.term").alias("term")), postings).withColumn("stretch", F.floor(F.col("at") / reach))
    close = wanted.join(lists, ["term", *TEXT, "stretch"]).where(F.abs(F.col("at") - F.col("anchor")) <= reach)
    full = close.groupBy("phrase", *TEXT, "anchor", "size").agg(F.size(F.collect_set("term")).alias("seen")).where("seen = size")
    alone = anchors.where(F.size("others") == 0)
    return full.select("phrase", *TEXT).unionByName(alone.select("phrase", *TEXT)).distinct()


def covered_words(matches: DataFrame) -> DataFrame:
    """Number of words of each text inside any match (start, size)."""
    earlier = Window.partitionBy(*TEXT).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.select(*TEXT, "start", (F.col("start") + F.col("size")).alias("end")).distinct()
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return spans.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy(*TEXT).agg(F.sum("fresh").cast("long").alias("n_hit"))


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = 10, rare_words: int = 5, reach: int = 50) -> DataFrame:
    """Find benchmark items (item_id, text) in documents by runs of ``window`` words.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased.  An item shorter than a window is one as a whole; one without
    words is never found.

    Returns for each document doc_id, n_words, n_hit (words inside a window
    that occurs), n_items and items_sha256 (items with such windows, by their
    ids sorted as text), contaminated, and n_near: items whose ``rare_words``
    rarest words stand within ``reach`` words of each other, as in reworded
    copies.  A NULL text has no words.  Repeated rows are repeated; a repeated
    item_id counts once and a NULL one not at all.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.array_remove(word_parts(F.col("text")), "").alias("words"))
    items = stored(items.where("item IS NOT NULL AND size(words) > 0").distinct())
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = items.select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, window))).alias("words"))
    phrases = stored(windows.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("phrase", F.monotonically_increasing_id()))
    postings = store_postings(documents, stored(items.select(F.explode("words").alias("term")).distinct()))
    counts = count_terms(postings)

    matches = phrase_matches(phrases, postings, counts).join(phrases.select("phrase", F.size("words").alias("size"), "items"), "phrase")
    matches = stored(matches)
    found = matches.select(*TEXT, "phrase", "items").dropDuplicates([*TEXT, "phrase"]).select(*TEXT, F.explode("items").alias("item"))
    found = found.groupBy(*TEXT).agg(F.array_sort(F.collect_set("item")).alias("items"))

    rare = items.select(F.col("item").alias("phrase"), F.explode("words").alias("term")).join(counts, "term", "left")
    rare = rare.groupBy("phrase").agg(F.array_sort(F.collect_set(F.struct(F.coalesce("count", F.lit(0)), "term"))).alias("words"))
    rare = rare.select("phrase", F.slice(F.col("words.term"), 1, rare_words).alias("words"))
    near = proximity_matches(rare, postings, counts, reach).groupBy(*TEXT).agg(F.count(F.lit(1)).alias("n_near"))

    texts = postings.where("at = 0").select("doc_id", *TEXT, "n_words")
    joined = texts.join(covered_words(matches), TEXT, "left").join(found, TEXT, "left").join(near, TEXT, "left")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
    )
