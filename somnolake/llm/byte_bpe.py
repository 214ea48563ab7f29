"""Byte-level BPE encoding of whole corpora: every distinct word once, shared prefixes once."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE vocabularies cut a text into words, as published with them.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space between white space on both sides belongs to one longer run; elsewhere a space starts a word of its own.
LONGER_RUN = re.compile(r"\s \s")
CACHED_STRETCHES = 600_000


def printed_bytes() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if it prints, else the next from U+0100."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBPE:
    """A vocabulary with its merges, read from a ``tokenizers`` JSON file.

    A word's encoding is valid when no merge across a border between two of
    its tokens would have come before the merges that built them.  So the last
    token of a prefix follows from the last tokens of shorter prefixes alone.
    Distinct words in sorted order are the depth-first walk of their trie; each
    step of the walk adds one byte and finds the last token there, once for all
    words that share the prefix.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        of = printed_bytes()
        self.ids = {bytes(of[c] for c in token): i for token, i in file["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.digits = {i: str(i) for i in self.tokens}
        self.longest = max(map(len, self.ids))
        self.rank: dict[tuple[int, int], int] = {}
        built: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = (bytes(of[c] for c in part) for part in (pair if isinstance(pair, list) else pair.split(" ")))
            a, b = self.ids[left], self.ids[right]
            self.rank[a, b] = rank
            built.setdefault(self.ids[left + right], (a, b, rank))
        self.edges = [{i: self._edge(built, i, side) for i in self.ids.values()} for side in (0, 1)]
        self.fits: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def _edge(built: dict, token: int, side: int) -> list[tuple[int, float]]:
        """What stood at one end of the token while it was built, each with the rank of the merge that ended it."""
        found, until = [(token, math.inf)], token
        while until in built:
            part, rank = built[until][side], built[until][2]
            found.append((part, rank))
            until = part
        return found

    def _fit(self, a: int, b: int) -> bool:
        """Whether the two tokens can stand side by side; the merge further left wins between equal ranks."""
        if (known := self.fits.get((a, b))) is None:
            known = self.fits[a, b] = not any(
                (r := self.rank.get((x, y))) is not None and r < x_until and r <= y_until
                for x, x_until in self.edges[1][a]
                for y, y_until in self.edges[0][b]
            )
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, as little-endian 32-bit numbers."""
        found, last, before = {}, [-1], b""
        ids, fits, tokens, longest = self.ids, self.fits, self.tokens, self.longest
        for raw, word in sorted((w.encode(), w) for w in words):
            shared = 0
            for x, y in zip(before, raw):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(raw) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    token = ids.get(raw[start:end])
                    if token is None:
                        continue
                    if start:
                        fit = fits.get((last[start], token))
                        if not (self._fit(last[start], token) if fit is None else fit):
                            continue
                    last.append(token)
                    break
            chain, end = [], len(raw)
            while end:
                chain.append(last[end])
                end -= len(tokens[last[end]])
            chain.reverse()
            found[word] = packed(chain)
            before = raw
        return found

    def encode(self, stretches: Iterable[str]) -> dict[str, bytes]:
        """Ids of stretches of text that no word crosses."""
        if len(self.pieces) + len(self.fits) > 2 * CACHED_STRETCHES:
            self.pieces, self.fits = {}, {}
        cut = {s: WORDS.findall(s) for s in stretches}
        self.pieces |= self.encode_words({w for words in cut.values() for w in words if w not in self.pieces})
        return {s: b"".join(map(self.pieces.__getitem__, words)) for s, words in cut.items()}

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes whole texts, each distinct stretch from one space to the next once.

    ``encode`` maps stretches of text to their packed ids.  Special tokens
    inside a text get their own ids, as the tokenizers library gives them.
    """

    def __init__(self, encode: Callable[[Iterable[str]], dict[str, bytes]], special: dict[str, int]) -> None:
        self.encode, self.special = encode, {t: packed([i]) for t, i in special.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else "(?!)")
        self.after_space: dict[str, bytes] = {}

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        if len(self.after_space) > CACHED_STRETCHES:
            self.after_space = {}
        parts = [[p for p in self.cut.split(t or "")] for t in texts]
        starts, others = set(), set()
        for part in parts:
            for text in part[::2]:
                first, *rest = self._stretches(text)
                starts.add(first)
                others.update(rest)
        known = self.after_space
        new = {" " + s: s for s in others if s not in known}
        known |= {new[s]: ids for s, ids in self.encode(new).items()}
        starts = self.encode(starts)
        for part in parts:
            ids = []
            for i, text in enumerate(part):
                if i % 2:
                    ids.append(self.special[text])
                else:
                    first, *rest = self._stretches(text)
                    ids.append(starts[first])
                    ids += map(known.__getitem__, rest)
            yield b"".join(ids)

    @staticmethod
    def _stretches(text: str) -> list[str]:
        return [text] if LONGER_RUN.search(text) else text.split(" ")


@lru_cache(maxsize=1)
def load(tokenizer: str | None) -> tuple[ByteBPE, TextEncoder]:
    """The vocabulary at a path, by default the byte-level one in the folder that TOKENIZER_DIR names."""
    bpe = ByteBPE(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe, TextEncoder(bpe.encode, bpe.special)


def encode_round_trip(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode every whole text and decode the ids again, returning digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256.  A NULL text is empty and has no tokens.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        (bpe, encoder), rows = load(tokenizer), []
        for raw in encoder.encode_all(texts):
            ids = np.frombuffer(raw, dtype="<u4").tolist()
            digits = ",".join(map(bpe.digits.__getitem__, ids)).encode()
            decoded = bpe.decode(ids).encode()
            rows.append((len(ids), hashlib.sha256(digits).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")
