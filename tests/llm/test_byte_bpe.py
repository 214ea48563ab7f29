import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from somnolake.llm.byte_bpe import encode_round_trip, load
from tests.llm.rows import ODD_TEXTS, documents, prose

LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

# Made up for the test: white-space runs, contractions, special tokens inside a text, damaged characters.
TEXTS = [t or "" for t in ODD_TEXTS] + [
    "  leading", "trailing  ", "a  b   c \n d\n\n e \t\t f\r\n", "it's we'll I'VE o'clock '' 's", "x<|endoftext|> y <|endoftext|><|endoftext|>",
    "1234567890 12,345.67 ²½Ⅷ ٣٤", "\x1c \x1d \x85 \xa0   　x", "aaaaaaa aaaaaaaaaaaaaaaaaaaaa hahahahahaha", "�\x00\x01 é é ñ ß 한국어 ไทย 🏳️‍🌈",
    "==== ---- ____ ........ ::::::", "ID: thnton### anle%%% moron*** ", " ", "\n", " \n", "\n ", "a \n b",
]


def random_texts(n):
    rng = random.Random(4)
    letters = "abcdehinorstu  \n.,'ÀéЖ漢1290-_" + "\t "
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_ids_equal_the_library():
    texts = TEXTS + [prose(s) for s in range(5)] + random_texts(3000)
    want = [e.ids for e in LIBRARY.encode_batch(texts, add_special_tokens=False)]
    bpe, encoder = load(None)
    for text, ids, raw in zip(texts, want, encoder.encode_all(texts)):
        assert np.frombuffer(raw, "<u4").tolist() == ids, repr(text)
        assert bpe.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False) == text


def test_every_vocabulary_token_as_a_word():
    bpe, encoder = load(None)
    words = []
    for raw in bpe.ids:
        try:
            words.append(raw.decode())
        except UnicodeDecodeError:
            pass
    want = LIBRARY.encode_batch(words, add_special_tokens=False)
    for word, raw, library in zip(words, encoder.encode_all(words), want):
        assert np.frombuffer(raw, "<u4").tolist() == library.ids, repr(word)


def test_digests_of_documents(spark):
    rows = {r.doc_id: r for r in encode_round_trip(documents(spark, [*ODD_TEXTS, *TEXTS])).collect()}
    for i, text in enumerate([*ODD_TEXTS, *TEXTS]):
        ids = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_round_trip(documents(spark, [])).count() == 0
