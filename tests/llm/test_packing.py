import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from somnolake.llm.packing import first_fit_decreasing, library_encoder, pack_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_first_fit(sizes, capacity):
    rooms, bins = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        b = next((b for b, room in enumerate(rooms) if room >= sizes[i]), len(rooms))
        if b == len(rooms):
            rooms.append(capacity)
        rooms[b] -= sizes[i]
        bins[i] = b
    return bins


def test_tree_chooses_the_first_bin_with_room():
    rng = random.Random(2)
    for n in (1, 2, 7, 300):
        sizes = [rng.randint(1, 100) for _ in range(n)]
        assert first_fit_decreasing(sizes, 100)[0].tolist() == plain_first_fit(sizes, 100)


def test_every_id_lies_in_one_piece(spark):
    texts = [*ODD_TEXTS, *(prose(s, 5 + 2 * s) for s in range(60))]
    rows = pack_documents(documents(spark, texts), length=256).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        of_doc[r.doc_id].append(r)
        of_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(of_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in of_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    total = sum(r.length for r in rows)
    assert total >= 0.97 * 256 * (len(of_sequence) - 1)


def test_texts_are_split_and_encoded_one_at_a_time():
    texts = iter([prose(1, 5), prose(2, 5), None])
    encoded = library_encoder(None).encode_all(texts)
    assert next(encoded) and next(texts) == prose(2, 5)
    assert list(encoded) == [b""]


def test_no_rows_and_repeated_rows(spark):
    assert pack_documents(documents(spark, [])).count() == 0
    rows = pack_documents(documents(spark, ["a b", "a b", None], ids=[3, 3, None])).collect()
    assert len(rows) == 3 and len({r.sequence_id for r in rows}) == 1 and len({r.offset for r in rows}) == 3
