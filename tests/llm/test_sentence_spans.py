from somnolake.llm.sentence_spans import remove_repeats, sentence_starts
from tests.llm.rows import ODD_TEXTS, documents, prose


def sentences(text):
    starts = [*sentence_starts(text), len(text)]
    return [text[a:b].strip() for a, b in zip(starts, starts[1:])]


def plain_runs(parts):
    """The shortest long enough run from each sentence and up to each, in order."""
    enough = lambda i, j: j - i >= 2 and sum(len(p.encode()) for p in parts[i:j]) >= 80
    n = len(parts)
    after = {(i, next((j for j in range(i + 2, n + 1) if enough(i, j)), 0)) for i in range(n)}
    before = {(next((i for i in range(j - 2, -1, -1) if enough(i, j)), n), j) for j in range(n + 1)}
    return sorted((i, j) for i, j in after | before if i < j)


def plain_removal(texts):
    """All runs of all documents in order, compared one by one."""
    seen, out = set(), []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        parts, gone = sentences(text), set()
        for i, j in plain_runs(parts):
            run = tuple(parts[i:j])
            gone |= set(range(i, j)) if run in seen else set()
            seen.add(run)
        out.append([p for i, p in enumerate(parts) if i not in gone])
    return out


def test_equals_plain_comparison(spark):
    passage = prose(99, 8)
    texts = [*ODD_TEXTS, *(prose(s) for s in range(10)), *(f"{prose(s, 3)} {passage}\n{prose(s + 50, 4)}" for s in range(20, 26))]
    texts += [prose(3), passage.replace(" ", "  "), passage + " " + passage, "A. B. C. D."] * 2
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    want = plain_removal(texts)
    assert len(rows) == len(texts)
    for i, kept in enumerate(want):
        assert (rows[i].text is None) == (kept is None)
        if kept is not None:
            assert [s for s in sentences(rows[i].text) if s] == [s for s in kept if s]
            assert rows[i].removed_sentences == len(sentences(texts[i])) - len(kept)
    first = len(ODD_TEXTS) + 10
    assert passage in rows[first].text and not any(passage[60:200] in rows[i].text for i in range(first + 1, first + 6))


def test_passage_within_one_long_sentence_goes(spark):
    words = [prose(s, 40).replace(".", "").lower().split() for s in range(60)]
    passages = [w[:50] for w in words[:20]]
    texts = [" ".join([*words[20 + i][: 7 + i], *p, *words[40 + i][:30]]) for i, p in enumerate(passages)]
    texts += [" ".join([*words[40 + i][40 : 60 + i], *p, *words[20 + i][60:75]]) for i, p in enumerate(passages)]
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    for i, p in enumerate(passages):
        assert rows[i].text == texts[i]
        assert " ".join(p[20:26]) not in rows[20 + i].text
        assert set(texts[20 + i].split()) - set(p) <= set(rows[20 + i].text.split())


def test_both_ends_of_a_copy_go(spark):
    copy = f"Yes. No. {prose(5, 6)} Then on. The end."
    rows = {r.doc_id: r.text for r in remove_repeats(documents(spark, [copy, copy, f"{prose(6)} {copy} {prose(7)}"])).collect()}
    assert rows == {0: copy, 1: "", 2: f"{prose(6)} {prose(7)}"}


def test_empty_table_null_and_repeated_ids(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    text = prose(1)
    rows = remove_repeats(documents(spark, [text, text, text, None], ids=[1, 1, None, None])).collect()
    assert sorted(str(r.text) for r in rows) == sorted([text, text, text, "None"])
