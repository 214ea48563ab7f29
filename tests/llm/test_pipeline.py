import corpus_pipeline

from .rows import ODD_TEXTS, documents, prose


def test_stages_keep_columns_and_shrink_the_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == first.columns and 0 < after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_take_odd_texts_and_repeated_rows(spark, data_root):
    folder, first_id = f"{data_root}/sf0.001", 10**9
    texts = [*ODD_TEXTS, prose(1), prose(1) + " " + prose(2)]
    ids = range(first_id, first_id + len(texts))
    odd = documents(spark, texts, ids)
    docs = spark.read.parquet(f"{folder}/documents.parquet").unionByName(odd.union(odd), allowMissingColumns=True)
    columns = docs.columns

    def kept(rows):
        return sorted((r.doc_id, r.text) for r in rows.where(f"doc_id >= {first_id}").select("doc_id", "text").collect())

    (_, toxic), (_, near), (_, passages), (_, pack) = corpus_pipeline.STAGES
    docs = toxic(spark, docs, folder).cache()
    assert [r.doc_id for r in docs.where(f"doc_id >= {first_id}").sort("doc_id").collect()] == sorted([*ids, *ids])
    docs = near(spark, docs, folder).cache()
    # The three texts without words are one group, the two equal ones another.
    one_each = [i for i in ids if i - first_id not in (1, 2, ODD_TEXTS.index("same") + 1)]
    assert [i for i, _ in kept(docs)] == one_each
    docs = passages(spark, docs, folder).cache()
    after = dict(kept(docs))
    assert list(after) == one_each and after[first_id] is None
    assert after[ids[-2]] == prose(1) and prose(2) in after[ids[-1]] and prose(1) not in after[ids[-1]]
    assert docs.columns == columns
    assert {r.doc_id for r in pack(spark, docs, folder).where(f"doc_id >= {first_id}").collect()} == set(one_each)


def test_stages_take_a_table_without_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
