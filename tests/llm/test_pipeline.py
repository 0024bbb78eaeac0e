"""The corpus pipeline on a small made-up corpus."""

import corpus_pipeline
from enrollflow.session import fresh_dir
from llm.test_operators import corpus, prose


def test_stages_take_effect_one_after_another(spark):
    root = fresh_dir(spark, "corpus")
    rows = [(i, t, None, "s", None) for i, t in corpus()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    labels = spark.createDataFrame([(10, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{root}/labels.parquet")
    items = spark.createDataFrame([(1, prose(201, 90))], "item_id long, text string")
    items.write.parquet(f"{root}/benchmark.parquet")
    kept, gone = docs, {}
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, root)
        assert kept.columns == docs.columns and 0 < kept.count() <= before, name
        gone[name] = ids(docs) - ids(kept) - set().union(*gone.values())
    # Near copies of text 10 go at one stage, the text with a benchmark item at the next.
    assert gone["near duplicates"] >= {13, *range(20, 26)} and 10 not in set().union(*gone.values())
    assert gone["benchmark decontamination"] == {31}
    assert corpus_pipeline.run(spark, root).count() >= kept.count()
