"""The corpus pipeline on a small folder: bad documents go, clean ones come out packed."""

from __future__ import annotations

import corpus_pipeline
from llm.odd_documents import changed, prose, table


def test_only_clean_documents_are_packed(spark, scratch_dir):
    item = prose(900, 30)
    texts = [(n, prose(n, 300)) for n in range(60)]
    texts += [(100, texts[5][1]), (101, changed(prose(7, 300), 1)), (102, f"{prose(70, 50)} {item} {prose(71, 50)}"), (103, None)]
    folder = f"{scratch_dir}/tables"
    table(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(n, 0) for n in range(60)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    # Of equal texts the larger id stays, of near copies the smaller one.
    assert packed == {*range(60), 100, 103} - {5}
