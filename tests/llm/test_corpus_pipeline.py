"""The whole preparation, from raw documents to packed sequences."""

import zlib

import numpy as np

import corpus_pipeline


def test_all_stages_take_effect(spark, table, prose, tmp_path):
    # Made-up documents: copies, a passage of the benchmark, a secret, an insult, odd ids and texts.
    passage, copied = prose(40), prose(80)
    clean = [(i, prose(60)) for i in range(60)]
    rows = [*clean, (100, copied), (101, copied + " more"), (101, copied + " more"), (102, f"{prose(30)} {passage} {prose(9)}"),
            (103, "you idiot, you worthless moron"), (104, f"{prose(20)} mail joe@site.example {prose(20)}"), (105, None), (106, ""), (None, prose(40))]
    table(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    kept = set(packed.doc_id.dropna().astype(int))
    assert kept >= {i for i, _ in clean} | {104} and not kept & {102, 103}
    assert len(kept & {100, 101}) == 1 and len(kept & {105, 106}) == 1 and packed.doc_id.isna().sum() == 1
    assert (packed.groupby("sequence_id").length.sum() <= 2048).all()
    from playmart.llm import jobs, packing
    tokenizer = packing.TextTokenizer(packing.TextTokenizer.vocabulary(jobs.vocabulary_path()))
    redacted = dict(rows)[104].replace("joe@site.example", "[email]")
    ids = np.append(tokenizer([redacted])[0], np.uint32(0)).astype("<u4").tobytes()
    assert zlib.crc32(ids) == zlib.crc32(packed[packed.doc_id == 104].ids.iloc[0])
