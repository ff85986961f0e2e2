"""The whole corpus pipeline on small made-up tables, some of them empty."""

import random

import corpus_pipeline


def texts(n):
    rng = random.Random(2)
    return [" ".join("".join(rng.choice("aeioubdfglmnprst") for _ in range(rng.randint(2, 7))) for _ in range(30)) for _ in range(n)]


def run(spark, folder, documents, labels, benchmark):
    rows = [(i, text, "en" if i % 2 else None, "s", len(text)) for i, text in enumerate(documents)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_without_labels_and_benchmark_clean_documents_stay(spark, tmp_path):
    out = run(spark, tmp_path, texts(60), [], [])
    kept = {r["doc_id"] for r in out.collect()}
    # Only the mix leaves documents out, about three in ten.
    assert len(kept) > 25 and {"shard", "slot"} <= set(out.columns)


def test_no_documents_give_no_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], [(1, 1, 0)], [(1, "a b c")]).count() == 0
