import corpus_pipeline
from tests.llm.support import make_corpus, collect_doc_ids, random_text

BENCHMARK_ITEM = random_text(30, seed=999)


def write_tables(spark, data_dir, documents, labels, benchmark_items):
    make_corpus(spark, documents).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_injected_rows_and_keeps_clean_rows(spark, tmp_path):
    clean = {doc_id: random_text(150, doc_id) for doc_id in range(40)}
    low_quality = {
        100 + i: random_text(150, 100 + i).replace(" ", " | ") for i in range(20)
    }
    injected = {
        200: clean[0].replace(" ", "\n"),
        201: f"{clean[1]} w1",
        202: f"{random_text(100, seed=300)} {BENCHMARK_ITEM}",
    }
    edge_cases = [
        (300, None),
        (301, ""),
        (2, clean[2]),
        (None, clean[3]),
        (302, random_text(100_000, seed=301)),
    ]
    labels = [
        (doc_id, int(doc_id in clean), None)
        for doc_id in [*range(30), *range(100, 115)]
    ]
    write_tables(
        spark,
        tmp_path,
        [*(clean | low_quality | injected).items(), *edge_cases],
        labels,
        [(1, BENCHMARK_ITEM)],
    )

    mixture_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_doc_ids(mixture_df) == [*clean, 302]
    assert {
        row.doc_id: row.text for row in mixture_df.filter("doc_id < 40").collect()
    } == clean
    assert sorted(mixture_df.columns) == sorted(
        [*make_corpus(spark, []).columns, "source_offset"]
    )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
