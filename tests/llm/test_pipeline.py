"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.build import create_df, listed, ordered
from tests.llm.corpus import random_words, text_of
from tillbook.storage import materialize

SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, n_words string, score string"
)


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, text and len(text) or 0, "mine", None)
        for doc_id, text in texts
    ]
    create_df(spark, SCHEMA, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer):
    clean_words = {n: random_words(n, 120) for n in range(1, 31)}
    toxic_words = ["zorkface"]
    texts = [(n, text_of(words)) for n, words in clean_words.items()]
    # The toxic near-duplicate has the lower ID, so the clean document is kept only if
    # toxicity filtering runs before deduplication.
    texts += [(-20, text_of(clean_words[1], toxic_words))]
    texts += [
        (-n, text_of(random_words(100 + n, 120), toxic_words)) for n in range(1, 20)
    ]
    texts += [
        (40, None),
        (41, ""),
        (42, "spam " * 200),
        (43, text_of(clean_words[2], ["x"])),
        texts[4],
    ]
    texts += [
        (44, text_of(random_words(44, 90), clean_words[3][:60])),
        (45, text_of(random_words(45, 20_000))),
    ]
    texts += [(None, text_of(random_words(46, 30)))]
    write_tables(spark, tmp_path, texts, [(n, int(n < 0)) for n in range(-19, 31)])

    docs_df, ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.dtypes == create_df(spark, SCHEMA, []).dtypes
        ids_by_stage.append(
            [
                row[0]
                for row in ordered(docs_df, "doc_id")
                if row[0] not in set(clean_words) - {5}
            ]
        )
    assert ids_by_stage == [
        [None, 5, 5, 40, 41, 42, 43, 44, 45],
        [None, 5, 5, 43, 44, 45],
        *[[None, 5, 44, 45]] * 2,
    ]
    unique_text = text_of(random_words(44, 90))
    assert listed(docs_df.filter("doc_id = 44")) == [
        (44, unique_text, None, len(unique_text), "mine", None)
    ]

    token_counts_df = (
        pack(spark, docs_df, str(tmp_path)).groupBy("doc_id").agg(F.sum("length"))
    )
    final_docs = ordered(docs_df, "doc_id", "text")
    assert len(final_docs) == len(clean_words) + 3
    assert ordered(token_counts_df) == [
        (n, len(tokenizer.encode(text).ids) + 1) for n, text in final_docs
    ]


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
