"""What packing leaves behind in workers that other steps use after it."""

import pyarrow as pa

from shoplens.llm.packing import pack_documents, word_ids
from shoplens.llm.queries import tokenizer_json


def test_workers_forget_words_after_a_task(spark):
    tokenizer = tokenizer_json()
    docs = spark.range(0, 64, 1, 8).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 50), i -> 'w' || i * id)) AS text")
    packed = pack_documents(docs, tokenizer)
    assert packed.select("doc_id").distinct().count() == 64

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(word_ids(tokenizer))])], ["words"])

    assert {r[0] for r in spark.range(0, 64, 1, 32).mapInArrow(remembered, "words long").collect()} == {0}
