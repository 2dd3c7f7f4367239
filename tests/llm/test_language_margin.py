"""Which texts the language filter rejects, with samples from the shop's test documents."""

import random

from pyspark.sql import functions as F

from shoplens.llm.language import keep_known_languages, language_samples
from shoplens.llm.queries import held_out, read_table

# Finnish, which has no sample
UNLEARNED = ("kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki ja "
             "omatunto ja heidän on toimittava toisiaan kohtaan veljeyden hengessä").split()


def test_gibberish_and_unknown_languages_go_and_clean_texts_stay(spark, test_data_dir):
    docs = read_table(spark, f"{test_data_dir}/sf0.01", "documents").select("doc_id", "text")
    labelled = read_table(spark, f"{test_data_dir}/sf0.01", "documents")
    samples = language_samples(labelled.where(~held_out(F.col("doc_id"))))
    clean = docs.where(held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}"))
    assert keep_known_languages(clean, samples).count() >= 0.98 * clean.count()
    pick = random.Random(2)
    # random letters, made up for the test
    odd = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz     ", k=n)) for n in (500, 1000, 3000, 10_000)]
    odd += [" ".join(pick.choices(UNLEARNED, k=n)) for n in (80, 150, 1500)]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    assert keep_known_languages(rows, samples).collect() == []
