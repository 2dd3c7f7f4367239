"""Candidates inside words.  All keys here are made up for the tests."""

import pytest

from shoplens.llm.secrets import find_secrets, made_up_findings, redact_secrets, train_secret_model

A, B = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "Zk3vQ9xT7bLw2RpN8sYd4HgJ6mFc1KtX"


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(made_up_findings(spark))


@pytest.mark.parametrize("text, keys", [
    (f'{{"user":"ann","api_key":"{A}","password":"{B}"}}', {A, B}),
    (f"https://example.org/?token={A}&secret={B}", {A, B}),
    (f"TOKEN={A}", {A}),
    (f'set api_key="{B}"', {B}),
    (f"aws_secret_key_v2={A}", {A}),
    (f"bearer:{B}.{A}.{B[::-1]}", {A, B, B[::-1]}),
    (f'{{"token":"{B}","commit":"{A}"}}', {B}),
])
def test_every_key_of_a_word_is_judged_by_its_own_name(spark, model, text, keys):
    docs = spark.createDataFrame([(1, text, "app/main.py", 0)], "doc_id long, text string, source string, n_chars long")
    assert {r.candidate for r in find_secrets(docs, model).where("is_secret").collect()} == keys
    clean = redact_secrets(docs, model).first().text
    assert not any(key in clean for key in keys) and clean.count("[secret]") == len(keys)


# written by hand, in other forms than the training rows; none was ever in use
REAL = [
    ("password = hunter2secret", "src/app.py"), ("api_key = abcdefghijKLMNOPqrstuvWXyz", "src/app.py"),
    (f"token = {A}", "docs/intro.md"), ("DB_PASSWORD=Tr0ub4dor3x", ".env"), (f"Authorization: Bearer {B}", "notes.txt"),
    ('"client_secret": "q8Zr-71LkWm_0PxTn5"', "config.json"), ("export AWS_SECRET_ACCESS_KEY=8sJfK2mQpL0vXcZ7bN4tRwYhGdEa1uIo", "run.sh"),
    ("passwd: 7Gk2pQ9v", "setup.yml"), ("SECRET_TOKEN = 'c0ffee15badc0de5deadbeef12345678'", "tests/conftest.py"),
    ("login with password B4nanaSplit99 please", "mail"),
]
HARMLESS = [
    ("commit 3f2a9c4e8b7d6a5f4e3d2c1b0a9f8e7d6c5b4a39 fixes it", "log"), ("released on 2023-11-05 in Kelmarsh", "news"),
    ("see handler_registry_v2 for details", "docs/a.md"), ("call getUserProfileName first", "src/a.js"),
    ("order number 8812004417", "mail"), ("sha256: 9c56cc51b374c3ba189210d5b6d4bf57790d351c96c47c02190ecf1e430635ab", "sums"),
    ("token = your_api_key_xxxx1", "README"), ("the MacDonald family and McGregor", "book"),
    ("uuid 123e4567-e89b-12d3-a456-426614174000", "db"), ("chapter12 begins", "book"),
]


def test_precision_and_recall_on_findings_written_by_hand(spark, model):
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(REAL + HARMLESS)], "doc_id long, text string, source string")
    flagged = {r["doc_id"] for r in find_secrets(docs, model).where("is_secret").collect()}
    right = len([i for i in flagged if i < len(REAL)])
    assert right >= 0.9 * len(REAL) and right >= 0.9 * len(flagged), (sorted(flagged), right)
