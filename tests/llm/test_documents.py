from cohortpay.llm.documents import select_texts
from cohortpay.llm.staging import LEAN_SETTINGS, stage
from tests.support import collect_tuples


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert select_texts(docs).toArrow().to_pylist() == [
        {"doc_id": 1, "text": "a\ufffdb"}
    ]


def test_staging_restores_session_config(spark):
    original_conf = list(map(spark.conf.get, LEAN_SETTINGS))
    assert collect_tuples(stage(spark.range(1), "trial")) == [(0,)]
    assert list(map(spark.conf.get, LEAN_SETTINGS)) == original_conf
