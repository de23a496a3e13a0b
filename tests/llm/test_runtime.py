"""Test the side effects of corpus operators on the Spark session configuration."""

from tests.settings import session_settings
from viewloom.llm.documents import select_texts
from viewloom.llm.runtime import SESSION_SETTINGS, checkpoint_and_clean_shuffle

BATCH_BYTES, SHUFFLE_CLEANUP = SESSION_SETTINGS


def test_explicit_session_settings_are_not_overridden(spark, monkeypatch):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "'a' AS text")
    changed_keys = []
    with session_settings(
        spark, {BATCH_BYTES: "8m", SHUFFLE_CLEANUP: "false"}
    ), monkeypatch.context() as patch:
        patch.setattr(
            type(spark.conf), "set", lambda _, key, value: changed_keys.append(key)
        )
        assert checkpoint_and_clean_shuffle(select_texts(docs_df)).count() == 3
    assert not changed_keys


def test_checkpoint_leaves_shuffle_cleanup_unset(spark):
    assert checkpoint_and_clean_shuffle(spark.range(3)).count() == 3
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None
