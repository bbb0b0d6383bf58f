import pytest

from marketheat import runtime


@pytest.fixture
def no_broadcasts(session_settings, monkeypatch):
    """Disable broadcast joins to exercise the shuffle joins that a large corpus requires."""
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
