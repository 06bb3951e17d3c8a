import pytest

from candlemill.llm import exchange


@pytest.fixture
def through_relays(monkeypatch):
    """Lower the fan-out so a small corpus routes its lookup requests through relays, as a very large one does."""
    monkeypatch.setattr(exchange, "FAN_OUT", 1)


@pytest.fixture
def only_sql(spark, monkeypatch):
    """Make any conversion from a DataFrame to Arrow, pandas or an RDD fail."""
    dataframe_cls = type(spark.range(0))
    for name in ("toArrow", "toPandas", "mapInArrow", "mapInPandas", "rdd"):
        monkeypatch.setattr(dataframe_cls, name, None)
