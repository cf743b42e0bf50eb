"""Connections to a source are tried again; other errors are not."""

import pytest
from py4j.protocol import Py4JJavaError

from shoplens.sources.tables import connected


def test_lost_connections_are_tried_again(spark):
    jvm, tried = spark.sparkContext._jvm, []

    def reach(works_at, fail):
        tried.append(1)
        return "rows" if len(tried) == works_at else fail()

    def refused():
        return jvm.java.net.Socket("127.0.0.1", 1)  # nothing listens there

    assert connected(lambda: reach(3, refused), attempts=3, wait=0) == "rows" and len(tried) == 3
    tried.clear()
    with pytest.raises(Py4JJavaError, match="ConnectException"):
        connected(lambda: reach(9, refused), attempts=2, wait=0)
    assert len(tried) == 2
    tried.clear()
    lost = jvm.java.sql.SQLException("the server went away", "08S01")
    with pytest.raises(Py4JJavaError, match="went away"):
        connected(lambda: reach(9, lambda: jvm.java.util.concurrent.CompletableFuture.failedFuture(lost).get()), attempts=2, wait=0)
    assert len(tried) == 2
    tried.clear()
    with pytest.raises(Exception, match="For input string"):
        connected(lambda: reach(9, lambda: jvm.java.lang.Integer.parseInt("x")), attempts=3, wait=0)
    assert len(tried) == 1
