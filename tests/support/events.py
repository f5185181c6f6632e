"""Capture task metrics from the Spark event log during a test."""

import json
from contextlib import contextmanager


@contextmanager
def finished_tasks(spark, folder):
    """Yield a list that is populated on exit with the metrics of tasks that ended in the block."""
    folder.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_conf = context.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    context.addSparkListener(listener)
    metrics = []
    try:
        yield metrics
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]
