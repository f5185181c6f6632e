"""Spark session configs for tests, and a context manager to override them temporarily."""

from contextlib import contextmanager

from stockflow.operators.sequences import (
    DEFAULT_SAMPLE_INTERVAL,
    SLICES_CONF,
    SAMPLE_INTERVAL_CONF,
)

# Split even tiny inputs into slices, as a cluster would for large ones, and disable codegen.
SMALL_INPUT_CONF = {
    SLICES_CONF: "24",
    SAMPLE_INTERVAL_CONF: "1",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
PRODUCTION_CONF = {
    SAMPLE_INTERVAL_CONF: str(DEFAULT_SAMPLE_INTERVAL),
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


@contextmanager
def session_settings(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
