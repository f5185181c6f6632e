import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stockflow.llm import balls, embedding_dedup, vectors
from stockflow.llm.shards import FAN_IN_CONF, SHARD_BYTES_CONF
from stockflow.llm.subwords import DEFAULT_TOKENIZER_FILE, Vocabulary
from tests.support.settings import PRODUCTION_CONF, session_settings


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary.load(spark)


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text to token ids directly with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def corpus(medium):
    """Return the texts of the medium dataset, keyed by document id."""
    table = pq.read_table(f"{medium}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def many_shards(spark):
    """Shard even a few kilobytes of input, to simulate terabytes on a cluster."""
    with session_settings(spark, {SHARD_BYTES_CONF: "4000", FAN_IN_CONF: "8"}):
        yield


@pytest.fixture
def tiles_of(monkeypatch):
    """Return a function that sets the tile size, so that a few hundred vectors span many tiles."""

    def set_tile_size(size):
        for module in (balls, embedding_dedup, vectors):
            monkeypatch.setattr(module, "TILE", size)

    return set_tile_size


@pytest.fixture
def production(spark):
    with session_settings(spark, PRODUCTION_CONF):
        yield
