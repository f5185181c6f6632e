"""File-based streaming sources that tests populate one micro-batch at a time."""

import pyarrow.parquet as pq

from stockflow.sources.replay import read_feed
from tests.support.tables import create_arrow_table


class FileStreamSource:
    """An input directory for test Parquet files and the streaming DataFrame that reads it."""

    def __init__(self, spark, root, table):
        self.folder, self.table = root / table.name, table
        self.folder.mkdir()
        self.stream = read_feed(spark, str(self.folder), table)

    def deliver(self, rows):
        file_index = len(list(self.folder.iterdir()))
        temp_path = self.folder / f".{file_index}"
        pq.write_table(create_arrow_table(self.table.name, rows), temp_path)
        temp_path.rename(self.folder / f"{file_index}.parquet")


def make_table_reader(table):
    """Return a function that reads ``table`` from a given store."""
    return lambda store: store.read(table)
