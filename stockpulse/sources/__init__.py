"""Reading and writing the tables the jobs work on."""

from stockpulse.sources.tables import read_table, dataset_tag, publish_table

__all__ = ["read_table", "dataset_tag", "publish_table"]
