"""Tables whose rows are replaced by key and that every executor can reach."""

import json
from datetime import datetime
from eventide.sinks.files import read_upserted, upsert_files
from eventide.sources.tables import SCHEMAS


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _write(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).write.mode("append").parquet(str(folder / f"{table}.parquet"))


def test_a_batch_written_again_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "totals")
    for number, total in ((0, 5), (1, 8), (1, 8), (0, 5)):
        upsert_files(spark.createDataFrame([("a", total)], "payer string, total long"), path, number)
    assert _rows(read_upserted(spark, path, ["payer"])) == [("a", 8)]
