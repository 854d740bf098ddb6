"""Lists from CSV files equal those from the typed tables."""

from pyspark.sql import functions as F

from encore.plans import batch
from encore.plans.csv_lists import recommend_from_csv
from encore.sources import read_listens, write_table


def test_column_order_and_further_columns_change_nothing(spark, sf001, tmp_path):
    log = read_listens(spark, f"{sf001}/listens.parquet").select(F.lit("x, \"y\"").alias("note"), "target", "song_id", "source_type", "msno")
    write_table(log.orderBy("song_id"), str(tmp_path / "log"), "csv")
    names = batch.catalog_current(spark, sf001).select("name", "language", "song_id")
    write_table(names.repartition(3), str(tmp_path / "names"), "csv")
    found = recommend_from_csv(spark, str(tmp_path / "log"), str(tmp_path / "names"), str(tmp_path / "lists"))
    key = lambda row: repr(tuple(row))
    for model, job in (("user_cf", batch.user_cf_named_all), ("song_cf", batch.song_cf_named_all)):
        rows = found.where(F.col("model") == model).drop("model").collect()
        assert rows and sorted(rows, key=key) == sorted(job(spark, sf001).collect(), key=key)
