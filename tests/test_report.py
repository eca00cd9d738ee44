"""Station name cleaning for the report export."""

from pyspark.sql import functions as F

from meteospark.plans.summaries import clean_station_name


def test_clean_station_name(spark):
    # Made-up station names with assorted white space.
    names = ["  Nord  Station ", "Zürich\tAirport", "plain", " Ås  Vest ", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(clean_station_name(F.col("name"))).collect()]
    assert got == ["Nord Station", "Zürich Airport", "plain", "Ås Vest", None]
