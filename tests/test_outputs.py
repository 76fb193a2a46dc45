"""The prediction CSV reads back exactly, including awkward text."""

from spendcast.sinks import outputs as O


def test_prediction_csv_round_trip(spark, scratch):
    # Made-up rows: edge spaces, commas, quotes, a line break, a pipe-free
    # sanitised name, Unicode and a null id.
    rows = [("1", '  a, "b"\nc  ', "Google Ads", "Search", 30, 1.0, 2.0, 3.0, 0.1, 0.2, 0.3),
            (None, "Ёлка 🎄", "Meta Ads", "Social", 30, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
            ("ALL_CAMPAIGNS", "ALL_CAMPAIGNS", "ALL", "ALL_TYPES", 30, 5.5, 6.25, 7.125, 1.5, 2.5, 3.5)]
    df = spark.createDataFrame(rows, O.PREDICTION_SCHEMA)
    path = f"{scratch}/preds"
    O.write_predictions(df, path)
    O.write_predictions(df, path)  # a rerun replaces, never appends
    back = O.read_predictions(spark, path)
    assert back.columns == df.columns
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_a_stopped_write_keeps_the_earlier_predictions(spark, scratch):
    """Made-up row; the second write has data files but no end marker."""
    df = spark.createDataFrame([("1", "a", "Meta Ads", "Social", 30, *[1.0] * 6)], O.PREDICTION_SCHEMA)
    path = f"{scratch}/preds"
    O.write_predictions(df, path)
    stopped = O.new_version(path)
    df.unionAll(df).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(stopped)
    assert O.read_predictions(spark, path).collect() == df.collect()
