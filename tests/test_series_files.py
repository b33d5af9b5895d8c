"""Series files with made-up lines: layouts, rejected lines and repeated hours."""

from sparkwise.sources.series_text import ingest_series

LINES = [
    (1, 1, '"NX_1_load_actual" ,utc_timestamp,NX_load_actual,NX_price_day_ahead,ZZ_load_actual'),
    (1, 2, "5,2020-01-01T00:00:00Z,7.5,word,word"),
    (1, 3, "6,2020-01-01T00:00:00Z,,1,1"),
    (1, 4, "8,2020-01-01T00:00:00Z,word,1,1"),
    (1, 5, "8,soon,word,1,1"),
    (1, 6, "8,soon"),
    (1, 7, ",2020-01-01T01:00:00Z, ,1,1"),
    (2, 2, "1,2020-01-01T00:00:00Z"),
    (3, 1, "utc_timestamp,NX_load_actual"),
    (3, 2, "2020-01-01T00:00:00Z,-1"),
]


def test_lines_are_typed_or_set_aside(spark, tmp_path):
    lines = spark.createDataFrame(LINES, "file_id long, line_no int, line string")
    areas = spark.createDataFrame([("NX",), ("NX_1",)], "area_code string")
    hours = ingest_series(lines, areas, str(tmp_path)).collect()
    got = {(r["file_id"], r["area_code"], r["load_actual"], r["wind_generation_actual"]) for r in hours}
    assert len(hours) == 2 and got == {(1, "NX_1", 6.0, None), (3, "NX", -1.0, None)}
    rejected = {tuple(r) for r in spark.read.parquet(str(tmp_path / "rejected")).collect()}
    assert rejected == {(1, 4, "number"), (1, 5, "timestamp"), (1, 6, "fields"), (2, 2, "fields")}
