"""Delimited-text reading and the CSV sink, as exact round trips."""

import os
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalstats.sources import tables
from vitalstats.sources.sinks import CSV_READ_OPTIONS, publish_csv, read_current
from vitalstats.sources.tables import read_csv, read_csv_records

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("prov", T.StringType()),
    T.StructField("edad", T.IntegerType()),
])


def test_read_csv_by_schema_with_na_nulls(spark, scratch):
    path = os.path.join(scratch, "cases.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("prov,id,edad\nCórdoba,1,34\nNA,2,NA\n,3,7\nSalta,3,7\n")
    got = sorted((tuple(r) for r in read_csv(spark, path, SCHEMA).collect()), key=str)
    assert got == sorted([(1, "Córdoba", 34), (2, None, None), (3, None, 7), (3, "Salta", 7)], key=str)


def test_read_csv_with_quotes_and_line_breaks(spark, scratch):
    path = os.path.join(scratch, "quoted.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,prov,edad\n1,"say ""hi"", ok",3\n2,"a\nb",4\n')
    got = {tuple(r) for r in read_csv(spark, path, SCHEMA, multi_line=True).collect()}
    assert got == {(1, 'say "hi", ok', 3), (2, "a\nb", 4)}


def test_read_csv_infers_types(spark, scratch):
    path = os.path.join(scratch, "deaths.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("anio,cantidad\n2019,4\n2020,NA\n")
    df = read_csv(spark, path)
    assert dict(df.dtypes) == {"anio": "int", "cantidad": "int"}
    assert sorted((tuple(r) for r in df.collect()), key=str) == [(2019, 4), (2020, None)]


def test_publish_csv_round_trip(spark, scratch):
    rows = [(1, "Córdoba", 34), (2, None, None), (2, None, None), (5, "Jujuy", 0), (6, " Salta ", 3),
            (7, "Río, Negro", 1), (8, "", 2), (9, "a\nb", 1), (10, 'q"x "" y', 1), (11, "c:\\d\\", 1), (12, '"', 1), (13, "a\r\nb\tc", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    base = os.path.join(scratch, "out")
    back = publish_csv(df, base)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    again = read_current(spark, base, SCHEMA, **CSV_READ_OPTIONS)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows, key=str)


def test_rejected_records_keep_their_text(spark, scratch):
    # Made-up values with everything that a delimited file may hold.
    path = os.path.join(scratch, "cases.csv")
    good = ['1,"a ""b"", c",3,2021-01-01T00:00:00.123456', '2," é\\ ",,', '3,"",-4,2021-01-01T10:00:00', '4,"x\ny",5,', "4,,5,"]
    bad = ["7", "8,x,n/d,", "9,x,1,,", '10,"p\nq",1,never']
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(["id,prov,edad,hora", *good[:3], *bad, *good[3:]]) + "\n")
    schema = T.StructType([*SCHEMA.fields, T.StructField("hora", T.TimestampNTZType())])
    rows = read_csv_records(spark, path, schema, "rejected")
    found = sorted(map(tuple, rows.collect()), key=str)
    assert found == sorted([(1, 'a "b", c', 3, datetime(2021, 1, 1, 0, 0, 0, 123456), None), (2, " é\\ ", None, None, None),
                            (3, "", -4, datetime(2021, 1, 1, 10), None), (4, "x\ny", 5, None, None), (4, None, 5, None, None),
                            *[(None, None, None, None, line) for line in bad]], key=str)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_csv_file_is_read_by_several_tasks(spark, scratch, monkeypatch, end):
    # Made-up values, some with line breaks and quotes, and some records that are broken.
    rng = random.Random(5)
    values = ["", '""', "x", 'O"H', '"a,b"', f'"p{end}q"', f'"{end}{end}"', f'"say ""hi"",{end}""{end}"', '"ab"c', f'"{"long " * 30}{end}{"line " * 30}"']
    records = [",".join([str(i), rng.choice(values), rng.choice(["3", "", "n/d"])]) + rng.choice(["", "", "", ",,"]) for i in range(400)]
    for name, part in (("a", records[:200]), ("b", records[200:397]), ("c", records[397:])):
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(end.join(["id,prov,edad", *part[:2], "", *part[2:]]) + end)
    by_one_task = Counter(map(tuple, read_csv_records(spark, scratch, SCHEMA, "rejected").collect()))
    monkeypatch.setattr(tables, "WHOLE_FILE", 1500)
    settings = {"spark.sql.files.maxPartitionBytes": "300b", "spark.sql.files.openCostInBytes": "0"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = read_csv_records(spark, scratch, SCHEMA, "rejected").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert Counter(tuple(r)[:-1] for r in rows) == by_one_task and len(rows) == 400
    assert max(Counter(r["task"] for r in rows).values()) < 100
