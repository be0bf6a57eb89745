"""Parsers and null-aware predicates on small rows, odd ones included."""

import datetime

import pytest
from vitalstats.functions.classify import (age_band, cause_group, census_epoch, jurisdiction_id, jurisdiction_name,
                                           normalized_code, region_by_id, region_by_name)
from vitalstats.functions.columns import (concat_label, leading_int, normalize_names, not_in, parse_number,
                                          parse_ymd, trim_ws)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first().r


def test_parse_ymd(spark):
    d = datetime.date(2021, 5, 31)
    for text in ("2021-05-31", "2021/05/31", "20210531"):
        assert one(spark, parse_ymd("v"), text) == d
    for text in ("", "2021-02-30", "0000-00-00", "31-05-2021", "junk", None):
        assert one(spark, parse_ymd("v"), text) is None


def test_parse_number(spark):
    assert one(spark, parse_number("v"), "1,200") == 1200.0
    assert one(spark, parse_number("v"), "x 12.5 y") == 12.5
    assert one(spark, parse_number("v"), "-") is None
    assert one(spark, parse_number("v"), None) is None


def test_leading_int_and_trim(spark):
    assert one(spark, leading_int("v"), "07. de 80 anios y mas") == 7
    assert one(spark, leading_int("v"), "Total") is None
    assert one(spark, trim_ws("v"), "\t E11 \n") == "E11"


def test_not_in_keeps_nulls(spark):
    df = spark.createDataFrame([(98,), (6,), (None,)], "p int")
    assert sorted(df.filter(not_in("p", [98, 99])).collect(), key=str) == sorted([(6,), (None,)], key=str)


def test_concat_label_writes_na(spark):
    df = spark.createDataFrame([("masculino", None)], "a string, b string")
    assert df.select(concat_label("a", "b").alias("r")).first().r == "masculino:NA"


def test_schemes(spark):
    assert one(spark, age_band("v"), 39, "v int") == "20-39 años"
    assert one(spark, age_band("v"), 80, "v int") == "80+ años"
    assert one(spark, region_by_name("v"), "Tucumán") == "NOA"
    assert one(spark, region_by_name("v"), "Tucuman") == "Centro"
    assert one(spark, region_by_id("v"), 46, "v int") == "Noroeste"
    assert one(spark, region_by_id("v"), None, "v int") == "Patagónica"
    assert one(spark, census_epoch("v"), 2009, "v int") == 2001
    assert one(spark, census_epoch("v"), 2020, "v int") == 2022


def test_cause_groups_in_byte_order(spark):
    cases = {"E10": "Diabetes mellitus", "E14": "Diabetes mellitus", "E149": "Otra", "e11": "Otra",
             "J30": "Enf. respiratoria crónica", "I99": "Enf. cardiovascular", "C00": "Neoplasias",
             "D48": "Neoplasias", "D49": "Otra", None: "Otra"}
    for code, label in cases.items():
        assert one(spark, cause_group("v"), code) == label
    assert one(spark, cause_group(normalized_code("v")), " e149") == "Diabetes mellitus"


def test_jurisdiction(spark):
    assert one(spark, jurisdiction_id("v"), "06. Buenos Aires") == 6
    assert one(spark, jurisdiction_name("v"), "14.Cordoba") == "Córdoba"
    assert one(spark, jurisdiction_name("v"), "99.sin dato") is None
    assert one(spark, jurisdiction_name("v"), "62.Rio Negro") == "Rio Negro"


def test_normalize_names():
    assert normalize_names(["Año", "edad_años_meses", "", "Sexo ID", "sexo id"]) == \
        ["ano", "edad_anos_meses", "x3", "sexo_id", "sexo_id_2"]


def test_normalized_names_are_unique():
    assert normalize_names(["a", "a", "a_2", "A", ""]) == ["a", "a_2", "a_2_2", "a_3", "x5"]


def test_trim_every_kind_of_space(spark):
    df = spark.createDataFrame([("\u00a0 a b\t\u2003\n",)], "v string")
    assert df.select(trim_ws("v")).first()[0] == "a b"


def test_an_unknown_category_fails_and_is_named(spark):
    from vitalstats.functions.classify import monthly_region
    known = spark.createDataFrame([("1.Centro",), ("9.Patagonia Sur",), (None,)], "region string")
    assert [r[0] for r in known.select(monthly_region("region")).collect()] == ["Centro", "Patagonia Sur", None]
    with pytest.raises(Exception, match="no label for category: 11.Nueva"):
        known.union(spark.createDataFrame([("11.Nueva",)], "region string")).select(monthly_region("region")).collect()
