"""New register deliveries, accepted as a whole or not at all (all rows are made up)."""

from vitalstats.plans.deliveries import accept_delivery, published_register
from vitalstats.sources.tables import MONTHLY_DEATHS_SCHEMA


def delivery(spark, *rows):
    return spark.createDataFrame([(region, "14.Cordoba", 2022, 1, "femenino", age, None, "E11", n) for region, age, n in rows], MONTHLY_DEATHS_SCHEMA)


def test_unknown_categories_keep_the_last_register(spark, scratch):
    good = delivery(spark, ("1.Centro", "02.de 20 a 39 anios", 1), ("10.sin especificar.", None, 2), ("1.Centro", "08.sin especificar", 1))
    bad = delivery(spark, ("1.Centro", "09.nuevo", 5), ("12.Otra", "09.nuevo", 5), ("12.Otra", None, 5), (None, None, 5))
    register = f"{scratch}/register"
    assert accept_delivery(bad, register) == ["09.nuevo", "12.Otra", "null"] and published_register(bad, register).isEmpty()
    assert accept_delivery(good, register) == []
    assert accept_delivery(bad, register) and published_register(bad, register).count() == 3
    assert accept_delivery(good.limit(1), register) == [] and published_register(bad, register).count() == 1
