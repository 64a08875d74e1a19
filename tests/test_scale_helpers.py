from decimal import Decimal
from pyspark.sql import functions as F


def test_payments_are_not_shuffled_by_names_or_zip_codes(spark):
    from spendhouse.operators.geography import backfill_population, standardize_by_zip
    from spendhouse.operators.rules import apply_on_distinct, first_rules
    rows = spark.createDataFrame([("Acme Inc", "Oslo", "MN", "55000", "United States"), (None, "Oslo", "MN", "1", "United States")],
                                 "name string, city string, state string, zip string, recipient_country string")
    rows = rows.withColumn("population", F.lit(None).cast("bigint"))
    rules = spark.createDataFrame([(1, "acme%", "Acme Holding")], "rule_no int, name_pattern string, parent_company string")
    reference = spark.createDataFrame([("55000", "Oslo", "MN", 7)], "zip_code string, city string, state_id string, population long")
    ruled = first_rules(rows, rules, "name", "name_pattern", "rule", seen=rows)
    assert {(r.name, r.rule and r.rule.parent_company) for r in ruled.collect()} == {("Acme Inc", "Acme Holding"), (None, None)}
    assert {r.population for r in standardize_by_zip(rows, reference).collect()} == {7, None}
    assert {r.population for r in backfill_population(rows, reference).collect()} == {7}
    for joined in (ruled, apply_on_distinct(rows, ["name"], "upper", F.upper("name"), rows),
                   standardize_by_zip(rows, reference), backfill_population(rows, reference)):
        join = joined._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")[1].splitlines()[0]
        assert "rightHint=(strategy=broadcast)" in join


def test_synonyms_are_looked_up_in_generated_code(spark):
    from spendhouse.operators.mappings import apply_synonyms, synonym_lookup
    maps = spark.createDataFrame([("Eye", "B"), ("Eye", "A"), ("EYE", "C"), ("Ear", None), (None, "D")], "o string, s string")
    values = spark.createDataFrame([("Eye",), ("EYE",), ("eye",), ("Ear",), ("Nose",), (None,)], "v string")
    out = apply_synonyms(values, "v", synonym_lookup(maps, "o", "s"), "standard")
    assert {r.v: r.standard for r in out.collect()} == {
        "Eye": "A", "EYE": "C", "eye": "A", "Ear": "Ear", "Nose": "Nose", None: None}
    assert "lambda" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_makers_names_are_tidied_once_per_name(spark):
    from spendhouse.operators.entities import resolve_parent_companies
    rules = spark.createDataFrame([(1, "acme%", "Acme Group")], "rule_no int, name_pattern string, parent_company string")
    payments = spark.createDataFrame([("ACME EYES",), ("ZEDD CORP.",), ("ZEDD CORP.",), (None,)], "payer string")
    out = resolve_parent_companies(payments, rules, "payer", "parent", seen=payments)
    assert sorted((r.parent for r in out.collect()), key=str) == ["Acme Group", None, "Zedd", "Zedd"]
    top = out._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "regexp_replace" not in top
