from pyspark.sql import functions as F

from spendhouse.operators import entities, locations
from spendhouse.operators.analytics import system_spend
from spendhouse.operators.city_rules import propose_city
from spendhouse.plans import stages
from tests.helpers import raw_rows


# Rules, hospitals and makers are made up for the tests.
HOSPITAL_RULES = [(30, "Mercy%", None, None, "Mercy Network"), (10, "mercy hospital%", "LAKE CITY", None, "Lake Health"),
                  (20, "%Mercy%", None, "tx", "Texas Care"), (40, "A_B%", None, None, "Underscore Health"), (50, "% \\ Co", None, None, "Slash"),
                  (60, "3%", None, None, "Three")]
COMPANY_RULES = [(2, "Acme%", "Late Acme"), (1, "%cme De%", "Acme Group"), (3, "Zed", "Zed & Sons")]


def hospital_rules(spark):
    return spark.createDataFrame(HOSPITAL_RULES, "rule_no bigint, name_pattern string, city string, state string, health_system string")


def company_rules(spark):
    return spark.createDataFrame(COMPANY_RULES, "rule_no bigint, name_pattern string, parent_company string")


def test_first_fitting_hospital_rule_decides(spark):
    cases = {("Mercy Hospital", "Lake City", "TX"): "Lake Health", ("Old Mercy", None, "TX"): "Texas Care",
             ("MERCY WEST", "Lake City", "MO"): "Mercy Network", ("Old Mercy", "X", None): "Old Mercy", ("A_B One", None, None): "Underscore Health",
             ("AXB One", None, None): "Axb One", ("Any \\ Co", None, None): "Slash", ("3", None, None): "Three", ("ST ANNE HOSPITAL", "X", "ZZ"): "Saint Anne Hospital",
             (None, "Lake City", "TX"): None}
    df = spark.createDataFrame(list(cases) * 2, "name string, city string, state string")
    out = entities.resolve_hospital_systems(df, hospital_rules(spark), "name", "city", "state", "system").collect()
    assert len(out) == 2 * len(cases)
    assert {tuple(r)[:3]: r.system for r in out} == cases


def test_first_fitting_company_rule_decides(spark):
    df = spark.createDataFrame([("ACME DEVICES",), ("Acme Labs Inc",), ("Zed",), ("Zedd Corp.",), (None,)], "n string")
    out = {r.n: r.p for r in entities.resolve_parent_companies(df, company_rules(spark), "n", "p", "v1").collect()}
    assert out == {"ACME DEVICES": "Acme Group", "Acme Labs Inc": "Late Acme", "Zed": "Zed & Sons", "Zedd Corp.": "Zedd", None: None}
    v2 = entities.resolve_parent_companies(df.limit(4), company_rules(spark), "n", "p", "v2").where("n = 'Zedd Corp.'").first()
    assert v2.p == "Zedd Corp."


def test_system_spend_groups_by_both_names(spark):
    payments = spark.createDataFrame(
        [("Mercy A", "X", "MO", "Zed", "1", 10), ("Mercy B", "X", "MO", "zed", "2", 20), ("Mercy B", "Y", "MO", "Other Inc", "2", 70),
         (None, None, None, None, None, 5), ("Void", "X", "MO", "Zed", "3", 5), ("Void", "X", "MO", "Zed", "3", -5)],
        "hospital string, city string, state string, payer_name string, teaching_hospital_ccn string, amount_usd int").withColumn(
        "amount_usd", F.col("amount_usd").cast("decimal(15,2)"))
    rows = {(r.health_system, r.parent_company): (int(r.total_spend), r.payments, r.hospitals, r.system_share)
            for r in system_spend(payments, hospital_rules(spark), company_rules(spark)).collect()}
    assert rows == {("Mercy Network", "Zed & Sons"): (30, 2, 2, 0.3), ("Mercy Network", "Other"): (70, 1, 1, 0.7),
                    (None, None): (5, 1, 0, 1.0), ("Void", "Zed & Sons"): (0, 2, 1, None)}


def test_subsidiary_names(spark):
    df = spark.createDataFrame([("Foo Labs, A Division Of Bar",), ("Foo (D/b/a Baz)",), ("Foo (A/k/a Baz)",),
                                ("Foo Inc, A Subsidiary Of Bar",), ("  acme   DEVICES ",)], "n string")
    out = [r[0] for r in df.select(entities.subsidiary_name_expr(F.col("n"))).collect()]
    assert out == ["Foo Labs", "Baz", "Foo", "Foo Inc", "Acme Devices"]


def place(record_id, country, city, province=None, postal=None, state=None, zip_code=None):
    return {"record_id": record_id, "recipient_country": country, "recipient_city": city, "recipient_province": province,
            "recipient_postal_code": postal, "recipient_state": state, "recipient_zip_code": zip_code}


def repaired(spark, rows):
    out = locations.repair_military_addresses(
        locations.repair_misrouted_province(stages.stage_payments_v1(raw_rows(spark, rows)), "v1"))
    return {r.record_id: (r.recipient_city, r.recipient_state, r.recipient_zip, r.recipient_country) for r in out.collect()}


def test_province_gives_state_and_zip(spark):
    us = "United States"
    rows = [place("1", us, "SPRINGFIELD", "MO", "65801-1111"), place("2", us, "AUSTIN", "Texas", "78701", "ZZ"),
            place("3", us, "RENO", "CA", None, "NV", "89501"), place("4", us, "X", "ONTARIO", "VEN7 6AB")]
    out = repaired(spark, rows)
    assert [out[i][1] for i in "123"] == ["MO", "TX", "NV"]
    assert [out[i][2] for i in "12"] == ["65801-1111", "78701"]
    assert out["4"][1] is None
    v2 = {r.record_id: r for r in stages.staged_v2(raw_rows(spark, rows).withColumn("program_year", F.lit("2024"))).collect()}
    assert (v2["1"].v2_state, v2["1"].v2_zip, v2["1"].v2_province) == ("MO", "65801", None)


def test_military_post_becomes_a_us_address(spark):
    out = repaired(spark, [
        place("1", "Japan", "Kadena Ab", "OKINAWA", "96367"), place("2", "Italy", "Naples Nsa", "CAMPANIA", "09622"),
        place("3", "Germany", "FPO", "AE", "09094-0001"), place("4", "Korea, Republic of", "Camp Walker", "DAEGU", "96218"),
        place("5", "Japan", "Apo", None, "963670001"), place("6", "Italy", "Cagliari", "SARDEGNA", "09121")])
    us = "United States"
    assert [out[i] for i in "12345"] == [("Apo", "AP", "96367", us), ("Fpo", "AE", "09622", us), ("Fpo", "AE", "09094", us),
                                         ("Apo", "AP", "96218", us), ("Apo", "AP", "96367", us)]
    assert (out["6"][0].title(), out["6"][3]) == ("Cagliari", "Italy")


def test_city_proposals_come_from_the_zip(spark):
    rows = spark.createDataFrame([("1", "AXWENLI", "XX", "11111-0001"), ("2", "AXWENLIN", "XX", "11111"), ("3", "12 MAIN ST", "XX", "11111"),
                                  ("4", "LAKE HTS", "XX", None), ("5", "ELSEWHERE", "XX", "11111"), ("6", None, None, None)],
                                 "record_id string, recipient_city string, recipient_state string, recipient_zip string")
    zips = spark.createDataFrame([("11111", "Axwenlin")], "zip_code string, city string")
    rules = spark.createDataFrame([(2, "ELSE%", None, None, "Late"), (1, None, "xx", "11111", "By Place"), (3, None, "YY", None, "Nowhere")],
                                  "rule_no bigint, city_pattern string, state string, zip_code string, corrected_city string")
    propose = lambda r: {p.record_id: p.proposed_city for p in propose_city(rows, zips, r).collect()}
    assert propose(rules.limit(0)) == {"1": "Axwenlin", "2": None, "3": "Axwenlin", "4": "Lake Heights", "5": None, "6": None}
    assert propose(rules) == {"1": "By Place", "2": "By Place", "3": "By Place", "4": "Lake Heights", "5": "By Place", "6": None}


def test_impute_hospital_name_never_overwrites(spark):
    df = spark.createDataFrame([("Named", "1 Main St, Big Hospital", None), (None, "1 Main St, Big Hospital", None),
                                ("", "12 Oak Rd", "Suite 4, Lake Clinic"), (None, "1 Main", None)],
                               "n string, a1 string, a2 string")
    name, imputed = entities.impute_hospital_name(F.col("n"), F.col("a1"), F.col("a2"))
    out = [tuple(r) for r in df.select(name, imputed).collect()]
    assert out == [("Named", False), ("Big Hospital", True), ("Lake Clinic", True), (None, False)]
