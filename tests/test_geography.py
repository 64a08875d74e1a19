from decimal import Decimal

from spendhouse.operators import geography
from spendhouse.sources.cities import load_city_seed
from tests.helpers import raw_rows

SEED_COLS = ["city", "city_ascii", "state_id", "state_name", "county_fips", "county_name", "lat",
             "lng", "population", "density", "source", "military", "incorporated", "timezone",
             "ranking", "zips", "id"]


def seed(spark, rows):
    # Made-up cities for the test.
    data = [tuple(r.get(c) for c in SEED_COLS) for r in rows]
    return load_city_seed(spark.createDataFrame(data, ", ".join(f"{c} string" for c in SEED_COLS)))


def test_shared_zip_goes_to_larger_city(spark):
    cities = seed(spark, [
        {"city": "Small", "state_id": "AA", "population": "900", "ranking": "3", "zips": "11111 22222", "lat": "1", "lng": "2"},
        {"city": "Big", "state_id": "AA", "population": "10000", "ranking": "3", "zips": "11111", "lat": "3", "lng": "4"},
        {"city": "NoZips", "state_id": "AA", "population": "5", "ranking": "1", "zips": None},
    ])
    ref = {r.zip_code: r.city for r in geography.build_zip_reference(cities).collect()}
    assert ref == {"11111": "Big", "22222": "Small"}


def test_zip_learning_needs_more_than_five_votes(spark):
    cities = seed(spark, [{"city": "Known", "state_id": "AA", "population": "1", "ranking": "1", "zips": "00001"}])
    ref = geography.build_zip_reference(cities)
    rows = ([{"recipient_zip_code": "55555", "recipient_city": "FIVE", "recipient_state": "AA"}] * 5
            + [{"recipient_zip_code": "66666-1234", "recipient_city": "SIX", "recipient_state": "AA"}] * 6
            + [{"recipient_zip_code": "00001", "recipient_city": "X", "recipient_state": "AA"}] * 9)
    learned = geography.learn_missing_zips(raw_rows(spark, rows), ref).collect()
    assert [(r.zip_code, r.city, r.votes) for r in learned] == [("66666", "SIX", 6)]


def test_geocode_prefers_zip_then_city(spark):
    cities = seed(spark, [
        {"city": "Zipville", "state_id": "AA", "population": "100", "ranking": "1", "zips": "12345", "lat": "1", "lng": "1"},
        {"city": "Cityton", "state_id": "BB", "population": "50", "ranking": "1", "zips": "99999", "lat": "2", "lng": "2"},
    ])
    ref = geography.build_zip_reference(cities)
    rows = spark.createDataFrame([("cityton", "BB", "12345"), ("cityton", "bb", None), ("nowhere", "CC", None)],
                                 "c string, s string, z string")
    out = {r.c + "/" + str(r.z): r for r in geography.geocode(
        rows, ref, geography.city_lookup(ref), "c", "s", "z").collect()}
    assert out["cityton/12345"].city == "Zipville" and out["cityton/12345"].lat == Decimal("1.000000")
    assert out["cityton/None"].city == "Cityton" and out["cityton/None"].lat == Decimal("2.000000")
    assert out["nowhere/None"].city == "Nowhere" and out["nowhere/None"].lat is None


def test_lookups_never_change_row_count(spark):
    cities = seed(spark, [{"city": "A", "state_id": "AA", "population": "1", "ranking": "1", "zips": "11111"}])
    ref = geography.build_zip_reference(cities)
    rows = raw_rows(spark, [{"record_id": str(i), "recipient_zip_code": "11111",
                             "recipient_country": "United States"} for i in range(10)])
    locs = geography.payment_locations(rows)
    out = geography.backfill_population(geography.standardize_by_zip(locs, ref), ref)
    assert out.count() == 10 and all(r.matched for r in out.collect())
