"""Reference SQL (DuckDB dialect) stating what the published queries return.

Each constant is an independent statement of one query's result over the input tables
registered as views under their own names (``general_payments``, ``us_cities``, ...).
The test suite runs them next to the Spark jobs and compares the results. They are
written separately from the Spark code, from the same specification, so that an error
in one shows up as a difference.
"""

from __future__ import annotations

from spendhouse.operators.staging import VERSION_TIE_BREAKERS

# ---------------------------------------------------------------------------------------
# Expression helpers
# ---------------------------------------------------------------------------------------


def blank_null(x: str) -> str:
    return f"NULLIF(TRIM({x}), '')"


def title_v1(x: str) -> str:
    """First-style title case; null stays null."""
    s = (f"regexp_replace(replace(replace(replace(lower(TRIM({x})), ' - ', '-'), ' -', '-'), "
         f"'- ', '-'), ' {{2,}}', ' ', 'g')")
    return (f"(SELECT array_to_string(list_transform(range(1, length(s) + 1), lambda i: "
            f"CASE WHEN i = 1 OR substr(s, i - 1, 1) IN (' ', '-', '(', '/') "
            f"THEN upper(substr(s, i, 1)) ELSE substr(s, i, 1) END), '') FROM (SELECT {s} AS s))")


V2_BREAKS = " \t\n\r\x0b\x0c!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def title_v2(x: str) -> str:
    """Second-style title case; empty becomes null."""
    breaks = "[" + ", ".join("'" + ch.replace("'", "''") + "'" for ch in V2_BREAKS) + "]"
    s = f"lower(TRIM({x}))"
    body = (f"(SELECT array_to_string(list_transform(range(1, length(s) + 1), lambda i: "
            f"CASE WHEN i = 1 OR list_contains({breaks}, substr(s, i - 1, 1)) "
            f"THEN upper(substr(s, i, 1)) ELSE substr(s, i, 1) END), '') FROM (SELECT {s} AS s))")
    return f"NULLIF({body}, '')"


def amount(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(TRIM({x}), '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(TRY_CAST(TRIM({x}) AS DECIMAL(38,10)) AS DECIMAL(15,2)) END")


def integer(x: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match(TRIM({x}), '-?[0-9]+') THEN TRY_CAST(TRIM({x}) AS {kind}) END"


def us_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(TRIM({x}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime(TRIM({x}), '%m/%d/%Y') AS DATE) END")


SPEC_SLOTS = [f"covered_recipient_specialty_{n}" for n in range(1, 7)]


def merged_v1() -> str:
    parts = ", ".join(f"CASE WHEN regexp_matches({c}, '\\S') THEN {c} END" for c in SPEC_SLOTS)
    return f"trim(concat_ws('|', {parts}), '|')"


def leaf(x: str) -> str:
    last = f"TRIM(split_part(TRIM({x}), '|', -1))"
    return f"CASE WHEN regexp_matches({last}, '\\S') THEN {last} END"


def merged_v2() -> str:
    parts = ", ".join(leaf(c) for c in SPEC_SLOTS)
    return f"concat_ws('|', {parts})"


def specialty_v1() -> str:
    t = title_v1(merged_v1())
    return (f"(SELECT TRIM(CASE WHEN strpos(t, '|') > 0 THEN split_part(t, '|', -1) "
            f"WHEN starts_with(lower(t), lower('Allopathic & Osteopathic Physicians')) "
            f"THEN substr(t, length('Allopathic & Osteopathic Physicians') + 1) ELSE t END) "
            f"FROM (SELECT {t} AS t))")


def synonym(value: str, table: str, orig: str, std: str) -> str:
    """One-hop synonym lookup ignoring case: exact-case match first, then smallest."""
    return (f"COALESCE((SELECT standard FROM (SELECT {std} AS standard, {orig} = {value} AS exact "
            f"FROM {table} WHERE lower({orig}) = lower({value}) "
            f"ORDER BY exact DESC, standard LIMIT 1)), {value})")


# ---------------------------------------------------------------------------------------
# Shared relations
# ---------------------------------------------------------------------------------------

# Raw fields, most used first, settle versions tied on the three keys.
TIE_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in VERSION_TIE_BREAKERS)

TYPED = f"""
typed AS (
  SELECT * REPLACE (
      {blank_null('record_id')} AS record_id,
      {blank_null('change_type')} AS change_type,
      {blank_null('teaching_hospital_ccn')} AS teaching_hospital_ccn,
      {integer('program_year')} AS program_year),
    {blank_null('covered_recipient_type')} AS recipient_type,
    {blank_null('covered_recipient_profile_id')} AS recipient_profile_id,
    {blank_null('submitting_applicable_mfr_or_gpo_name')} AS payer_name,
    {blank_null('applicable_mfr_or_gpo_making_payment_id')} AS subsidiary_id,
    {blank_null('nature_of_payment_or_transfer_of_value')} AS payment_nature,
    {blank_null('form_of_payment_or_transfer_of_value')} AS payment_form,
    {us_date('date_of_payment')} AS payment_date,
    {us_date('payment_publication_date')} AS publication_date,
    {amount('total_amount_of_payment_usdollars')} AS amount_usd,
    {integer('number_of_payments_included_in_total_amount')} AS number_of_payments,
    COALESCE({blank_null('covered_recipient_license_state_code1')},
             {blank_null('covered_recipient_license_state_code2')}) AS recipient_license_state
  FROM general_payments
)"""

DEDUPED = f"""
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY record_id) AS copies,
      ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY publication_date DESC NULLS LAST,
                         amount_usd DESC NULLS LAST, payment_date DESC NULLS LAST, {TIE_ORDER}) AS rn
    FROM typed WHERE record_id IS NOT NULL) WHERE rn = 1
)"""

CORRUPT = ("COALESCE(record_id = 'No' OR program_year < 2000 "
           "OR regexp_full_match(payer_name, '[0-9]+'), false)")

CLEANED = f"""
cleaned AS (
  SELECT *, COALESCE({blank_null('covered_recipient_profile_id')}, {blank_null('teaching_hospital_ccn')}) AS recipient_id
  FROM deduped WHERE NOT {CORRUPT}
)"""

STAGED = f"""
staged AS (
  SELECT * REPLACE (
    CASE WHEN payment_date < DATE '2013-01-01' AND program_year IS NOT NULL
      THEN CAST(try_strptime(lpad(CAST(program_year AS VARCHAR), 4, '0') || '-' || month(payment_date) || '-' || day(payment_date), '%Y-%m-%d') AS DATE)
      ELSE payment_date END AS payment_date)
  FROM typed WHERE record_id IS NOT NULL AND NOT {CORRUPT}
)"""

CITIES = """
cities AS (
  SELECT city, state_id, county_name,
    CASE WHEN regexp_full_match(TRIM(lat), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(TRIM(lat) AS DECIMAL(10,6)) END AS lat,
    CASE WHEN regexp_full_match(TRIM(lng), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(TRIM(lng) AS DECIMAL(10,6)) END AS lng,
    CASE WHEN regexp_full_match(TRIM(population), '-?[0-9]+') THEN TRY_CAST(TRIM(population) AS BIGINT) END AS population,
    military,
    CASE WHEN regexp_full_match(TRIM(ranking), '-?[0-9]+') THEN TRY_CAST(TRIM(ranking) AS INTEGER) END AS ranking,
    zips
  FROM us_cities
)"""

ZIP_REF = """
zip_ref AS (
  SELECT zip_code, city, state_id, county_name, lat, lng, population, military, ranking FROM (
    SELECT c.*, z.zip_code, ROW_NUMBER() OVER (PARTITION BY z.zip_code ORDER BY population DESC NULLS LAST,
      ranking ASC NULLS LAST, city ASC NULLS LAST, state_id ASC NULLS LAST, lat ASC NULLS LAST, lng ASC NULLS LAST) AS rn
    FROM cities c, UNNEST(string_split(c.zips, ' ')) AS z(zip_code)
    WHERE c.zips IS NOT NULL AND z.zip_code <> '') WHERE rn = 1
)"""

PATCHED = """
patched AS (
  SELECT * FROM zip_ref
  UNION ALL
  SELECT zip_code, city, state_id, county_name, CAST(lat AS DECIMAL(10,6)), CAST(lng AS DECIMAL(10,6)),
         CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER) FROM (
    SELECT p.*, ROW_NUMBER() OVER (PARTITION BY zip_code ORDER BY (lat IS NULL), city ASC NULLS LAST,
                                   state_id ASC NULLS LAST) AS rn
    FROM zip_patches p WHERE zip_code IS NOT NULL AND zip_code NOT IN (SELECT zip_code FROM zip_ref))
  WHERE rn = 1
)"""

LEARNED = """
learned AS (
  SELECT zip_code, city, state_id, votes FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY zip_code ORDER BY votes DESC, city ASC NULLS FIRST,
                                 state_id ASC NULLS FIRST) AS rn FROM (
      SELECT substr(TRIM(recipient_zip_code), 1, 5) AS zip_code, TRIM(recipient_city) AS city,
             TRIM(recipient_state) AS state_id, COUNT(*) AS votes
      FROM general_payments
      WHERE TRIM(recipient_zip_code) <> '' AND TRIM(recipient_state) <> ''
        AND length(substr(TRIM(recipient_zip_code), 1, 5)) = 5
      GROUP BY ALL) v
    WHERE zip_code NOT IN (SELECT zip_code FROM patched))
  WHERE rn = 1 AND votes > 5
)"""

FULL_REF = """
full_ref AS (
  SELECT * FROM patched
  UNION ALL
  SELECT zip_code, city, state_id, CAST(NULL AS VARCHAR), CAST(NULL AS DECIMAL(10,6)), CAST(NULL AS DECIMAL(10,6)),
         CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER) FROM learned
)"""

CITY_LOOKUP = """
city_lookup AS (
  SELECT upper(TRIM(city)) AS city_upper, upper(TRIM(state_id)) AS state_upper,
    arg_max(city, (pop_sort, zip_code)) AS city, arg_max(lat, (pop_sort, zip_code)) AS lat,
    arg_max(lng, (pop_sort, zip_code)) AS lng, MAX(population) AS population
  FROM (SELECT *, COALESCE(population, -9223372036854775808) AS pop_sort FROM zip_ref)
  WHERE city IS NOT NULL AND state_id IS NOT NULL
  GROUP BY 1, 2
)"""

DIM_RECIPIENT = f"""
rec_rows AS (
  SELECT c.recipient_id,
    CASE WHEN contains(TRIM(c.covered_recipient_type), 'Hospital') THEN TRIM(c.teaching_hospital_name)
         ELSE concat_ws(' ', TRIM(c.covered_recipient_first_name), TRIM(c.covered_recipient_last_name)) END AS recipient_name,
    TRIM(c.covered_recipient_type) AS recipient_type,
    {synonym(specialty_v1(), 'specialty_synonyms', 'original_specialty', 'standardized_specialty')} AS specialty,
    TRIM(c.covered_recipient_npi) AS npi, TRIM(c.teaching_hospital_ccn) AS ccn, TRIM(c.recipient_city) AS city,
    TRIM(c.recipient_state) AS raw_state, TRIM(c.recipient_zip_code) AS raw_zip,
    r.zip_code AS ref_zip, r.state_id AS ref_state, r.lat AS ref_lat, r.lng AS ref_lng
  FROM cleaned c LEFT JOIN full_ref r ON substr(TRIM(c.recipient_zip_code), 1, 5) = r.zip_code
  WHERE c.recipient_id IS NOT NULL
),
dim_recipient AS (
  SELECT recipient_id, MAX(recipient_name) AS recipient_name, MAX(recipient_type) AS recipient_type,
    MAX(specialty) AS specialty, MAX(npi) AS npi, MAX(ccn) AS ccn, MAX(city) AS city,
    COALESCE(MAX(ref_state), MAX(raw_state)) AS state,
    COALESCE(MAX(ref_zip), substr(MAX(raw_zip), 1, 5)) AS zip,
    MAX(ref_lat) AS lat, MAX(ref_lng) AS lng
  FROM rec_rows GROUP BY recipient_id
)"""

PAYMENT_FACT = f"""
fact_base AS (
  SELECT record_id, recipient_id, subsidiary_id AS payer_id, payment_date, amount_usd, number_of_payments,
    CASE WHEN TRIM(name_of_drug_or_biological_or_device_or_supply_1) <> '' THEN {title_v1('name_of_drug_or_biological_or_device_or_supply_1')} END AS pname,
    CASE WHEN TRIM(product_category_or_therapeutic_area_1) <> '' THEN {title_v1('product_category_or_therapeutic_area_1')} END AS pcat,
    {blank_null('indicate_drug_or_biological_or_device_or_supply_1')} AS ptype,
    COALESCE(payment_nature, 'Unknown') AS payment_nature
  FROM cleaned
  WHERE amount_usd IS NOT NULL AND payment_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-14'
    AND recipient_id IS NOT NULL AND subsidiary_id IS NOT NULL
),
fact AS (
  SELECT record_id, recipient_id, payer_id, payment_date, amount_usd, number_of_payments,
    COALESCE(pname, 'Unknown') AS product_name,
    CASE WHEN pname IS NULL THEN 'Unknown' ELSE {synonym('pcat', 'category_synonyms', 'original_category', 'standardized_category')} END AS product_category,
    CASE WHEN pname IS NULL THEN 'Unknown' ELSE ptype END AS product_type,
    payment_nature
  FROM fact_base
)"""

CALENDAR_V1 = """
calendar_v1 AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
    strftime(d, '%B') AS month_name, strftime(d, '%A') AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-14', INTERVAL 1 DAY)) AS d)
)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


UNPIVOT = "(" + " UNION ALL ".join(
    f"SELECT *, {n} AS product_slot, "
    f"{title_v2(f'TRIM(regexp_replace(regexp_replace(name_of_drug_or_biological_or_device_or_supply_{n}, ' + chr(39) + '[(]R[)]|[(]TM[)]' + chr(39) + ', ' + chr(39) + chr(39) + ', ' + chr(39) + 'g' + chr(39) + '), ' + chr(39) + '\\s+' + chr(39) + ', ' + chr(39) + ' ' + chr(39) + ', ' + chr(39) + 'g' + chr(39) + '))')} AS product_name, "
    f"{title_v2(f'product_category_or_therapeutic_area_{n}')} AS product_category, "
    f"indicate_drug_or_biological_or_device_or_supply_{n} AS product_type, "
    f"associated_drug_or_biological_ndc_{n} AS product_ndc FROM src"
    for n in range(1, 6)) + ")"

# ---------------------------------------------------------------------------------------
# Queries
# ---------------------------------------------------------------------------------------

TYPED_PAYMENTS = with_(TYPED) + """
SELECT record_id, change_type, program_year, payment_date, publication_date, amount_usd, number_of_payments,
  payment_nature, payment_form, recipient_type, recipient_profile_id, teaching_hospital_ccn,
  recipient_license_state, payer_name, subsidiary_id FROM typed"""

DEDUP_PAYMENTS = with_(TYPED, DEDUPED) + """
SELECT record_id, copies, publication_date, amount_usd, payment_date, program_year, payer_name FROM deduped"""

PURGE_CORRUPT_PAYMENTS = with_(TYPED, DEDUPED, CLEANED) + "SELECT record_id, program_year, payer_name FROM cleaned"

REPAIR_PAYMENT_DATES = with_(TYPED) + """
SELECT record_id, program_year, payment_date,
  CASE WHEN payment_date < DATE '2013-01-01' AND program_year IS NOT NULL
    THEN CAST(try_strptime(lpad(CAST(program_year AS VARCHAR), 4, '0') || '-' || month(payment_date) || '-' || day(payment_date), '%Y-%m-%d') AS DATE)
    ELSE payment_date END AS repaired_date,
  COALESCE(payment_date < DATE '2013-01-01' AND program_year IS NOT NULL, false) AS repaired
FROM typed WHERE record_id IS NOT NULL"""

BUILD_CALENDAR_V1 = with_(CALENDAR_V1) + "SELECT * FROM calendar_v1"

BUILD_CALENDAR_V2 = """
SELECT CAST(d AS DATE) AS full_date, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
  'Q' || quarter(d) AS quarter_name, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
  strftime(d, '%b') AS month_short, CAST(strftime(d, '%U') AS INTEGER) AS week_of_year,
  CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
  strftime(d, '%A') AS day_name, strftime(d, '%a') AS day_short, dayofweek(d) IN (0, 6) AS is_weekend,
  strftime(d, '%Y-%m') AS year_month
FROM (SELECT unnest(generate_series(DATE '2013-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS d)"""

LOAD_CITY_SEED = with_(CITIES) + "SELECT * FROM cities"

BUILD_ZIP_REFERENCE = with_(CITIES, ZIP_REF) + "SELECT * FROM zip_ref"

PATCH_ZIP_REFERENCE = with_(CITIES, ZIP_REF, PATCHED) + "SELECT * FROM patched"

LEARN_MISSING_ZIPS = with_(CITIES, ZIP_REF, PATCHED, LEARNED) + "SELECT * FROM learned"

_LOCATIONS = """
locs AS (
  SELECT TRIM(record_id) AS record_id, TRIM(recipient_city) AS city, TRIM(recipient_state) AS state,
    TRIM(recipient_zip_code) AS zip, recipient_country, CAST(NULL AS BIGINT) AS population
  FROM general_payments WHERE TRIM(record_id) <> ''
),
std AS (
  SELECT l.record_id,
    CASE WHEN r.zip_code IS NOT NULL THEN r.city ELSE l.city END AS city,
    CASE WHEN r.zip_code IS NOT NULL THEN r.state_id ELSE l.state END AS state,
    CASE WHEN r.zip_code IS NOT NULL THEN r.zip_code ELSE l.zip END AS zip,
    CASE WHEN r.zip_code IS NOT NULL THEN r.population ELSE l.population END AS population,
    r.zip_code IS NOT NULL AS matched, l.recipient_country
  FROM locs l LEFT JOIN full_ref r
    ON TRIM(l.recipient_country) = 'United States' AND substr(l.zip, 1, 5) = r.zip_code
)"""

STANDARDIZE_BY_ZIP = with_(CITIES, ZIP_REF, PATCHED, LEARNED, FULL_REF, _LOCATIONS) + """
SELECT record_id, city, state, zip, population, matched FROM std"""

BACKFILL_POPULATION = with_(CITIES, ZIP_REF, PATCHED, LEARNED, FULL_REF, _LOCATIONS) + """
SELECT s.record_id, s.city, s.state,
  CASE WHEN s.population IS NULL AND TRIM(s.recipient_country) = 'United States'
    THEN (SELECT MAX(population) FROM full_ref r WHERE lower(r.city) = lower(s.city) AND lower(r.state_id) = lower(s.state))
    ELSE s.population END AS population
FROM std s"""

CITY_LOOKUP_SQL = with_(CITIES, ZIP_REF, CITY_LOOKUP) + "SELECT * FROM city_lookup"

GEOCODE_RECIPIENT_LOCATIONS = with_(CITIES, ZIP_REF, CITY_LOOKUP) + f"""
SELECT t.recipient_city, t.recipient_state, t.recipient_zip_code,
  COALESCE(z.city, c.city, {title_v2('t.recipient_city')}) AS city,
  COALESCE(z.lat, c.lat) AS lat, COALESCE(z.lng, c.lng) AS lng, COALESCE(z.population, c.population) AS population
FROM (SELECT DISTINCT recipient_city, recipient_state, recipient_zip_code FROM general_payments) t
LEFT JOIN zip_ref z ON z.zip_code = substr(TRIM(t.recipient_zip_code), 1, 5)
LEFT JOIN city_lookup c ON c.city_upper = upper(TRIM(t.recipient_city)) AND c.state_upper = upper(TRIM(t.recipient_state))"""

BUILD_DIM_PAYER = with_(TYPED, DEDUPED, CLEANED) + """
SELECT subsidiary_id AS payer_id, MIN(payer_name) AS payer_name FROM cleaned
WHERE subsidiary_id IS NOT NULL GROUP BY subsidiary_id"""

BUILD_DIM_NATURE = with_(TYPED) + f"""
SELECT DISTINCT payment_nature, payment_form FROM typed
WHERE record_id IS NOT NULL AND NOT {CORRUPT} AND payment_nature IS NOT NULL"""

UNPIVOT_PRODUCT_SLOTS = f"""
WITH src AS (SELECT * REPLACE (TRIM(record_id) AS record_id) FROM general_payments WHERE TRIM(record_id) <> '')
SELECT record_id, product_slot, product_name, product_category, product_type, product_ndc
FROM {UNPIVOT} u WHERE product_name IS NOT NULL"""

CLEAN_PRODUCT_SLOTS = f"""
WITH src AS (SELECT * REPLACE (TRIM(record_id) AS record_id) FROM general_payments WHERE TRIM(record_id) <> '')
SELECT record_id, product_slot, product_name, product_category, product_type, product_ndc FROM {UNPIVOT} u"""

BUILD_DIM_PRODUCT = f"""
WITH src AS (SELECT * REPLACE (TRIM(record_id) AS record_id) FROM general_payments WHERE TRIM(record_id) <> '')
SELECT DISTINCT product_name, product_category, product_type, product_ndc FROM {UNPIVOT} u
WHERE product_name IS NOT NULL"""

MERGE_SPECIALTIES = f"""
SELECT TRIM(record_id) AS record_id, {merged_v1()} AS specialties_v1, {merged_v2()} AS specialties_v2
FROM general_payments WHERE TRIM(record_id) <> ''"""

PRIMARY_SPECIALTY = f"""
SELECT TRIM(record_id) AS record_id, {specialty_v1()} AS specialty_v1, {leaf('covered_recipient_specialty_1')} AS specialty_v2
FROM general_payments WHERE TRIM(record_id) <> ''"""

STRIP_SPECIALTY_ROOT = """
SELECT specialty, TRIM(regexp_replace(specialty, '^(?i)(Allopathic|Physician Assistants|Podiatric|Dental|Eye|Chiropractic|Nursing)[^|]*\\|', '')) AS stripped
FROM (SELECT DISTINCT unnest([""" + ", ".join(SPEC_SLOTS) + """]) AS specialty FROM general_payments)
WHERE specialty IS NOT NULL"""

MAP_SPECIALTIES = f"""
SELECT specialty, {synonym('specialty', 'specialty_synonyms', 'original_specialty', 'standardized_specialty')} AS standardized
FROM (SELECT DISTINCT {specialty_v1()} AS specialty FROM general_payments WHERE TRIM(record_id) <> '')
WHERE specialty IS NOT NULL"""

MAP_PRODUCT_CATEGORIES = f"""
SELECT category, {synonym('category', 'category_synonyms', 'original_category', 'standardized_category')} AS standardized
FROM (SELECT DISTINCT unnest([""" + ", ".join(
    f"CASE WHEN TRIM(product_category_or_therapeutic_area_{n}) <> '' THEN {title_v1(f'product_category_or_therapeutic_area_{n}')} END"
    for n in range(1, 6)) + """]) AS category FROM general_payments)
WHERE category IS NOT NULL"""

TITLE_CASE_CITIES = f"""
SELECT city, {title_v1('city')} AS title_v1, {title_v2('city')} AS title_v2
FROM (SELECT DISTINCT recipient_city AS city FROM general_payments WHERE recipient_city IS NOT NULL)"""

_CITY_SUFFIX_STEPS = [("\\bHts\\.?$", "Heights"), ("\\bHgts$", "Heights"), ("\\bHls$", "Hills"),
                      ("\\bSp(r)?gs$", "Springs"), ("\\bTwp$", "Township"), ("\\bFt$", "Fort"),
                      ("\\bMt$", "Mount"), ("\\bSt\\.$", "Saint"), ("\\bSt$", "Saint"),
                      ("\\bSte$", "Sainte")]


def _city_clean(x: str) -> str:
    out = title_v1(x)
    for pattern, repl in _CITY_SUFFIX_STEPS:
        out = f"regexp_replace({out}, '{pattern}', '{repl}')"
    return out


STANDARDIZE_LOCATIONS = f"""
SELECT city, {_city_clean('city')} AS city_clean
FROM (SELECT DISTINCT recipient_city AS city FROM general_payments WHERE recipient_city IS NOT NULL)"""

_LEGAL = "Inc|Incorporated|Llc|L\\.L\\.C|Ltd|Limited|Corp|Corporation|Lp|L\\.P|Co|Company|Plc|Gmbh|A\\.G|S\\.A|S\\.R\\.L|P\\.C"


def _company(x: str) -> str:
    s = title_v1(x)
    s = f"regexp_replace({s}, '\\b({_LEGAL})\\b\\.?', '', 'gi')"
    s = f"regexp_replace({s}, '\\bUsa\\b', 'USA', 'gi')"
    s = f"regexp_replace({s}, '\\bUs$', 'US')"
    s = f"TRIM({s})"
    s = f"regexp_replace({s}, '[,. ]+$', '')"
    s = f"regexp_replace({s}, ' +', ' ', 'g')"
    return f"TRIM({s})"


CLEAN_COMPANY_NAMES = f"""
SELECT payer_name, {_company('payer_name')} AS cleaned
FROM (SELECT DISTINCT submitting_applicable_mfr_or_gpo_name AS payer_name FROM general_payments
      WHERE submitting_applicable_mfr_or_gpo_name IS NOT NULL)"""

STRIP_PRODUCT_SUFFIXES = f"""
SELECT product_name, TRIM(regexp_replace(regexp_replace(regexp_replace(
    replace(replace({title_v1('product_name')}, '(R)', ''), '(TM)', ''),
    ' Collection Kit$', ''), ' Transmitter$', ''), ', [a-zA-Z0-9]$', '')) AS short_name
FROM (SELECT DISTINCT unnest([""" + ", ".join(
    f"name_of_drug_or_biological_or_device_or_supply_{n}" for n in range(1, 6)) + """]) AS product_name FROM general_payments)
WHERE product_name IS NOT NULL"""

EXTRACT_SUBSIDIARY_NAMES = f"""
SELECT subsidiary_name, CASE
  WHEN regexp_matches(subsidiary_name, ',\\s*A Division Of', 'i') THEN TRIM(regexp_extract(subsidiary_name, '^(.*?),\\s*A Division Of', 1, 'is'))
  WHEN regexp_matches(subsidiary_name, '\\(D/b/a', 'i') THEN TRIM(replace(regexp_extract(subsidiary_name, '\\(D/b/a\\s*(.+)$', 1, 'is'), ')', ''))
  WHEN regexp_matches(subsidiary_name, '\\(A/k/a', 'i') THEN TRIM(regexp_extract(subsidiary_name, '^(.*?)\\s*\\(', 1, 's'))
  WHEN regexp_matches(subsidiary_name, ',\\s*A Subsidiary Of', 'i') THEN TRIM(regexp_extract(subsidiary_name, '^(.*?),\\s*A Subsidiary Of', 1, 'is'))
  ELSE {title_v2("TRIM(regexp_replace(subsidiary_name, '\\s+', ' ', 'g'))")} END AS extracted
FROM (SELECT DISTINCT applicable_mfr_or_gpo_making_payment_name AS subsidiary_name FROM general_payments
      WHERE applicable_mfr_or_gpo_making_payment_name IS NOT NULL)"""

IMPUTE_HOSPITAL_NAMES = """
SELECT TRIM(record_id) AS record_id,
  COALESCE(NULLIF(TRIM(teaching_hospital_name), ''), found) AS hospital_name,
  NULLIF(TRIM(teaching_hospital_name), '') IS NULL AND found IS NOT NULL AS imputed
FROM (SELECT *, list_filter(list_transform(
          COALESCE(string_split(recipient_primary_business_street_address_line1, ','), []) ||
          COALESCE(string_split(recipient_primary_business_street_address_line2, ','), []),
          lambda p: TRIM(p)), lambda p: regexp_matches(p, 'hospital|center|clinic', 'i'))[1] AS found
      FROM general_payments)
WHERE TRIM(record_id) <> '' AND covered_recipient_type = 'Covered Recipient Teaching Hospital'"""

ACTIVE_DEMAND_SIGNALS = """
SELECT * FROM demand_forecast
WHERE forecast_signal IS NOT NULL AND lower(forecast_signal) <> lower('MAINTENANCE (Stable Demand)')
  AND state IS NOT NULL AND TRIM(state) <> '' AND upper(state) NOT IN ('AE', 'AP', 'AA')
  AND city IS NOT NULL AND upper(TRIM(city)) NOT IN ('APO', 'FPO', 'DPO')"""

PROFILE_PAYMENTS = with_(TYPED, DEDUPED, CLEANED) + """
SELECT COUNT(*) AS row_count, CAST(COALESCE(SUM(amount_usd), 0) AS DECIMAL(25,2)) AS total_spend,
  CAST(SUM(amount_usd) AS DOUBLE) / CAST(COUNT(amount_usd) AS DOUBLE) AS avg_spend,
  COUNT(DISTINCT NULLIF(TRIM(teaching_hospital_ccn), '')) AS distinct_hospitals,
  COUNT(DISTINCT NULLIF(upper(TRIM(recipient_city)), '')) AS distinct_cities,
  COUNT(DISTINCT NULLIF(TRIM(covered_recipient_specialty_1), '')) AS distinct_specialties
FROM cleaned"""

STAGING_CHECKS = with_(TYPED, STAGED) + """
SELECT check_name, failures, failures = 0 AS passed FROM (
  SELECT 'not_null_record_id' AS check_name, COUNT(*) FILTER (WHERE record_id IS NULL) AS failures FROM staged
  UNION ALL SELECT 'unique_record_id', COUNT(*) FROM (SELECT record_id FROM staged WHERE record_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'not_null_program_year', COUNT(*) FILTER (WHERE program_year IS NULL) FROM staged
  UNION ALL SELECT 'not_null_amount_usd', COUNT(*) FILTER (WHERE amount_usd IS NULL) FROM staged)"""

_STAR = (TYPED, DEDUPED, CLEANED, CITIES, ZIP_REF, PATCHED, LEARNED, FULL_REF, DIM_RECIPIENT, PAYMENT_FACT)

BUILD_DIM_RECIPIENT = with_(*_STAR[:-1]) + "SELECT * FROM dim_recipient"

BUILD_PAYMENT_FACT = with_(TYPED, DEDUPED, CLEANED, PAYMENT_FACT) + "SELECT * FROM fact"

_STAR_MEMBERS = {"recipient": "recipient_id", "payer": "payer_id",
                 "product": "product_name, product_category, product_type", "nature": "payment_nature"}

EXTEND_STAR_SCHEMA = with_(TYPED, DEDUPED, CLEANED, PAYMENT_FACT) + """
, loads AS (SELECT f.*, c.program_year IS NOT DISTINCT FROM 2023 AS early FROM fact f JOIN cleaned c USING (record_id))
""" + " UNION ALL ".join(f"""
SELECT '{name}' AS dimension, COUNT(*) FILTER (early > 0) AS first_members, COUNT(*) FILTER (early = 0) AS new_members,
  CAST(0 AS BIGINT) AS moved_keys, CAST(COALESCE(SUM(late) FILTER (early > 0), 0) AS BIGINT) AS reused_rows
FROM (SELECT COUNT(*) FILTER (early) AS early, COUNT(*) FILTER (NOT early) AS late FROM loads
      {"WHERE concat_ws('|', " + columns + ") NOT IN ('Unknown', 'Unknown|Unknown|Unknown')" if name in ("product", "nature") else ""}
      GROUP BY {columns})""" for name, columns in _STAR_MEMBERS.items())

MISSING_FROM_FACT = with_(TYPED, DEDUPED, CLEANED, PAYMENT_FACT) + """
SELECT COUNT(*) AS missing_rows, CAST(COALESCE(SUM(amount_usd), 0) AS DECIMAL(25,2)) AS missing_value
FROM cleaned WHERE record_id NOT IN (SELECT record_id FROM fact)"""

RECONCILE_STAGES = with_(TYPED, DEDUPED, CLEANED, PAYMENT_FACT) + """
SELECT stage, row_count, total_spend, format('{:,.2f}', total_spend) AS total_spend_formatted FROM (
  SELECT 'raw' AS stage, COUNT(*) AS row_count, CAST(COALESCE(SUM(amount_usd), 0) AS DECIMAL(25,2)) AS total_spend FROM typed
  UNION ALL SELECT 'cleaned', COUNT(*), CAST(COALESCE(SUM(amount_usd), 0) AS DECIMAL(25,2)) FROM cleaned
  UNION ALL SELECT 'fact', COUNT(*), CAST(COALESCE(SUM(amount_usd), 0) AS DECIMAL(25,2)) FROM fact)"""

BUILD_PRODUCT_FACT = with_(TYPED, STAGED) + f"""
, src AS (SELECT * FROM staged WHERE amount_usd IS NOT NULL)
SELECT md5(record_id || '-' || product_slot) AS payment_id, record_id, product_slot, amount_usd, payment_date,
  program_year, payment_nature, payment_form, subsidiary_id, recipient_profile_id, teaching_hospital_ccn,
  recipient_type, product_name, product_category, product_type, product_ndc
FROM {UNPIVOT} u WHERE product_name IS NOT NULL"""

_LABEL = "CASE WHEN d.specialty IS NULL OR d.specialty = '' THEN 'Unknown Specialty' ELSE d.specialty END"
_TIER = ("CASE WHEN {t} > 50000 THEN 'Platinum (Top 1%)' WHEN {t} > 10000 THEN 'Gold (Top 10%)' "
         "ELSE 'Standard' END")

SPEND_CONCENTRATION = with_(*_STAR) + f"""
, totals AS (SELECT recipient_id, CAST(SUM(amount_usd) AS DECIMAL(25,2)) AS total_life_spend FROM fact GROUP BY 1),
ranked AS (
  SELECT *, COUNT(*) OVER () AS n,
    RANK() OVER (ORDER BY total_life_spend) - 1 AS n_less,
    SUM(total_life_spend) OVER (ORDER BY total_life_spend RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sum_le,
    SUM(total_life_spend) OVER () AS sum_all
  FROM totals)
SELECT r.recipient_id, r.total_life_spend,
  CASE WHEN n = 1 THEN 0.0 ELSE CAST(n_less AS DOUBLE) / CAST(n - 1 AS DOUBLE) END AS pct_of_doctor,
  CAST(sum_le AS DOUBLE) / CAST(sum_all AS DOUBLE) AS pct_of_spend,
  {_TIER.format(t='r.total_life_spend')} AS recipient_tier,
  d.recipient_name, d.city, d.state, {_LABEL} AS specialty
FROM ranked r LEFT JOIN dim_recipient d USING (recipient_id)
WHERE r.total_life_spend > 0"""

PRODUCT_SPEND_BY_MONTH = with_(*_STAR, CALENDAR_V1) + f"""
SELECT c.month_name, c.month, f.product_name, COALESCE(f.product_category, 'Uncategorized') AS product_category,
  f.payment_nature, {_LABEL} AS specialty, d.state,
  CAST(SUM(f.amount_usd) AS DECIMAL(25,2)) AS total_spend, COUNT(DISTINCT f.recipient_id) AS total_physicians
FROM fact f JOIN calendar_v1 c ON c.full_date = f.payment_date JOIN dim_recipient d USING (recipient_id)
GROUP BY ALL"""

RISK_MATRIX = with_(*_STAR) + f"""
SELECT substr(d.zip, 1, 5) AS zip, COALESCE(r.state_id, d.state) AS state, {_LABEL} AS specialty, f.payment_nature,
  COUNT(DISTINCT f.recipient_id) AS total_physicians, CAST(SUM(f.amount_usd) AS DECIMAL(25,2)) AS total_risk_exposure,
  CAST(SUM(f.amount_usd) AS DOUBLE) / CAST(COUNT(f.amount_usd) AS DOUBLE) AS avg_payment_size,
  MAX(f.amount_usd) AS max_payment_size
FROM fact f JOIN dim_recipient d USING (recipient_id) LEFT JOIN full_ref r ON r.zip_code = substr(d.zip, 1, 5)
WHERE d.zip IS NOT NULL AND d.zip <> ''
GROUP BY ALL HAVING SUM(f.amount_usd) > 5000"""


def _miles(lat: float, lng: float) -> str:
    return (f"(2 * 6370986.0 * asin(sqrt(pow(sin((radians({lat}) - radians(la)) / 2), 2) + "
            f"cos(radians(la)) * cos(radians({lat})) * pow(sin((radians({lng}) - radians(ln)) / 2), 2))) / 1609.34)")


_HUBS = [(29.76, -95.36), (41.87, -87.62), (40.71, -74.00), (39.95, -75.16), (32.77, -96.79)]

REMOTE_DEVICE_CLUSTERS = with_(*_STAR) + f"""
, sig AS (SELECT lower(city) AS c, lower(state) AS s, lower(product_name) AS p, MAX(forecast_signal) AS forecast_signal
          FROM demand_forecast WHERE forecast_signal IS NOT NULL GROUP BY 1, 2, 3),
rows AS (
  SELECT f.product_category, f.amount_usd, d.city, d.state, d.lat, d.lng,
    CAST(d.lat AS DOUBLE) AS la, CAST(d.lng AS DOUBLE) AS ln, COALESCE(sig.forecast_signal, 'NO SIGNAL') AS forecast_signal
  FROM fact f JOIN dim_recipient d USING (recipient_id)
  LEFT JOIN sig ON sig.c = lower(d.city) AND sig.s = lower(d.state) AND sig.p = lower(f.product_name)
  WHERE contains(lower(f.product_type), 'device') AND d.lat IS NOT NULL),
dist AS (SELECT *, least({", ".join(_miles(a, b) for a, b in _HUBS)}) AS nearest_hub_distance_miles FROM rows)
SELECT CAST(round(lat, 2) AS DECIMAL(10,2)) AS lat_cluster, CAST(round(lng, 2) AS DECIMAL(10,2)) AS lng_cluster,
  state, city, product_category, forecast_signal, nearest_hub_distance_miles,
  COUNT(*) AS total_unit_volume, CAST(SUM(amount_usd) AS DECIMAL(25,2)) AS total_cluster_value
FROM dist WHERE nearest_hub_distance_miles > 250 GROUP BY ALL"""

TIERED_SPEND_SAMPLE = with_(TYPED, DEDUPED, CLEANED, PAYMENT_FACT, CALENDAR_V1) + f"""
, period AS (SELECT * FROM fact WHERE payment_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'),
tiers AS (SELECT recipient_id, {_TIER.format(t='SUM(amount_usd)')} AS recipient_tier FROM period GROUP BY 1)
SELECT c.month_name, c.month, p.product_name, cl.payment_nature, t.recipient_tier,
  CAST(SUM(p.amount_usd) AS DECIMAL(25,2)) AS total_spend, COUNT(DISTINCT p.record_id) AS total_transactions
FROM period p JOIN calendar_v1 c ON c.full_date = p.payment_date JOIN tiers t USING (recipient_id)
JOIN cleaned cl USING (record_id)
GROUP BY ALL
ORDER BY c.month NULLS FIRST, c.month_name NULLS FIRST, p.product_name NULLS FIRST, cl.payment_nature NULLS FIRST,
  t.recipient_tier NULLS FIRST LIMIT 5000"""

ALLOCATION_RISK_SAMPLE = with_(*_STAR) + """
SELECT d.zip AS recipient_zip, d.specialty,
  CASE WHEN f.product_name = 'Unknown' THEN 'Unallocated' ELSE 'Allocated' END AS allocation_status,
  CAST(SUM(f.amount_usd) AS DOUBLE) / CAST(COUNT(f.amount_usd) AS DOUBLE) AS avg_payment_size,
  MAX(f.amount_usd) AS max_payment_size, CAST(SUM(f.amount_usd) AS DECIMAL(25,2)) AS total_risk_exposure
FROM fact f LEFT JOIN dim_recipient d USING (recipient_id)
WHERE f.amount_usd > 100
GROUP BY ALL HAVING SUM(f.amount_usd) > 5000
ORDER BY recipient_zip NULLS FIRST, specialty NULLS FIRST, allocation_status NULLS FIRST LIMIT 5000"""

HUB_ASSIGNMENT_SAMPLE = with_(*_STAR[:-1]) + f"""
, cats AS (
  SELECT recipient_id, {synonym('pcat', 'category_synonyms', 'original_category', 'standardized_category')} AS product_category
  FROM (SELECT recipient_id, CASE WHEN TRIM(product_category_or_therapeutic_area_1) <> '' THEN
          {title_v1('product_category_or_therapeutic_area_1')} END AS pcat FROM cleaned))
SELECT CAST(round(d.lat, 1) AS DECIMAL(10,1)) AS lat_cluster, CAST(round(d.lng, 1) AS DECIMAL(10,1)) AS lng_cluster,
  CASE WHEN d.lat BETWEEN 28 AND 32 AND d.lng BETWEEN -98 AND -94 THEN 'Hub: Houston'
       WHEN d.lat BETWEEN 39 AND 42 AND d.lng BETWEEN -75 AND -72 THEN 'Hub: NYC'
       WHEN d.lat BETWEEN 40 AND 43 AND d.lng BETWEEN -89 AND -86 THEN 'Hub: Chicago'
       ELSE 'served_by_national_dc' END AS logistics_hub_assignment,
  COUNT(*) AS total_unit_volume
FROM cats c JOIN dim_recipient d USING (recipient_id)
WHERE (contains(lower(c.product_category), 'device') OR contains(lower(c.product_category), 'supply'))
  AND d.lat IS NOT NULL
GROUP BY ALL ORDER BY 1, 2, 3 LIMIT 5000"""

ZSCORE_ALERTS = with_(*_STAR) + f"""
, totals AS (
  SELECT t.recipient_id, COALESCE({_LABEL}, 'Unknown Specialty') AS specialty, t.total_spend FROM
  (SELECT recipient_id, CAST(SUM(amount_usd) AS DECIMAL(25,2)) AS total_spend FROM fact GROUP BY 1) t
  LEFT JOIN dim_recipient d USING (recipient_id)),
peers AS (SELECT specialty, CAST(SUM(total_spend) AS DOUBLE) / CAST(COUNT(total_spend) AS DOUBLE) AS peer_mean,
                 stddev_samp(CAST(total_spend AS DOUBLE)) AS peer_stddev FROM totals GROUP BY 1)
SELECT recipient_id, specialty, total_spend, peer_mean, peer_stddev,
  (CAST(total_spend AS DOUBLE) - peer_mean) / peer_stddev AS z_score
FROM totals JOIN peers USING (specialty)
WHERE peer_stddev IS NOT NULL AND peer_stddev > 0 AND (CAST(total_spend AS DOUBLE) - peer_mean) / peer_stddev > 3"""

RANK_PAYERS = with_(TYPED, DEDUPED, CLEANED, PAYMENT_FACT) + f"""
, per AS (
  SELECT {_company('c.payer_name')} AS company, CAST(SUM(f.amount_usd) AS DECIMAL(25,2)) AS total_spend, COUNT(*) AS payments
  FROM fact f JOIN cleaned c USING (record_id) WHERE c.payer_name IS NOT NULL GROUP BY 1)
SELECT company, total_spend, payments,
  CAST(total_spend AS DOUBLE) / CAST(SUM(total_spend) OVER () AS DOUBLE) AS spend_share,
  CAST(RANK() OVER (ORDER BY total_spend DESC) AS INTEGER) AS spend_rank
FROM per"""

ADD_COORDINATES = with_(*_STAR[:-1]) + """
SELECT d.recipient_id, d.zip, r.lat, r.lng FROM dim_recipient d LEFT JOIN full_ref r ON r.zip_code = d.zip"""

LAND_RAW_PAYMENTS = "SELECT COUNT(*) AS loaded_rows FROM general_payments"

INCREMENTAL_PAYMENT_LOAD = with_(TYPED, DEDUPED) + """
SELECT record_id, publication_date, amount_usd, payment_date FROM deduped"""

FACT_RELATIONSHIP_CHECKS = with_(TYPED, STAGED) + f"""
, src AS (SELECT * FROM staged WHERE amount_usd IS NOT NULL),
pf AS (SELECT * FROM {UNPIVOT} u WHERE product_name IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(DATE '2013-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d)
SELECT check_name, failures, failures = 0 AS passed FROM (
  SELECT 'payment_date' AS check_name, COUNT(*) AS failures FROM pf WHERE payment_date IS NOT NULL AND payment_date NOT IN (SELECT d FROM cal)
  UNION ALL SELECT 'payment_nature', COUNT(*) FROM pf WHERE payment_nature IS NOT NULL
    AND payment_nature NOT IN (SELECT payment_nature FROM staged WHERE payment_nature IS NOT NULL)
  UNION ALL SELECT 'recipient_profile_id', COUNT(*) FROM pf WHERE recipient_profile_id IS NOT NULL
    AND recipient_type = 'Covered Recipient Physician'
    AND recipient_profile_id NOT IN (SELECT recipient_profile_id FROM staged WHERE recipient_type = 'Covered Recipient Physician' AND recipient_profile_id IS NOT NULL)
  UNION ALL SELECT 'teaching_hospital_ccn', COUNT(*) FROM pf WHERE teaching_hospital_ccn IS NOT NULL
    AND teaching_hospital_ccn NOT IN (SELECT teaching_hospital_ccn FROM staged WHERE recipient_type = 'Covered Recipient Teaching Hospital' AND teaching_hospital_ccn IS NOT NULL)
  UNION ALL SELECT 'subsidiary_id', COUNT(*) FROM pf WHERE subsidiary_id IS NOT NULL
    AND subsidiary_id NOT IN (SELECT subsidiary_id FROM staged WHERE subsidiary_id IS NOT NULL))"""

UPSERT_SYNONYM_MAPS = """
WITH edits AS (
  SELECT map_name, TRIM(original_value) AS k, TRIM(standardized_value) AS v, submitted_at FROM synonym_updates
  WHERE NULLIF(TRIM(original_value), '') IS NOT NULL AND NULLIF(TRIM(standardized_value), '') IS NOT NULL),
latest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY map_name, k ORDER BY submitted_at DESC NULLS LAST, v DESC) AS rn FROM edits) WHERE rn = 1),
targets AS (
  SELECT 'category' AS map_name, original_category AS o, standardized_category AS s, created_at FROM category_synonyms
  UNION ALL SELECT 'specialty', original_specialty, standardized_specialty, created_at FROM specialty_synonyms)
SELECT COALESCE(t.map_name, l.map_name) AS map_name, COALESCE(t.o, l.k) AS original_value,
  COALESCE(l.v, t.s) AS standardized_value, CASE WHEN t.o IS NOT NULL THEN t.created_at ELSE l.submitted_at END AS created_at
FROM targets t FULL OUTER JOIN latest l ON l.map_name = t.map_name AND l.k = TRIM(t.o)"""


# Query name -> reference SQL.
EXPLAIN_LOST_PAYMENTS = with_(TYPED, DEDUPED) + f"""
, all_rows AS (
  SELECT amount_usd, CASE WHEN record_id IS NULL THEN 'no record id' ELSE 'superseded' END AS outcome, 1 AS n FROM typed
  UNION ALL
  SELECT amount_usd, 'superseded', -1 FROM deduped
  UNION ALL
  SELECT amount_usd, CASE WHEN {CORRUPT} THEN 'corrupt' WHEN amount_usd IS NULL THEN 'no amount'
      WHEN payment_date IS NULL OR payment_date NOT BETWEEN DATE '2020-01-01' AND DATE '2030-12-14' THEN 'date outside calendar'
      WHEN {blank_null('covered_recipient_profile_id')} IS NULL AND teaching_hospital_ccn IS NULL THEN 'no recipient'
      WHEN subsidiary_id IS NULL THEN 'no payer' ELSE 'in fact' END, 1 FROM deduped
)
SELECT outcome, COALESCE(SUM(n), 0) AS row_count, COALESCE(SUM(n * amount_usd), 0) AS total_spend
FROM (SELECT unnest(['no record id', 'superseded', 'corrupt', 'no amount', 'date outside calendar', 'no recipient',
                     'no payer', 'in fact']) AS outcome) LEFT JOIN all_rows USING (outcome) GROUP BY outcome"""

# A payment begins a new period if the recipient's previous payment day was spent elsewhere.
BUILD_RECIPIENT_HISTORY = with_(TYPED, DEDUPED, CLEANED) + f"""
, placed AS (
  SELECT recipient_id, record_id, amount_usd, upper({blank_null('recipient_state')}) AS state,
    {blank_null('recipient_zip_code')}[:5] AS zip,
    CASE WHEN payment_date < DATE '2013-01-01' AND program_year IS NOT NULL
      THEN CAST(try_strptime(lpad(CAST(program_year AS VARCHAR), 4, '0') || '-' || month(payment_date) || '-' || day(payment_date), '%Y-%m-%d') AS DATE)
      ELSE payment_date END AS day
  FROM cleaned WHERE recipient_id IS NOT NULL
), days AS (
  SELECT DISTINCT ON (recipient_id, day) recipient_id, day, COALESCE(state, '-') || '/' || COALESCE(zip, '-') AS place, state, zip
  FROM placed WHERE day IS NOT NULL AND (state IS NOT NULL OR zip IS NOT NULL) ORDER BY recipient_id, day, record_id DESC
), begun AS (
  SELECT * FROM (SELECT *, lag(place) OVER (PARTITION BY recipient_id ORDER BY day) AS before FROM days)
  WHERE before IS NULL OR before <> place
), periods AS (
  SELECT recipient_id, state, zip, day AS valid_from, lead(day) OVER (PARTITION BY recipient_id ORDER BY day) AS next FROM begun
)
SELECT p.recipient_id, p.state, p.zip, valid_from, CAST(next - INTERVAL 1 DAY AS DATE) AS valid_to, next IS NULL AS is_current,
  COUNT(*) AS payments, COALESCE(SUM(amount_usd), 0) AS total_spend
FROM periods p JOIN placed q ON p.recipient_id = q.recipient_id AND q.day >= valid_from AND (next IS NULL OR q.day < next)
  AND (q.state IS NOT NULL OR q.zip IS NOT NULL)
GROUP BY ALL"""

HIDDEN_PRODUCT_PAYMENTS = with_(TYPED, DEDUPED, CLEANED) + f"""
, src AS (SELECT * FROM cleaned), named AS (
  SELECT record_id, amount_usd, product_name, MIN(product_slot) AS slot FROM {UNPIVOT}
  WHERE product_name IS NOT NULL GROUP BY ALL
)
SELECT product_name, COUNT(*) AS payments, COUNT(*) FILTER (slot > 1) AS hidden_payments,
  COUNT(*) FILTER (slot > 1) / COUNT(*) AS hidden_share, COALESCE(SUM(amount_usd) FILTER (slot > 1), 0) AS hidden_spend
FROM named GROUP BY product_name"""


def _rule_audit(name: str, value: str, pattern: str, limits: dict[str, str]) -> str:
    """Every payment against every rule of the table ``name``."""
    fits = f"lower(trim({value})) LIKE replace(lower(trim(COALESCE({pattern}, '%'))), '_', '\\_') ESCAPE '\\'" + "".join(
        f" AND (r.{limit} IS NULL OR lower(trim(r.{limit})) = lower(trim({held})))" for limit, held in limits.items())
    return f"""
SELECT '{name}' AS rule_set, r.rule_no, COUNT(k) AS matched_payments, COUNT(k) FILTER (first) AS decided_payments,
  COALESCE(SUM(amount_usd) FILTER (first), 0) AS decided_spend
FROM {name} r LEFT JOIN (
  SELECT r.rule_no, 1 AS k, amount_usd, r.rule_no = MIN(r.rule_no) OVER (PARTITION BY record_id) AS first
  FROM cleaned c JOIN {name} r ON {fits}) USING (rule_no) GROUP BY r.rule_no"""


AUDIT_NAME_RULES = with_(TYPED, DEDUPED, CLEANED) + " UNION ALL ".join([
    _rule_audit("hospital_system_rules", f"CASE WHEN contains(recipient_type, 'Hospital') THEN {blank_null('teaching_hospital_name')} END",
                "name_pattern", {"city": "recipient_city", "state": "recipient_state"}),
    _rule_audit("parent_company_rules", "payer_name", "name_pattern", {}),
    _rule_audit("city_name_rules", "COALESCE(recipient_city, '')", "city_pattern",
                {"state": "recipient_state", "zip_code": "trim(recipient_zip_code)[:5]"})])

# Every unknown place against all cities of its state.
MATCH_MISSPELLED_CITIES = with_(CITIES, ZIP_REF, CITY_LOOKUP) + f"""
, places AS (
  SELECT upper({_city_clean('recipient_city')}) AS city_upper, upper(TRIM(recipient_state)) AS state_upper, COUNT(*) AS payments
  FROM general_payments WHERE TRIM(recipient_country) = 'United States' AND TRIM(recipient_city) <> '' AND TRIM(recipient_state) <> ''
  GROUP BY 1, 2
), unknown AS (SELECT * FROM places ANTI JOIN city_lookup USING (city_upper, state_upper)
), near AS (
  SELECT DISTINCT ON (u.city_upper, u.state_upper) u.city_upper, u.state_upper, c.city AS matched_city,
    levenshtein(u.city_upper, c.city_upper) AS distance
  FROM unknown u JOIN city_lookup c ON u.state_upper = c.state_upper
    AND levenshtein(u.city_upper, c.city_upper) <= CASE WHEN length(u.city_upper) <= 6 THEN 1 ELSE 2 END
  ORDER BY u.city_upper, u.state_upper, distance, c.population DESC NULLS LAST, c.city_upper
)
SELECT city_upper, state_upper, matched_city, distance, payments FROM unknown LEFT JOIN near USING (city_upper, state_upper)"""


REFERENCE_SQL = {
    "typed_payments": TYPED_PAYMENTS,
    "dedup_payments": DEDUP_PAYMENTS,
    "purge_corrupt_payments": PURGE_CORRUPT_PAYMENTS,
    "repair_payment_dates": REPAIR_PAYMENT_DATES,
    "build_calendar_v1": BUILD_CALENDAR_V1,
    "build_calendar_v2": BUILD_CALENDAR_V2,
    "load_city_seed": LOAD_CITY_SEED,
    "build_zip_reference": BUILD_ZIP_REFERENCE,
    "patch_zip_reference": PATCH_ZIP_REFERENCE,
    "learn_missing_zips": LEARN_MISSING_ZIPS,
    "standardize_by_zip": STANDARDIZE_BY_ZIP,
    "backfill_population": BACKFILL_POPULATION,
    "city_lookup": CITY_LOOKUP_SQL,
    "geocode_recipient_locations": GEOCODE_RECIPIENT_LOCATIONS,
    "build_dim_payer": BUILD_DIM_PAYER,
    "build_dim_nature": BUILD_DIM_NATURE,
    "extract_subsidiary_names": EXTRACT_SUBSIDIARY_NAMES,
    "active_demand_signals": ACTIVE_DEMAND_SIGNALS,
    "profile_payments": PROFILE_PAYMENTS,
    "build_dim_recipient": BUILD_DIM_RECIPIENT,
    "build_payment_fact": BUILD_PAYMENT_FACT,
    "extend_star_schema": EXTEND_STAR_SCHEMA,
    "build_product_fact": BUILD_PRODUCT_FACT,
    "spend_concentration": SPEND_CONCENTRATION,
    "product_spend_by_month": PRODUCT_SPEND_BY_MONTH,
    "risk_matrix": RISK_MATRIX,
    "remote_device_clusters": REMOTE_DEVICE_CLUSTERS,
    "tiered_spend_sample": TIERED_SPEND_SAMPLE,
    "allocation_risk_sample": ALLOCATION_RISK_SAMPLE,
    "hub_assignment_sample": HUB_ASSIGNMENT_SAMPLE,
    "zscore_alerts": ZSCORE_ALERTS,
    "add_coordinates": ADD_COORDINATES,
    "incremental_payment_load": INCREMENTAL_PAYMENT_LOAD,
    "upsert_synonym_maps": UPSERT_SYNONYM_MAPS,
}
