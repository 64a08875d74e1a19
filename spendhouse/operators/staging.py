"""Typing, de-duplication, corruption purge and date repair of raw payment records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendhouse.functions.text import blank_to_null
from spendhouse.sources.raw import RAW_COLUMNS

MONEY = "decimal(15,2)"

# A plain decimal amount: optional minus, digits, optional point and digits, no commas.
_AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
_INTEGER_PATTERN = r"^-?[0-9]+$"
# month/day/year with one- or two-digit month and day and a four-digit year.
_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# Typed column name -> raw column it is trimmed from (blank becomes null).
TYPED_TEXT = {
    "record_id": "record_id",
    "change_type": "change_type",
    "recipient_type": "covered_recipient_type",
    "recipient_profile_id": "covered_recipient_profile_id",
    "teaching_hospital_ccn": "teaching_hospital_ccn",
    "payer_name": "submitting_applicable_mfr_or_gpo_name",
    "subsidiary_id": "applicable_mfr_or_gpo_making_payment_id",
    "payment_nature": "nature_of_payment_or_transfer_of_value",
    "payment_form": "form_of_payment_or_transfer_of_value",
}

TYPED_COLUMNS = [
    "record_id", "change_type", "program_year", "payment_date", "publication_date",
    "amount_usd", "number_of_payments", "payment_nature", "payment_form", "recipient_type",
    "recipient_profile_id", "teaching_hospital_ccn", "recipient_license_state",
    "payer_name", "subsidiary_id",
]


def parse_integer(c: Column, kind: str = "int") -> Column:
    t = F.trim(c)
    return F.when(t.rlike(_INTEGER_PATTERN), t.try_cast(kind))


def parse_amount(c: Column) -> Column:
    """A plain decimal number rounded half up to cents, else null."""
    t = F.trim(c)
    return F.when(t.rlike(_AMOUNT_PATTERN), t.try_cast("decimal(38,10)")).try_cast(MONEY)


def parse_us_date(c: Column) -> Column:
    """month/day/year text as a date; null unless it names a real calendar day. The
    pattern test fixes the shape (one or two digits, four-digit year); the parser
    checks the calendar."""
    t = F.trim(c)
    return F.when(t.rlike(_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def type_payments(raw: DataFrame) -> DataFrame:
    """Add the typed core fields to raw records, one row per input row.

    Raw columns stay available under their own names for later jobs (Parquet column
    pruning drops the ones a job does not read); ``record_id`` and ``program_year`` are
    replaced by their typed forms.
    """
    typed = {name: blank_to_null(F.col(src)) for name, src in TYPED_TEXT.items()}
    typed.update({
        "program_year": parse_integer(F.col("program_year")),
        "payment_date": parse_us_date(F.col("date_of_payment")),
        "publication_date": parse_us_date(F.col("payment_publication_date")),
        "amount_usd": parse_amount(F.col("total_amount_of_payment_usdollars")),
        "number_of_payments": parse_integer(F.col("number_of_payments_included_in_total_amount")),
        "recipient_license_state": F.coalesce(
            blank_to_null(F.col("covered_recipient_license_state_code1")),
            blank_to_null(F.col("covered_recipient_license_state_code2"))),
    })
    return raw.withColumns(typed)


def latest_version_order() -> list[Column]:
    """Order that puts the surviving version of a re-sent record first."""
    return [F.col("publication_date").desc_nulls_last(),
            F.col("amount_usd").desc_nulls_last(),
            F.col("payment_date").desc_nulls_last()]


#: Raw fields that the payment-grain dimensions, fact and extracts read, most used first.
CORE_FIELDS = [
    "program_year", "submitting_applicable_mfr_or_gpo_name",
    "covered_recipient_profile_id", "teaching_hospital_ccn", "covered_recipient_type",
    "nature_of_payment_or_transfer_of_value", "form_of_payment_or_transfer_of_value",
    "number_of_payments_included_in_total_amount", "applicable_mfr_or_gpo_making_payment_id",
    "covered_recipient_npi", "teaching_hospital_name", "covered_recipient_first_name",
    "covered_recipient_last_name", *[f"covered_recipient_specialty_{n}" for n in range(1, 7)],
    "recipient_city", "recipient_state", "recipient_zip_code", "recipient_country",
    "name_of_drug_or_biological_or_device_or_supply_1", "product_category_or_therapeutic_area_1",
    "indicate_drug_or_biological_or_device_or_supply_1",
]

#: Fields that settle versions equal on the three keys. Those that most jobs read come first:
#: a job that reads no others compares only these, and still keeps the same version.
VERSION_TIE_BREAKERS = CORE_FIELDS + [c for c in RAW_COLUMNS if c not in ("record_id", *CORE_FIELDS)]


#: Bits that mark re-sent ids: 2 MB, which tell a few million of them from the others.
RESENT_MARKS = 1 << 24


def tie_breakers_for(fields: list[str]) -> list[str]:
    """The shortest start of :data:`VERSION_TIE_BREAKERS` that holds all raw ``fields``."""
    return VERSION_TIE_BREAKERS[:max((VERSION_TIE_BREAKERS.index(f) + 1 for f in fields), default=0)]


def dedup_payments(typed: DataFrame, fields: list[str] = VERSION_TIE_BREAKERS) -> DataFrame:
    """One row per non-null record_id: the latest published version of a re-sent record,
    with ``copies`` counting every input row of that id.

    Few records are re-sent, so only rows that may share their id are shuffled (see
    :func:`resent_marks`); the window keeps the top row per id. Name in ``fields`` the raw
    fields that are read afterwards, beside dates and amount: the scan and the shuffle then
    carry little more than those, as versions are told apart by no others.
    """
    tie_breakers = tie_breakers_for(fields)
    # One struct key compares the fields in order, nulls first, like one key per field.
    tie = ([F.expr("struct(" + ", ".join(f"`{c}`" for c in tie_breakers) + ")").asc_nulls_first()]
           if tie_breakers else [])
    w = Window.partitionBy("record_id")
    ordered = w.orderBy(*latest_version_order(), *tie)
    payments = typed.where(F.col("record_id").isNotNull())
    marks, is_marked = resent_marks(payments)
    latest = (payments.join(marks, is_marked, "left_semi")
              .withColumn("copies", F.count(F.lit(1)).over(w))
              .withColumn("_version", F.row_number().over(ordered))
              .where(F.col("_version") == 1)
              .drop("_version"))
    return latest.unionByName(payments.join(marks, is_marked, "left_anti").withColumn("copies", F.lit(1).cast("bigint")))


def resent_marks(payments: DataFrame) -> tuple[DataFrame, Column]:
    """A small table to join with, and the condition that holds for every row whose record_id another row has too.

    Ids found more than once set one of :data:`RESENT_MARKS` bits each, by their hash. The bits are
    broadcast, 64 to a row, so their size is bounded. An id whose bit another one set is marked as well."""
    mark = F.pmod(F.xxhash64("record_id"), F.lit(RESENT_MARKS))
    word, bit = F.shiftright(mark, 6), (mark % 64).cast("int")
    repeated = payments.groupBy("record_id").count().where("count > 1")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit))
    marks = repeated.groupBy(word.alias("_word")).agg(bits.alias("_bits"))
    return F.broadcast(marks), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1)


def corrupt_record(payer_pattern: str = r"^[0-9]+$") -> Column:
    """True for column-shifted records: record_id 'No', a program year before 2000, or a
    payer name matching ``payer_pattern`` (all digits by default). Null year or payer
    never marks a record."""
    bad = ((F.col("record_id") == "No")
           | (F.col("program_year") < 2000)
           | F.col("payer_name").rlike(payer_pattern))
    return F.coalesce(bad, F.lit(False))


def purge_corrupt(df: DataFrame, payer_pattern: str = r"^[0-9]+$",
                  drop_null_id: bool = True) -> DataFrame:
    """Drop column-shifted records (see :func:`corrupt_record`)."""
    kept = df.where(~corrupt_record(payer_pattern))
    if drop_null_id:
        kept = kept.where(F.col("record_id").isNotNull())
    return kept


def repair_dates(df: DataFrame, date_col: str = "payment_date", year_col: str = "program_year",
                 floor: str = "2013-01-01", out_col: str = "repaired_date",
                 flag_col: str | None = "repaired") -> DataFrame:
    """A date before ``floor`` takes its year from ``year_col``, keeping month and day
    (null when that day does not exist in that year)."""
    d = F.col(date_col)
    applies = F.coalesce((d < F.lit(floor).cast("date")) & F.col(year_col).isNotNull(),
                         F.lit(False))
    zero = F.lit(0)
    moved = F.try_make_timestamp_ntz(F.col(year_col).cast("int"), F.month(d), F.dayofmonth(d), zero, zero, zero).cast("date")
    out = df.withColumn(out_col, F.when(applies, moved).otherwise(d))
    if flag_col:
        out = out.withColumn(flag_col, applies)
    return out


def recipient_id(profile_col: str = "covered_recipient_profile_id",
                 ccn_col: str = "teaching_hospital_ccn") -> Column:
    """Trimmed profile id if non-blank, else trimmed CCN (null if neither)."""
    return F.coalesce(blank_to_null(F.col(profile_col)), blank_to_null(F.col(ccn_col)))


def clean_payments(raw: DataFrame, fields: list[str] = VERSION_TIE_BREAKERS) -> DataFrame:
    """Typed, one row per record_id, column-shifted records removed: the first
    pipeline's cleaned payments before any standardisation. ``fields`` are the raw fields
    that the caller reads (see :func:`dedup_payments`).

    Shifted records share the id 'No'; they go first, so they never gather in one task."""
    typed = type_payments(raw).where(F.col("record_id") != "No")
    return purge_corrupt(dedup_payments(typed, fields))


def staged_payments(raw: DataFrame, payer_pattern: str = r"^[0-9]+$") -> DataFrame:
    """Typed rows without null record_id or corrupt records, not de-duplicated, with
    payment dates before 2013 repaired: the rows the second pipeline's marts read."""
    typed = purge_corrupt(type_payments(raw), payer_pattern)
    return (repair_dates(typed, flag_col=None)
            .withColumn("payment_date", F.col("repaired_date")).drop("repaired_date"))
