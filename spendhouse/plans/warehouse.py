"""Lazy handles on every intermediate relation of both pipelines for one input folder.

Each property is a DataFrame plan; nothing runs until a caller writes or collects.
Queries share these plans, so one definition of each relation serves every job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendhouse.functions.text import title_v1
from spendhouse.operators import calendar, dimensions, entities, facts, geography, mappings
from spendhouse.operators.staging import CORE_FIELDS, clean_payments, staged_payments, type_payments
from spendhouse.plans import stages
from spendhouse.sources.cities import load_city_seed
from spendhouse.sources.tables import read_table


# Columns of the cleaned payments that the payment-grain star and its extracts read.
CORE_COLUMNS = [
    "record_id", "program_year", "payment_date", "publication_date", "amount_usd",
    "number_of_payments", "payment_nature", "payment_form", "recipient_type",
    "recipient_profile_id", "teaching_hospital_ccn", "payer_name", "subsidiary_id",
    "covered_recipient_profile_id", "covered_recipient_type", "covered_recipient_npi",
    "teaching_hospital_name", "covered_recipient_first_name", "covered_recipient_last_name",
    *[f"covered_recipient_specialty_{n}" for n in range(1, 7)],
    "recipient_city", "recipient_state", "recipient_zip_code", "recipient_country",
    "name_of_drug_or_biological_or_device_or_supply_1",
    "product_category_or_therapeutic_area_1",
    "indicate_drug_or_biological_or_device_or_supply_1",
]

#: The same columns in the layout that the cleaning chain returns, where names differ.
CLEANED_NAMES = {
    "covered_recipient_profile_id": "recipient_profile_id",
    "covered_recipient_type": "recipient_type", "covered_recipient_npi": "recipient_npi",
    "covered_recipient_first_name": "recipient_first_name",
    "covered_recipient_last_name": "recipient_last_name",
    "covered_recipient_specialty_1": "recipient_specialty",
    "recipient_zip_code": "recipient_zip",
    "name_of_drug_or_biological_or_device_or_supply_1": "product_name_1",
    "product_category_or_therapeutic_area_1": "product_category_1",
    "indicate_drug_or_biological_or_device_or_supply_1": "product_type_1",
    "product_ndc": "product_ndc_1",
}


class Warehouse:
    """Relations of one input folder. With ``share``, relations read by several branches
    of one job (the cleaned payments, the staged rows, the full ZIP reference) are
    written once below the shared folder and read back, so each is computed once and
    the lineage of everything built on them starts at that table."""

    def __init__(self, spark: SparkSession, folder: str, share: bool = False):
        self.spark = spark
        self.folder = folder
        self.share = share

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        if not self.share:
            return df
        from spendhouse.session import new_version_dir
        path = new_version_dir(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # ------------------------------------------------------------------ inputs
    @cached_property
    def raw(self) -> DataFrame:
        return self.table("general_payments")

    @cached_property
    def cities(self) -> DataFrame:
        return load_city_seed(self.table("us_cities"))

    # ------------------------------------------------------------------ staging
    @cached_property
    def typed(self) -> DataFrame:
        return type_payments(self.raw)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Typed, one row per record_id, corrupt records removed (core columns)."""
        return self._shared(clean_payments(self.raw, CORE_FIELDS).select(*CORE_COLUMNS), "cleaned_payments")

    def use_cleaned(self, payments: DataFrame) -> None:
        """Build dimensions and fact from payments that went through the whole cleaning chain.

        Their categories and specialties are mapped already, so the synonym maps are emptied:
        a second pass would map some values on to another one."""
        for lookup in ("category_lookup", "specialty_lookup"):
            self.__dict__[lookup] = getattr(self, lookup).where(F.lit(False))
        merged = {f"covered_recipient_specialty_{n}": F.lit(None).cast("string") for n in range(2, 7)}
        self.__dict__["cleaned"] = payments.select(*[
            merged.get(c, F.col(CLEANED_NAMES.get(c, c))).alias(c) for c in [*CORE_COLUMNS, "product_ndc"]])

    @cached_property
    def staged(self) -> DataFrame:
        """Typed and purged, not de-duplicated, payment dates repaired."""
        return staged_payments(self.raw)

    @cached_property
    def staged_v2(self) -> DataFrame:
        return self._shared(stages.staged_v2(self.raw), "staged_payments_v2")

    # ------------------------------------------------------------------ geography
    @cached_property
    def zip_reference(self) -> DataFrame:
        return geography.build_zip_reference(self.cities)

    @cached_property
    def patched_reference(self) -> DataFrame:
        return geography.patch_zip_reference(self.zip_reference, self.table("zip_patches"))

    @cached_property
    def learned_zips(self) -> DataFrame:
        return geography.learn_missing_zips(self.raw, self.patched_reference)

    @cached_property
    def full_reference(self) -> DataFrame:
        """Seed codes, manual patches and learned codes."""
        return self._shared(geography.append_learned_zips(self.patched_reference, self.learned_zips),
                            "zip_reference")

    @cached_property
    def city_lookup(self) -> DataFrame:
        return geography.city_lookup(self.zip_reference)

    # ------------------------------------------------------------------ synonym maps
    @cached_property
    def category_lookup(self) -> DataFrame:
        return mappings.synonym_lookup(self.table("category_synonyms"), "original_category",
                                       "standardized_category")

    @cached_property
    def specialty_lookup(self) -> DataFrame:
        return mappings.synonym_lookup(self.table("specialty_synonyms"), "original_specialty",
                                       "standardized_specialty")

    # ------------------------------------------------------------------ name rules
    @cached_property
    def hospital_rules(self) -> DataFrame:
        return self.table("hospital_system_rules")

    @cached_property
    def company_rules(self) -> DataFrame:
        return self.table("parent_company_rules")

    @cached_property
    def city_rules(self) -> DataFrame:
        return self.table("city_name_rules")

    def cleaning_steps(self) -> list:
        """The first pipeline's cleaning chain over this folder's lookups and rules."""
        return stages.cleaning_steps(self.raw, self.full_reference, self.category_lookup, self.specialty_lookup,
                                     self.hospital_rules, self.company_rules)

    @cached_property
    def fully_cleaned(self) -> DataFrame:
        """Staged payments after the whole chain."""
        return stages.clean_payments_v1(stages.stage_payments_v1(self.raw), self.cleaning_steps())

    # ------------------------------------------------------------------ first-style star
    @cached_property
    def dim_recipient(self) -> DataFrame:
        return dimensions.build_dim_recipient(self.cleaned, self.full_reference,
                                              self.specialty_lookup)

    @cached_property
    def dim_payer(self) -> DataFrame:
        return dimensions.build_dim_payer(self.cleaned)

    @cached_property
    def calendar_v1(self) -> DataFrame:
        return calendar.build_calendar_v1(self.spark)

    @cached_property
    def calendar_v2(self) -> DataFrame:
        return calendar.build_calendar_v2(self.spark)

    @cached_property
    def payment_fact(self) -> DataFrame:
        return facts.build_payment_fact(self.cleaned, self.category_lookup)

    @cached_property
    def slot1_categories(self) -> DataFrame:
        """Cleaned payments with their recipient id and mapped slot-1 category."""
        from spendhouse.operators.staging import recipient_id
        rows = self.cleaned.withColumn("recipient_id", recipient_id()).withColumn(
            "product_category",
            F.when(F.trim("product_category_or_therapeutic_area_1") != "",
                   title_v1(F.col("product_category_or_therapeutic_area_1"))))
        return mappings.apply_synonyms(rows.select("record_id", "recipient_id", "product_category"),
                                       "product_category", self.category_lookup)

    # ------------------------------------------------------------------ second-style marts
    @cached_property
    def product_fact(self) -> DataFrame:
        return facts.build_product_fact(self.staged_v2)

    @cached_property
    def dim_physician(self) -> DataFrame:
        return dimensions.build_dim_physician(self.staged_v2, self.zip_reference)

    @cached_property
    def dim_hospital(self) -> DataFrame:
        resolve = lambda df, name, city, state, out: entities.resolve_hospital_systems(
            df, self.hospital_rules, name, city, state, out, "v2")
        return dimensions.build_dim_hospital(self.staged_v2, self.zip_reference, resolve)

    @cached_property
    def dim_company(self) -> DataFrame:
        resolve = lambda df, name, out, style: entities.resolve_parent_companies(df, self.company_rules, name, out, style)
        return dimensions.build_dim_company(self.staged_v2, resolve,
                                            entities.extract_subsidiary_names)

    @cached_property
    def dim_product_v2(self) -> DataFrame:
        from spendhouse.operators.products import unpivot_product_slots
        return dimensions.build_dim_product(unpivot_product_slots(self.staged_v2, [], "v2"))

    @cached_property
    def dim_nature_v2(self) -> DataFrame:
        return dimensions.build_dim_nature(self.staged_v2, with_form=True)

    @cached_property
    def stage_v2(self) -> DataFrame:
        return stages.shape_stage_v2(self.staged_v2)

    def marts(self) -> dict[str, DataFrame]:
        return {"stg_general_payments": self.stage_v2, "dim_physician": self.dim_physician,
                "dim_hospital": self.dim_hospital, "dim_company": self.dim_company,
                "dim_date": self.calendar_v2, "dim_nature_of_payment": self.dim_nature_v2,
                "dim_product": self.dim_product_v2, "fct_payments": self.product_fact}
