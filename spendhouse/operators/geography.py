"""ZIP reference, location repair and geocoding jobs.

The ZIP reference is derived from the fixed-size city seed plus a bounded number of
manual patches and learned codes, so joins against it are planned by Spark's
adaptive execution, which turns them into broadcasts once the real size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendhouse.functions.text import blank_to_null, title_v2

ZIP_REFERENCE_COLUMNS = ["zip_code", "city", "state_id", "county_name", "lat", "lng",
                         "population", "military", "ranking"]

US = "United States"


def build_zip_reference(cities: DataFrame) -> DataFrame:
    """One row per ZIP code from the typed city seed. A code listed by several cities
    goes to the most populous (null lowest), then the lowest ranking, then the smallest
    city, state, lat and lng."""
    candidates = (cities.where(F.col("zips").isNotNull())
                  .withColumn("zip_code", F.explode(F.split(F.col("zips"), " ")))
                  .where(F.col("zip_code") != ""))
    w = Window.partitionBy("zip_code").orderBy(
        F.col("population").desc_nulls_last(), F.col("ranking").asc_nulls_last(),
        F.col("city").asc_nulls_last(), F.col("state_id").asc_nulls_last(),
        F.col("lat").asc_nulls_last(), F.col("lng").asc_nulls_last())
    return (candidates.withColumn("_rank", F.row_number().over(w))
            .where("_rank = 1").select(*ZIP_REFERENCE_COLUMNS))


def patch_zip_reference(reference: DataFrame, patches: DataFrame) -> DataFrame:
    """Add manual patches whose code is absent from the reference; existing rows win.
    Several patches of one new code: non-null lat first, then smallest city and state."""
    new = (patches.where(F.col("zip_code").isNotNull())
           .join(reference.select("zip_code"), "zip_code", "left_anti"))
    w = Window.partitionBy("zip_code").orderBy(
        F.col("lat").isNull().asc(), F.col("city").asc_nulls_last(),
        F.col("state_id").asc_nulls_last())
    added = (new.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
             .select("zip_code", "city", "state_id", "county_name",
                     F.col("lat").cast("decimal(10,6)").alias("lat"),
                     F.col("lng").cast("decimal(10,6)").alias("lng"),
                     F.lit(None).cast("bigint").alias("population"),
                     F.lit(None).cast("string").alias("military"),
                     F.lit(None).cast("int").alias("ranking")))
    return reference.select(*ZIP_REFERENCE_COLUMNS).unionByName(added)


def learn_missing_zips(raw: DataFrame, reference: DataFrame, min_votes: int = 6) -> DataFrame:
    """Vote on the city and state of five-character ZIP codes absent from the reference.

    Each raw row with non-blank ZIP and state votes for (city, state) of its code. The
    commonest pair wins (ties: smallest city, null first, then state) and is learned if it
    has at least ``min_votes`` votes. Votes are counted with a map-side partial
    aggregate, so a hot code costs one row per task before the shuffle.
    """
    zip5 = F.substring(F.trim(F.col("recipient_zip_code")), 1, 5)
    votes = (raw.where((F.trim(F.col("recipient_zip_code")) != "")
                       & (F.trim(F.col("recipient_state")) != ""))
             .select(zip5.alias("zip_code"), F.trim(F.col("recipient_city")).alias("city"),
                     F.trim(F.col("recipient_state")).alias("state_id"))
             .where(F.length("zip_code") == 5)
             .groupBy("zip_code", "city", "state_id").agg(F.count(F.lit(1)).alias("votes"))
             .join(reference.select("zip_code"), "zip_code", "left_anti"))
    w = Window.partitionBy("zip_code").orderBy(F.col("votes").desc(),
                                               F.col("city").asc_nulls_first(),
                                               F.col("state_id").asc_nulls_first())
    return (votes.withColumn("_rank", F.row_number().over(w))
            .where((F.col("_rank") == 1) & (F.col("votes") >= min_votes))
            .select("zip_code", "city", "state_id", "votes"))


def append_learned_zips(reference: DataFrame, learned: DataFrame) -> DataFrame:
    """The reference with learned codes appended (no coordinates or population)."""
    added = learned.select(
        "zip_code", "city", "state_id", F.lit(None).cast("string").alias("county_name"),
        F.lit(None).cast("decimal(10,6)").alias("lat"),
        F.lit(None).cast("decimal(10,6)").alias("lng"),
        F.lit(None).cast("bigint").alias("population"),
        F.lit(None).cast("string").alias("military"), F.lit(None).cast("int").alias("ranking"))
    return reference.select(*ZIP_REFERENCE_COLUMNS).unionByName(
        added.join(reference.select("zip_code"), "zip_code", "left_anti"))


def full_zip_reference(raw: DataFrame, cities: DataFrame, patches: DataFrame,
                       min_votes: int = 6) -> DataFrame:
    """Seed codes, then manual patches, then codes learned from the payments."""
    patched = patch_zip_reference(build_zip_reference(cities), patches)
    return append_learned_zips(patched, learn_missing_zips(raw, patched, min_votes))


def standardize_by_zip(df: DataFrame, reference: DataFrame, country_col: str = "recipient_country",
                       city_col: str = "city", state_col: str = "state", zip_col: str = "zip",
                       population_col: str = "population", matched_col: str | None = "matched"
                       ) -> DataFrame:
    """Where the country is the United States and the first five ZIP characters are a
    reference code, overwrite city, state, ZIP and population from the reference. Other
    rows are unchanged; the row count never changes (reference codes are unique). ZIP codes are
    few however many payments there are, so the reference is broadcast and no payment moves."""
    ref = reference.select(F.col("zip_code").alias("_ref_zip"), F.col("city").alias("_ref_city"),
                           F.col("state_id").alias("_ref_state"),
                           F.col("population").alias("_ref_population"))
    key = F.when(F.trim(F.col(country_col)) == US, F.substring(F.col(zip_col), 1, 5))
    joined = df.join(F.broadcast(ref), key == F.col("_ref_zip"), "left")
    hit = F.col("_ref_zip").isNotNull()
    out = joined.withColumns({
        city_col: F.when(hit, F.col("_ref_city")).otherwise(F.col(city_col)),
        state_col: F.when(hit, F.col("_ref_state")).otherwise(F.col(state_col)),
        zip_col: F.when(hit, F.col("_ref_zip")).otherwise(F.col(zip_col)),
        population_col: F.when(hit, F.col("_ref_population")).otherwise(F.col(population_col)),
    })
    if matched_col:
        out = out.withColumn(matched_col, hit)
    return out.drop("_ref_zip", "_ref_city", "_ref_state", "_ref_population")


def backfill_population(df: DataFrame, reference: DataFrame,
                        country_col: str = "recipient_country", city_col: str = "city",
                        state_col: str = "state", population_col: str = "population") -> DataFrame:
    """US rows still lacking a population take the largest population the reference
    records for their city and state (ignoring case). The lookup is aggregated to one
    row per city and state before the join, so the row count never changes."""
    largest = (reference.where(F.col("population").isNotNull())
               .groupBy(F.lower("city").alias("_bf_city"), F.lower("state_id").alias("_bf_state"))
               .agg(F.max("population").alias("_bf_population")))
    needs = F.col(population_col).isNull() & (F.trim(F.col(country_col)) == US)
    joined = df.join(F.broadcast(largest), needs & (F.lower(F.col(city_col)) == F.col("_bf_city"))
                     & (F.lower(F.col(state_col)) == F.col("_bf_state")), "left")
    return (joined.withColumn(population_col, F.coalesce(F.col(population_col), F.col("_bf_population")))
            .drop("_bf_city", "_bf_state", "_bf_population"))


def city_lookup(reference: DataFrame) -> DataFrame:
    """One row per upper-cased city and state: name and coordinates of the most populous
    entry (ties to the largest ZIP), and the largest population."""
    pick = F.struct(F.col("population"), F.col("zip_code"))
    return (reference.where(F.col("city").isNotNull() & F.col("state_id").isNotNull())
            .groupBy(F.upper(F.trim("city")).alias("city_upper"),
                     F.upper(F.trim("state_id")).alias("state_upper"))
            .agg(F.max_by(F.struct("city", "lat", "lng"), pick).alias("_best"),
                 F.max("population").alias("population"))
            .select("city_upper", "state_upper", "_best.city", "_best.lat", "_best.lng",
                    "population"))


def geocode(df: DataFrame, reference: DataFrame, lookup: DataFrame, city_col: str,
            state_col: str, zip_col: str, fallback_city: Column | None = None) -> DataFrame:
    """Attach ``city``, ``lat``, ``lng`` and ``population``: per column the ZIP match
    (first five characters of the trimmed ZIP) wins, then the city-and-state match; the
    city falls back to ``fallback_city`` (second-style title case of the input city).
    State is never changed and no country filter applies."""
    z = reference.select(F.col("zip_code").alias("_gz_zip"), F.col("city").alias("_gz_city"),
                         F.col("lat").alias("_gz_lat"), F.col("lng").alias("_gz_lng"),
                         F.col("population").alias("_gz_population"))
    c = lookup.select(F.col("city_upper").alias("_gc_city_upper"),
                      F.col("state_upper").alias("_gc_state_upper"),
                      F.col("city").alias("_gc_city"), F.col("lat").alias("_gc_lat"),
                      F.col("lng").alias("_gc_lng"), F.col("population").alias("_gc_population"))
    fallback = fallback_city if fallback_city is not None else title_v2(F.col(city_col))
    joined = (df.join(z, F.substring(F.trim(F.col(zip_col)), 1, 5) == F.col("_gz_zip"), "left")
              .join(c, (F.upper(F.trim(F.col(city_col))) == F.col("_gc_city_upper"))
                    & (F.upper(F.trim(F.col(state_col))) == F.col("_gc_state_upper")), "left"))
    out = joined.withColumns({
        "city": F.coalesce(F.col("_gz_city"), F.col("_gc_city"), fallback),
        "lat": F.coalesce(F.col("_gz_lat"), F.col("_gc_lat")),
        "lng": F.coalesce(F.col("_gz_lng"), F.col("_gc_lng")),
        "population": F.coalesce(F.col("_gz_population"), F.col("_gc_population")),
    })
    return out.drop(*[x for x in out.columns if x.startswith("_gz_") or x.startswith("_gc_")])


def payment_locations(raw: DataFrame) -> DataFrame:
    """Trimmed recipient location of every raw row with a record_id, before repair."""
    return (raw.where(blank_to_null(F.col("record_id")).isNotNull())
            .select(F.trim("record_id").alias("record_id"),
                    F.trim("recipient_city").alias("city"),
                    F.trim("recipient_state").alias("state"),
                    F.trim("recipient_zip_code").alias("zip"),
                    F.col("recipient_country"),
                    F.lit(None).cast("bigint").alias("population")))
