"""Repair of recipient locations: states and ZIPs entered as province and postal code, and
military post recorded under the country where it is stationed. Both read the raw location
fields only, so neither sees the other's output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

US_COUNTRIES = ["United States", "United States Minor Outlying Islands"]

# Postal codes and names of the states and territories.
STATES = {
    "AL": "Alabama", "AK": "Alaska", "AS": "American Samoa", "AZ": "Arizona", "AR": "Arkansas", "CA": "California",
    "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida",
    "GA": "Georgia", "GU": "Guam", "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa",
    "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts",
    "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska",
    "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York",
    "NC": "North Carolina", "ND": "North Dakota", "MP": "Northern Mariana Islands", "OH": "Ohio", "OK": "Oklahoma",
    "OR": "Oregon", "PA": "Pennsylvania", "PR": "Puerto Rico", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont", "VA": "Virginia",
    "VI": "Virgin Islands", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}
MILITARY_STATES = ["AA", "AE", "AP"]

ZIP_SHAPE = r"^\s*\d{5}(-?\d{4})?\s*$"
# Words in the names of military post offices and bases.
POST_OFFICE = r"(?i)\b(APO|FPO|DPO)\b"
BASE_NAME = r"(?i)\b(AB|AFB|AIR BASE|AIR FORCE|AIR STATION|ARMY|BARRACKS|CAMP|FLEET|FORT|NAS|NAVAL|NAVY|NSA)\b"
NAVY_NAME = r"(?i)\b(FLEET|NAS|NAVAL|NAVY|NSA)\b"


def state_code(c: Column) -> Column:
    """Postal code of a state given by its code or name; null for anything else."""
    known = {name.upper(): code for code, name in STATES.items()} | {code: code for code in [*STATES, *MILITARY_STATES]}
    return F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.upper(F.trim(c))]


def _is(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def repair_misrouted_province(df: DataFrame, style: str = "v1", city="raw_city",
                              state="raw_state", zip_code="raw_zip_code", country="raw_country",
                              province="raw_province", postal="raw_postal_code",
                              out_state="recipient_state", out_zip="recipient_zip",
                              out_province="recipient_province") -> DataFrame:
    """US rows with a province: where the state isn't a valid one, a state's code or name in
    the province takes its place; a postal code shaped like a ZIP becomes the ZIP. The second
    style also clears the province on those rows and cuts every ZIP to five digits."""
    applies = F.trim(F.col(country)).isin(US_COUNTRIES) & _is(F.trim(F.col(province)) != "")
    from_province = applies & state_code(F.col(state)).isNull() & state_code(F.col(province)).isNotNull()
    from_postal = applies & _is(F.col(postal).rlike(ZIP_SHAPE))
    if style == "v1":
        return df.withColumns({
            out_state: F.when(from_province, state_code(F.col(province))).otherwise(F.col(out_state)),
            out_zip: F.when(from_postal, F.trim(F.col(postal))).otherwise(F.col(out_zip)),
        })
    written = lambda c: F.when(F.trim(F.col(c)) != "", F.trim(F.col(c)))
    five = F.regexp_extract(F.trim(F.when(from_postal, F.col(postal)).otherwise(F.col(zip_code))), r"^\d{5}", 0)
    return df.withColumns({
        out_state: F.when(from_province, state_code(F.col(province))).otherwise(written(state)),
        out_zip: F.when(five != "", five),
        out_province: F.when(~_is(applies), written(province)),
    })


def repair_military_addresses(df: DataFrame, city="raw_city", state="raw_state",
                              zip_code="raw_zip_code", country="raw_country",
                              province="raw_province", postal="raw_postal_code",
                              out_city="recipient_city", out_state="recipient_state",
                              out_zip="recipient_zip", out_country="recipient_country") -> DataFrame:
    """Give military post under a foreign country its US address.

    Its ZIPs begin with 090 to 098 (state AE), 962 to 966 (AP) or 340 (AA). Civil codes can
    look the same, so a row must also name a post office, a base or a military state. The
    city becomes the post office it names, else Fpo for the navy and Apo for the others."""
    c, p = F.coalesce(F.col(city), F.lit("")), F.coalesce(F.col(province), F.lit(""))
    five = lambda name: F.regexp_extract(F.when(F.col(name).rlike(ZIP_SHAPE), F.trim(F.col(name))).otherwise(""), r"^\d{5}", 0)
    code = F.when(five(postal) != "", five(postal)).otherwise(five(zip_code))
    region = F.when(code.rlike("^09[0-8]"), "AE").when(code.rlike("^96[2-6]"), "AP").when(code.rlike("^340"), "AA")
    place = F.concat_ws(" ", c, p)
    named = (place.rlike(POST_OFFICE) | c.rlike(BASE_NAME) | F.upper(F.trim(p)).isin(MILITARY_STATES)
             | _is(F.upper(F.trim(F.col(state))).isin(MILITARY_STATES)))
    applies = _is(F.col(country).isNotNull() & ~F.trim(F.col(country)).isin(US_COUNTRIES) & region.isNotNull() & named)
    office = F.initcap(F.regexp_extract(place, POST_OFFICE, 1))
    office = F.when(office != "", office).when(c.rlike(NAVY_NAME), "Fpo").otherwise("Apo")
    return df.withColumns({
        out_city: F.when(applies, office).otherwise(F.col(out_city)),
        out_state: F.when(applies, region).otherwise(F.col(out_state)),
        out_zip: F.when(applies, code).otherwise(F.col(out_zip)),
        out_country: F.when(applies, F.lit("United States")).otherwise(F.col(out_country)),
    })
