"""Normalisation of phone numbers and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.columns import ColumnOrName
from rollbook.functions.text import is_full_match, strip

COUNTRY_CODE = "234"

# Prefixes allowed before the ten-digit number, keyed by the rule number reported in audits.
# A local prefix must be followed by a mobile number, which starts with 7, 8 or 9.
INTERNATIONAL_PREFIXES = {1: "234", 2: "+234", 3: "00234"}
LOCAL_PREFIXES = {4: "00", 5: "0", 6: ""}
DOUBLE_ZERO_RULE = 4
NO_MATCH_RULE = 7

_SEPARATOR_PATTERN = r"[\p{IsWhite_Space}-]+"
_PHONE_PATTERN = r"(?:\+|00)?234[0-9]{10}|0{0,2}[789][0-9]{9}"


def _extract_valid_phone(phone: ColumnOrName) -> Column:
    """Return the phone number without separators, or null if no rule matches."""
    # Fast path: nearly all numbers use only ASCII spaces and hyphens, which are far cheaper to remove.
    fast_cleaned = F.replace(F.replace(phone, F.lit(" ")), F.lit("-"))
    regex_cleaned = F.regexp_replace(phone, _SEPARATOR_PATTERN, "")
    return F.coalesce(
        *(
            F.when(is_full_match(col, _PHONE_PATTERN), col)
            for col in (fast_cleaned, regex_cleaned)
        )
    )


def normalise_phone_or_null(phone: ColumnOrName = "phone_number") -> Column:
    """Normalise a phone number to the country code plus ten digits, or null if it is invalid."""
    return F.concat(
        F.lit(COUNTRY_CODE), F.substring(_extract_valid_phone(phone), -10, 10)
    )


def standard_phone(phone: ColumnOrName = "phone_number") -> Column:
    """Apply :func:`normalise_phone_or_null` and replace null with ``''``, as in cleaned tables."""
    return F.coalesce(normalise_phone_or_null(phone), F.lit(""))


def phone_rule(phone: ColumnOrName = "phone_number") -> Column:
    """Return the number of the matching prefix rule, or ``NO_MATCH_RULE`` if none matches."""
    rules = {**INTERNATIONAL_PREFIXES, **LOCAL_PREFIXES}
    # Prefix lengths are unique, so the length of a valid number identifies its rule.
    lengths = [len(prefix) + 10 for prefix in rules.values()]
    rule_by_length = F.map_from_arrays(F.lit(lengths), F.lit(list(rules)))
    return F.coalesce(
        F.try_element_at(rule_by_length, F.length(_extract_valid_phone(phone))),
        F.lit(NO_MATCH_RULE),
    )


def legacy_phone(normalised_phone: ColumnOrName, rule: Column) -> Column:
    """Convert to the legacy export format, which drops the first digit after a local ``00`` prefix."""
    truncated = F.concat(F.lit(COUNTRY_CODE), F.substring(normalised_phone, -9, 9))
    return F.coalesce(F.when(rule == DOUBLE_ZERO_RULE, truncated), normalised_phone)


def normalise_email(email: ColumnOrName = "email") -> Column:
    """Trim and lower-case an email address, returning null if it has no ``@``."""
    return F.when(F.contains(email, F.lit("@")), F.lower(strip(email)))
