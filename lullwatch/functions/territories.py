"""Parse territory UIDs, which consist of a six-character type prefix followed by a code."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, substring, when

# Territory type prefixes: a town (commune) and an intermunicipal body (EPCI).
TOWN_PREFIX = "FRCOMM"
EPCI_PREFIX = "FREPCI"


def extract_territory_type(uid: Column) -> Column:
    return substring(uid, 1, 6)


def extract_territory_code(uid: Column) -> Column:
    """Extract the territory code as a string, since leading zeros are significant."""
    return substr(uid, lit(7))


def extract_department_code(uid: Column) -> Column:
    """Extract the first two characters of a town code; null for EPCIs (no department in code)."""
    return when(extract_territory_type(uid) != EPCI_PREFIX, substring(uid, 7, 2))


def get_department_group(uid: Column) -> Column:
    """Return the department grouping key, with all intermunicipal bodies grouped under 'EPCI'."""
    return when(extract_territory_type(uid) == EPCI_PREFIX, "EPCI").otherwise(
        substring(uid, 7, 2)
    )
