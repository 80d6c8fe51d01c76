"""Validate email syntax and normalize addresses and domains into grouping keys."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    instr,
    length,
    lit,
    lower,
    octet_length,
    substring_index,
    when,
)

MAX_LOCAL_LENGTH = 64
MAX_ADDRESS_LENGTH = 254

# Special-use top-level domains, which never receive public mail.
RESERVED_TLDS = ("arpa", "invalid", "local", "localhost", "onion", "test")

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on very long values.
_ATOM = r"[\p{L}\p{N}!#$%&'*+/=?^_`{|}~-]++"
_LOCAL_PART = rf"{_ATOM}(?:\.{_ATOM})*+"
_INNER_LABELS = r"(?:(?!-)[\p{L}\p{N}-]{1,63}+(?<!-)\.)++"
_TLD = r"(?!-)[\p{L}\p{N}-]{0,62}\p{L}\z"
_RESERVED_TLD = rf"(?i:{'|'.join(RESERVED_TLDS)})\z"
_LOCAL_LENGTH_LOOKAHEAD = rf"(?=[^@]{{1,{MAX_LOCAL_LENGTH}}}+@)"
_EMAIL_PATTERN = (
    f"^{_LOCAL_LENGTH_LOOKAHEAD}{_LOCAL_PART}@{_INNER_LABELS}(?!{_RESERVED_TLD}){_TLD}"
)
# Fast path for typical short ASCII addresses; twice as fast as the full pattern.
_FAST_PATH_PATTERN = rf"^\w+(?:\.\w+)*+@(?:\p{{Alnum}}+\.)++(?!{_RESERVED_TLD})[a-z]+\z"


def is_valid_email(email: Column) -> Column:
    """Return whether the address is syntactically valid without normalization. Never null."""
    fast_match = (octet_length(email) <= MAX_LOCAL_LENGTH) & email.rlike(
        _FAST_PATH_PATTERN
    )
    full_match = email.rlike(_EMAIL_PATTERN) & (length(email) <= MAX_ADDRESS_LENGTH)
    return email.isNotNull() & (fast_match | full_match)


def email_fault(email: Column) -> Column:
    """Return the first validation error for the address, or null if it is valid."""
    too_long = (instr(email, "@") > MAX_LOCAL_LENGTH + 1) | (
        length(email) > MAX_ADDRESS_LENGTH
    )
    return when(
        ~is_valid_email(email),
        when(email.isNull() | (email == ""), "missing")
        .when(~email.rlike(r"^[^@]*+@[^@]*+\z"), "at_sign")
        .when(~email.rlike(f"^{_LOCAL_PART}@"), "local_part")
        .when(~email.rlike(f"@{_INNER_LABELS}{_TLD}"), "domain")
        .when(too_long, "too_long")
        .otherwise("reserved_domain"),
    )


def normalize_address(email: Column | str = "email") -> Column:
    """Lowercase the address for use as a recipient key, preserving spaces and accents."""
    return lower(email)


def extract_domain(email: Column | str = "email") -> Column:
    """Return the lowercased text after the last ``@``, or null if there is no ``@``."""
    return when(contains(email, lit("@")), lower(substring_index(email, "@", -1)))
