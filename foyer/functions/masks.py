"""Masking functions for PII and financial data. Each ignores surrounding spaces and preserves nulls."""

from foyer.functions.conditions import case_when
from foyer.functions.text import extract_digits

# Exactly one '@', with text before it and a dot after it.
EMAIL_PATTERN = r"^[^@]++@[^@.]*+\.[^@]*+\z"


def mask_name(name: str) -> str:
    """'Mira del Tovan' becomes 'Mira T.'; a single word stays."""
    trimmed = f"trim({name})"
    initial = f"left(substring_index({trimmed}, ' ', -1), 1)"
    return f"if(contains({trimmed}, ' '), concat(substring_index({trimmed}, ' ', 1), ' ', {initial}, '.'), {trimmed})"


def mask_email(email: str) -> str:
    """'mira@post.example' becomes 'mi****@p****.example'; a malformed address is hidden whole."""
    address = f"trim({email})"
    mailbox = f"substring_index({address}, '@', 1)"
    domain = f"substring_index({address}, '@', -1)"
    masked = f"concat(left({mailbox}, 2), '****@', left({domain}, 1), '****.', substring_index({domain}, '.', -1))"
    return case_when(
        [
            (f"{address} RLIKE r'{EMAIL_PATTERN}'", masked),
            (f"{email} IS NOT NULL", "'****'"),
        ]
    )


def mask_phone(phone: str) -> str:
    """Mask all but the last four digits. Numbers with fewer than four digits are fully masked."""
    digits = extract_digits(phone)
    return f"concat('******', if(length({digits}) < 4, '', right({digits}, 4)))"


def mask_amount(amount: str) -> str:
    """Replace the amount with a null of the same type."""
    return f"if(false, {amount}, NULL)"
