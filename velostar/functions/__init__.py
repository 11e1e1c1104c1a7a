"""Column expressions that clean raw text into typed values."""

from velostar.functions.clean import (
    NO_PROMOTION,
    YES,
    amount,
    as_date,
    as_double,
    as_timestamp,
    flag,
    integer,
    lower_text,
    mask_card,
    null_if_sentinel,
    upper_text,
)
