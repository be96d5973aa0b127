"""Column expressions shared by the operators. All are JVM-side built-ins."""

from flowscope.functions.columns import (
    canonical_label,
    clean_line,
    contains_ci,
    csv_fields,
    delimited_fields,
    field_value,
    finite_or_null,
    finite_or_zero,
    is_finite,
    is_malicious,
    magnitude_band,
    raw_csv_fields,
    strip_cr,
    strip_trailing_cr,
    trim_blanks,
    trim_spaces_tabs,
    utc_day,
    utc_hour,
)
