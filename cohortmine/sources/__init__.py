"""Readers and writers: registry lines, site lookup, wide cohort export."""

from cohortmine.sources.csv import export_csv, json_arrays, read_cohort_csv, read_lookup_csv
from cohortmine.sources.registry import (
    MALIGNANT_STATUSES,
    NUMERIC_FIELDS,
    RECORD_LAYOUT,
    cast_record_fields,
    decode_fixed_width,
    filter_key_length,
    filter_status,
    lines_to_events,
    read_registry_text,
)
from cohortmine.sources.tables import (
    cohort_export,
    cohort_export_raw,
    registry_lines,
    site_codes,
    type_cohort_export,
)
from cohortmine.sources.tables_io import read_table, write_table

__all__ = [
    "MALIGNANT_STATUSES",
    "NUMERIC_FIELDS",
    "RECORD_LAYOUT",
    "cast_record_fields",
    "cohort_export",
    "cohort_export_raw",
    "decode_fixed_width",
    "export_csv",
    "filter_key_length",
    "filter_status",
    "json_arrays",
    "lines_to_events",
    "read_cohort_csv",
    "read_lookup_csv",
    "read_registry_text",
    "read_table",
    "registry_lines",
    "site_codes",
    "type_cohort_export",
    "write_table",
]
