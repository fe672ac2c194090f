"""The whole study from files to files: registry text in, cohort and rules out.

For users who hold registry extracts as text files and a lookup as CSV, not a folder of
Parquet tables.  ``study_from_files`` writes the wide cohort as CSV and mines that file
as it reads back, so the rules are those that anybody gets who starts from the published
cohort; ``rules_from_cohort_csv`` is that second half by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortmine.operators.mining import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    association_rules,
)
from cohortmine.operators.reshape import widen_cohort
from cohortmine.plans.cohort import build_cohort
from cohortmine.plans.plain import FREQ_RULE_COLUMNS
from cohortmine.plans.profiles import export_baskets
from cohortmine.session import cut_lineage
from cohortmine.sources.csv import export_csv, read_cohort_csv, read_labels_csv
from cohortmine.sources.registry import drop_byte_order_marks, read_registry_text


def rules_from_cohort_csv(spark: SparkSession, cohort: str, rules_dir: str,
                          min_support: float = DEFAULT_MIN_SUPPORT,
                          min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                          line_breaks: bool = False) -> DataFrame:
    """Order-free rules of a wide cohort CSV (a file or a folder), also written as CSV.

    Cells are read as text and compared exactly: blanks, case and underscores count, and
    only a trailing position tag is removed.  With ``line_breaks`` labels may hold line
    breaks; each file is then read by one task, so leave it off for one very large file.
    Returns antecedent, consequent, confidence and frequency.
    """
    wide = read_cohort_csv(spark, cohort, line_breaks)
    rules = cut_lineage(association_rules(export_baskets(wide), min_support, min_confidence)
                        .select(*FREQ_RULE_COLUMNS), "study-rules")
    export_csv(rules, rules_dir)
    return rules


def study_from_files(spark: SparkSession, lines: str | Sequence[str], lookup: str,
                     out_dir: str, min_support: float = DEFAULT_MIN_SUPPORT,
                     min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Registry text files and a lookup CSV to the cohort CSV and its rules.

    ``lines`` are fixed-width text files or folders of them; a byte-order mark that opens
    a line is dropped before positions are counted, also where files were joined end to
    end.  ``lookup`` has the columns code and description; an empty description counts as
    missing.  Writes ``out_dir/cohort`` and ``out_dir/rules``, replacing those of an earlier
    run, and returns the rules.
    """
    records = drop_byte_order_marks(read_registry_text(spark, lines))
    cohort = build_cohort(records, read_labels_csv(spark, lookup))
    export_csv(widen_cohort(cohort), f"{out_dir}/cohort")
    return rules_from_cohort_csv(spark, f"{out_dir}/cohort", f"{out_dir}/rules", min_support,
                                 min_confidence, line_breaks=True)
