"""Every report with a SQL statement of its result returns the same rows as DuckDB over the same tables."""

import os

import pytest

from helpers import assert_same, duck
from lakeforge.plans import geography, pay, quality, reasons, records

CASES = [
    (reasons.termination_reason_counts, reasons.TERMINATION_REASON_COUNTS_SQL),
    (reasons.second_most_frequent_termination_reason, reasons.SECOND_MOST_FREQUENT_TERMINATION_REASON_SQL),
    (reasons.reference_question_sql, reasons.BUSINESS_QUESTION_DUCKDB_SQL),
    (reasons.termination_reason_ranking, reasons.TERMINATION_REASON_RANKING_SQL),
    (reasons.top_termination_reasons, reasons.TOP_TERMINATION_REASONS_SQL),
    (reasons.terminations_by_month, reasons.TERMINATIONS_BY_MONTH_SQL),
    (reasons.hires_and_terminations_by_month, reasons.HIRES_AND_TERMINATIONS_BY_MONTH_SQL),
    (reasons.termination_reason_month_pivot, reasons.TERMINATION_REASON_MONTH_PIVOT_SQL),
    (reasons.tenure_by_termination_reason, reasons.TENURE_BY_TERMINATION_REASON_SQL),
    (reasons.termination_reasons_described, reasons.TERMINATION_REASONS_DESCRIBED_SQL),
    (reasons.top_termination_reasons_by_state, reasons.TOP_TERMINATION_REASONS_BY_STATE_SQL),
    (reasons.age_band_terminations, reasons.AGE_BAND_TERMINATIONS_SQL),
    (reasons.establishment_size_profile, reasons.ESTABLISHMENT_SIZE_PROFILE_SQL),
    (geography.turnover_by_state, geography.TURNOVER_BY_STATE_SQL),
    (geography.records_by_region, geography.RECORDS_BY_REGION_SQL),
    (geography.heavy_hitter_municipalities, geography.HEAVY_HITTER_MUNICIPALITIES_SQL),
    (geography.state_employment_rank, geography.STATE_EMPLOYMENT_RANK_SQL),
    (geography.active_december_by_municipality, geography.ACTIVE_DECEMBER_BY_MUNICIPALITY_SQL),
    (geography.municipality_turnover_ranking, geography.MUNICIPALITY_TURNOVER_RANKING_SQL),
    (geography.unmatched_municipality_codes, geography.UNMATCHED_MUNICIPALITY_CODES_SQL),
    (geography.monthly_headcount_by_state, geography.MONTHLY_HEADCOUNT_BY_STATE_SQL),
    (pay.monthly_pay_totals, pay.MONTHLY_PAY_TOTALS_SQL),
    (pay.monthly_pay_by_state, pay.MONTHLY_PAY_BY_STATE_SQL),
    (pay.pay_month_over_month_by_state, pay.PAY_MONTH_OVER_MONTH_BY_STATE_SQL),
    (pay.average_pay_by_state, pay.AVERAGE_PAY_BY_STATE_SQL),
    (pay.annual_pay_by_occupation, pay.ANNUAL_PAY_BY_OCCUPATION_SQL),
    (pay.top_paying_occupations, pay.TOP_PAYING_OCCUPATIONS_SQL),
    (pay.gender_pay_ratio_by_state, pay.GENDER_PAY_RATIO_BY_STATE_SQL),
    (pay.pay_band_distribution, pay.PAY_BAND_DISTRIBUTION_SQL),
    (pay.december_minimum_wage_check, pay.DECEMBER_MINIMUM_WAGE_CHECK_SQL),
    (records.duplicate_record_report, records.DUPLICATE_RECORD_REPORT_SQL),
    (records.orphan_corrections, records.ORPHAN_CORRECTIONS_SQL),
    (quality.late_file_report, quality.LATE_FILE_REPORT_SQL),
    (quality.file_lineage_summary, quality.FILE_LINEAGE_SUMMARY_SQL),
    (geography.intermittent_work_by_state, geography.INTERMITTENT_WORK_BY_STATE_SQL),
    (reasons.occupation_turnover_ranking, reasons.OCCUPATION_TURNOVER_RANKING_SQL),
    (pay.pay_growth_by_occupation, pay.PAY_GROWTH_BY_OCCUPATION_SQL),
    (pay.schooling_pay_profile, pay.SCHOOLING_PAY_PROFILE_SQL),
    (pay.pay_parse_failure_report, pay.PAY_PARSE_FAILURE_REPORT_SQL),
    (quality.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    (quality.quarantine_unparseable_fields, quality.QUARANTINE_UNPARSEABLE_FIELDS_SQL),
    (records.dedupe_landing_copies, records.DEDUPE_LANDING_COPIES_SQL),
    (records.latest_declaration_per_record, records.LATEST_DECLARATION_PER_RECORD_SQL),
    (quality.file_quality_scorecard, quality.FILE_QUALITY_SCORECARD_SQL),
    (records.corrections_latest_per_field, records.CORRECTIONS_LATEST_PER_FIELD_SQL),
    (records.upsert_late_corrections, records.UPSERT_LATE_CORRECTIONS_SQL),
    (records.publish_silver_records, records.PUBLISH_SILVER_RECORDS_SQL),
    (quality.header_name_map, quality.HEADER_NAME_MAP_SQL),
    (quality.header_drift_report, quality.HEADER_DRIFT_REPORT_SQL),
    (geography.activity_state_cube, geography.ACTIVITY_STATE_CUBE_SQL),
    (reasons.employment_duration_curve, reasons.EMPLOYMENT_DURATION_CURVE_SQL),
    (pay.age_pay_curve, pay.AGE_PAY_CURVE_SQL),
    (records.contradictory_records, records.CONTRADICTORY_RECORDS_SQL),
    (reasons.hire_cohort_retention, reasons.HIRE_COHORT_RETENTION_SQL),
    (records.correction_channel_profile, records.CORRECTION_CHANNEL_PROFILE_SQL),
]

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, dataset, job, sql):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(os.environ["TEST_DATA_DIR"].rstrip("/")), dataset)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
