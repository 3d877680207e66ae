import re

from tallyhouse.cleaning import CARDS
from tallyhouse.quality import profiles, queries, sql
from tallyhouse.quality.quarantine import get_quarantine_spec, write_quarantine
from tests.support import (
    assert_same_rows,
    parametrize_jobs_with_sql,
    physical_plan,
    table,
)


@parametrize_jobs_with_sql(
    (queries.profile_row_counts, sql.PROFILE_ROW_COUNTS),
    (queries.profile_duplicates, sql.PROFILE_DUPLICATES),
    (queries.profile_dropped_rows, sql.PROFILE_DROPPED_ROWS),
    (queries.profile_unreadable_values, sql.PROFILE_UNREADABLE_VALUES),
    (queries.profile_string_lengths, sql.PROFILE_STRING_LENGTHS),
    (queries.profile_distributions, sql.PROFILE_DISTRIBUTIONS),
    (queries.delivery_drift_report, sql.DELIVERY_DRIFT_REPORT),
    (queries.profile_patterns, sql.PROFILE_PATTERNS),
    (queries.top_merchant_countries, sql.TOP_MERCHANT_COUNTRIES),
    (queries.quarantine_dropped_rows, sql.QUARANTINE_DROPPED_ROWS),
    (queries.fact_reference_audit, sql.FACT_REFERENCE_AUDIT),
    (queries.conflicting_id_report, sql.CONFLICTING_ID_REPORT),
    (queries.merchant_location_conflicts, sql.MERCHANT_LOCATION_CONFLICTS),
    (queries.mart_revenue_reconciliation, sql.MART_REVENUE_RECONCILIATION),
)
def test_job_matches_reference_sql(check_against_sql, job, sql):
    check_against_sql(job, sql)


def test_quarantine_preserves_raw_text_and_is_overwritten_on_rerun(spark, warehouse):
    rows = [dict(id=id_, client_id="5") for id_ in ("1", " 1.0", "x", "x")]
    for _ in range(2):
        write_quarantine(table(spark, CARDS.source, rows), CARDS, warehouse)
    assert_same_rows(
        warehouse.read(get_quarantine_spec(CARDS))
        .select("id", "reason", "kept_src_order")
        .collect(),
        [(" 1.0", "duplicate", 1), ("x", "bad_key", None), ("x", "bad_key", None)],
    )


def test_count_duplicates_prefilters_by_hash_then_compares_raw_text(spark):
    # Hashing skips nulls, so the first three rows have the same hash.
    rows = [dict(id="1"), dict(id="1"), dict(client_id="1"), dict(id=""), {}, {}]
    counts_df = profiles.count_duplicates(table(spark, CARDS.source, rows))
    assert re.search(
        r"(?s)HashAggregate\(keys=\[id#.*LeftSemi", physical_plan(counts_df)
    )
    assert counts_df.collect() == [(6, 4, 2)]
