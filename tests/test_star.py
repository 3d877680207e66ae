import pytest

from tallyhouse import schemas
from tallyhouse.sources.constraints import ConstraintError
from tallyhouse.star import queries, sql, tables
from tests.support import assert_same_rows, parametrize_jobs_with_sql, table


@parametrize_jobs_with_sql(
    (queries.dim_cards, sql.DIM_CARDS),
    (queries.dim_merchant, sql.DIM_MERCHANT),
    (queries.dim_users, sql.DIM_USERS),
    (queries.facts_table, sql.FACTS_TABLE),
)
def test_job_matches_reference_sql(check_against_sql, job, sql):
    check_against_sql(job, sql)


def test_merchant_dimension_keeps_first_row_including_nulls(spark):
    transactions = [
        dict(merchant_id=1, mcc=10, merchant_county="Ash"),
        dict(merchant_id=1, mcc=20, merchant_county="Elm", merchant_state="NY"),
        dict(merchant_id=2, mcc=99, merchant_county="Elm"),
        dict(merchant_id=None, mcc=10),
    ]
    categories = [dict(code=10, description=""), dict(code=10, description="Toys")]
    merchants_df = tables.build_merchant_dimension(
        table(spark, schemas.CLEAN_TRANSACTIONS, transactions),
        table(spark, schemas.CLEAN_MCC, categories),
    )
    assert_same_rows(
        merchants_df.select("id", "description", "county", "state").collect(),
        [(1, "", "Ash", None), (2, None, "Elm", None)],
    )


def test_facts_are_numbered_by_id_and_then_by_source_order(scattered):
    rows = [
        dict(id=id_, use_chip=tag)
        for id_, tag in ((10, "c"), (9, "a"), (10, "d"), (9, "b"))
    ]
    facts_df = tables.fact_table(table(scattered, schemas.CLEAN_TRANSACTIONS, rows))
    assert_same_rows(
        facts_df.select("transaction_key", "use_chip").collect(), enumerate("abcd", 1)
    )


def test_fact_table_missing_clean_transactions_is_not_published(
    spark, sample_dir, monkeypatch
):
    build_facts = tables.fact_table
    monkeypatch.setattr(
        tables, "fact_table", lambda df: build_facts(df.filter("NOT is_refund"))
    )
    with pytest.raises(ConstraintError, match="rows in place of"):
        queries.facts_table(spark, sample_dir)
