"""Check jobs with exact results against their row-by-row Python and SQL reference versions."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from tallymill import sql
from tallymill.plans import (
    actas,
    audits,
    cleaning,
    consolidation,
    crawl,
    folder_flow,
    geography,
    incremental,
    ingest,
    normalising,
    orchestration,
    progress,
    responses,
    results,
    shop,
    topics,
    vote_totals,
)
from tallymill.sources.schemas import TABLES
from tallymill.streaming import carts, consumers, fan_out, tallies
from tallymill.streaming import shop as shop_streams
from tests.comparing import assert_same_rows, rows_of
from tests.plain import actas as plain_actas
from tests.plain import crawl as plain_crawl
from tests.plain import fetching as plain_fetching
from tests.plain import responses as plain_responses
from tests.plain import shop as plain_shop
from tests.plain import topics as plain_topics
from tests.plain import vote_files as plain_vote_files

JOBS = {
    plain_crawl: [
        geography.geo_provinces,
        geography.geo_districts,
        geography.geo_polling_places,
        geography.district_weights,
        geography.worker_assignments,
        actas.acta_listing,
        actas.acta_summary,
        actas.acta_votes,
        actas.acta_timeline,
        actas.acta_attachments,
        ingest.election_ingest,
        orchestration.election_orchestrate,
        incremental.election_ingest_resume,
        progress.landed_file_scan,
        progress.listing_consolidate,
        progress.listing_resume_page,
        progress.listing_missing_pages,
        progress.page_checkpoint_upsert,
        progress.acta_details_pending,
        progress.crawl_frontier,
        progress.worker_crawl_balance,
    ],
    plain_fetching: [crawl.election_crawl_fetch],
    plain_responses: [
        responses.response_extract,
        responses.response_quarantine,
        responses.response_landing,
        responses.fetch_retry_report,
        responses.fetch_outages,
        responses.acta_detail_upsert,
    ],
    plain_vote_files: [
        cleaning.jsonl_clean,
        cleaning.jsonl_clean_resync,
        cleaning.jsonl_required_stats,
        cleaning.jsonl_fill_missing,
        cleaning.vote_file_damage,
        consolidation.votes_consolidate,
        folder_flow.worker_folder_flow,
        normalising.deep_clean_lines,
        normalising.deep_clean_documents,
        normalising.worker_folder_deep_clean,
        vote_totals.votes_by_department_party,
        vote_totals.vote_pairs_map,
        vote_totals.vote_pairs_reduce,
        vote_totals.consolidated_vote_totals,
        vote_totals.election_totals_end_to_end,
        vote_totals.vote_lines_compact,
        vote_totals.vote_totals_audit,
        vote_totals.vote_lines_field_profile,
    ],
    plain_actas: [
        audits.acta_arithmetic_check,
        audits.listing_detail_reconcile,
        audits.acta_revision_diff,
        audits.attachment_coverage,
        audits.turnout_outliers,
        audits.identical_tallies,
        audits.linked_acta_groups,
        audits.acta_state_history,
        audits.acta_state_durations,
        results.votes_geo_rollup,
        results.district_winners,
        results.turnout_by_province,
        results.count_progress_by_department,
        results.count_progress_curve,
        results.vote_projection,
        results.polling_place_load,
        tallies.stream_vote_totals,
    ],
    plain_topics: [
        topics.topic_partition_stats,
        topics.topic_head,
        topics.topic_offset_gaps,
        topics.consumer_group_lag,
        topics.consumer_lag_history,
        consumers.tally_topic_consume,
        consumers.consumer_group_resume,
        tallies.stream_tally_totals,
    ],
    plain_shop: [
        shop.event_parse,
        shop.event_quarantine,
        shop.event_json_publish,
        shop.event_running_counts,
        shop.event_sessions,
        shop.event_funnel,
        shop.top_products_by_city,
        shop.revenue_cube,
        shop.product_navigation_rank,
        shop_streams.stream_event_filter,
        shop_streams.stream_event_enrich,
        shop_streams.stream_event_counts,
        shop_streams.stream_product_views,
        shop_streams.stream_hourly_activity,
        shop_streams.stream_event_dedup,
        carts.stream_cart_abandonment,
        fan_out.shop_event_stream,
    ],
}
CASES = [
    pytest.param(job, getattr(plain, job.__name__), id=job.__name__)
    for plain, jobs in JOBS.items()
    for job in jobs
]


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Yield a lookup for job results. Jobs are small, so all selected ones run concurrently."""

    def run_job(job, input_dir):
        return rows_of(job(spark, input_dir))

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for case in selected:
            key = case["job"], request.getfixturevalue(
                case.get("data_dir", "sample") + "_dir"
            )
            futures[key] = futures.get(key) or pool.submit(run_job, *key)
        yield lambda job, input_dir: futures[job, input_dir].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "plain_version"), CASES)
def test_job_matches_python_reference(result_of, data_dir, job, plain_version):
    assert_same_rows(result_of(job, data_dir), plain_version(data_dir))


@pytest.mark.parametrize(
    "job", [case.values[0] for case in CASES if sql.has_statement(case.id)]
)
def test_job_matches_sql(result_of, sample_dir, job):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        relation = connection.sql(sql.build_query(job.__name__))
        expected = [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]
    assert_same_rows(result_of(job, sample_dir), expected)
