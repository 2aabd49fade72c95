"""Each job equals the SQL that states its result, over the test tables, at sf0.01 and on the odd rows
(nulls, repeated rows and repeated keys)."""

import pytest

from jobtide.plans import daily, jobs, sql
from tests.compare import diff, duck

FAST = [
    "read_drops", "skip_bad_drops", "bad_drop_files", "cast_fecha", "drop_catalog", "select_daily_drops",
    "expired_files", "late_drops", "union_offers", "retain_recent", "dedup_latest", "duplicate_sightings",
    "merge_daily", "merge_metrics", "merge_metrics_history", "province_slug", "last_success", "pending_runs",
    "stage_attempts", "replaced_landings", "clean_text", "strip_accents", "fill_missing", "split_location_dash",
    "split_location_comma", "parse_posted_date", "company_from_logo", "join_requirements", "page_url",
    "business_date", "parse_summary_line", "carry_forward_date", "accept_today", "crawl_cutoff", "batch_status",
    "conform_offers", "read_pages", "crawl_health",
]
STORED = ["write_snapshot", "read_snapshot", "write_drops", "snapshot_backfill"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", FAST)
def test_job_matches_sql(spark, folder, con, name):
    problem = diff(getattr(jobs, name)(spark, folder), con, getattr(sql, name.upper() + "_SQL"))
    assert problem is None, problem


@pytest.mark.parametrize("name", STORED)
def test_stored_job_matches_sql(spark, folder, con, name):
    problem = diff(getattr(daily, name)(spark, folder), con, getattr(sql, name.upper() + "_SQL"))
    assert problem is None, problem
