"""Test pagination offline against fake endpoints. All records and malformed responses are synthetic."""

import io
import json
import urllib.error
import urllib.request

import pytest

from claimloom.errors import PageError
from claimloom.jobs.explore import explore_api
from claimloom.jobs.extract import plan_resumption
from claimloom.operators.slices import Slice
from claimloom.schema import PAGES, RUNS
from claimloom.sources.endpoints import HttpEndpoint, PageRequest
from claimloom.sources.paged_api import Pace, fetch_runs, scan_slice
from tests.compare import assert_same_rows, collect_rows
from tests.rows import to_dataframe, run

DRUGX_SLICE = Slice("gnrc_name", "Drugx")
RECORDS = [
    {"gnrc_name": drug, "Note": note}
    for drug in ("Drugx", "drugx")
    for note in [None, "", "a", "a", *"bcdefg"]
]


def make_fake_endpoint(records, overrides=None):
    """Return a fake endpoint that paginates ``records``. ``overrides`` maps offsets to replacement response bodies."""

    def endpoint(request):
        field = request.filter_field
        matching = [
            record
            for record in records
            if field is None or record[field] == request.filter_value
        ]
        return (overrides or {}).get(
            request.offset, json.dumps(matching[request.offset :][: request.size])
        )

    return endpoint


@pytest.mark.parametrize(
    ("page_size", "concurrency"), [(3, 1), (5, 2), (1, 3), (5000, 4)]
)
def test_scan_is_independent_of_page_size_and_concurrency(
    spark, page_size, concurrency
):
    records = scan_slice(
        spark,
        make_fake_endpoint(RECORDS),
        DRUGX_SLICE,
        page_size=page_size,
        pace=Pace(concurrency),
    )
    assert records.columns == ["gnrc_name", "Note"]
    assert_same_rows(records, [tuple(record.values()) for record in RECORDS[:10]])


def test_inferred_schema_includes_key_present_only_in_last_record(spark):
    records = scan_slice(
        spark,
        make_fake_endpoint(
            [*RECORDS, {"gnrc_name": "Drugx", "Note": "z", "late": "x"}]
        ),
        DRUGX_SLICE,
    )
    assert records.columns == ["gnrc_name", "Note", "late"]


def test_explore_api_counts_each_slice_and_samples_unfiltered_records(spark):
    result = explore_api(
        spark,
        make_fake_endpoint(RECORDS),
        [DRUGX_SLICE, Slice("Note", "a"), Slice("Note", "z")],
        sample_size=12,
    )
    assert (result.columns, result.sample) == (["gnrc_name", "Note"], RECORDS[:12])
    assert_same_rows(
        result.sizes, [("gnrc_name", "Drugx", 10), ("Note", "a", 4), ("Note", "z", 0)]
    )


def test_unmatched_filter_returns_no_rows(spark):
    assert (
        scan_slice(
            spark, make_fake_endpoint(RECORDS), Slice("gnrc_name", "None"), pace=Pace(2)
        ).count()
        == 0
    )


def test_ignores_pages_after_first_partial_page(spark):
    endpoint = make_fake_endpoint(RECORDS, {2: json.dumps(RECORDS[2:3])})
    assert (
        scan_slice(spark, endpoint, DRUGX_SLICE, page_size=2, pace=Pace(3)).count() == 3
    )


@pytest.mark.parametrize("page_size", [0, 5001])
def test_rejects_page_sizes_outside_api_limits(spark, page_size):
    with pytest.raises(ValueError, match="5000"):
        scan_slice(spark, make_fake_endpoint(RECORDS), DRUGX_SLICE, page_size=page_size)


@pytest.mark.parametrize("body", ['[{"gnrc_name": "Dr', '{"error": "busy"}'])
def test_malformed_page_raises_page_error(spark, body):
    with pytest.raises(PageError):
        scan_slice(
            spark,
            make_fake_endpoint(RECORDS, {4: body}),
            DRUGX_SLICE,
            page_size=2,
            pace=Pace(2),
        )


def test_failed_fetch_preserves_saved_pages_and_resumes_at_failed_offset(
    spark, tmp_path
):
    runs = to_dataframe(
        spark, [run(1, page_size=2), run(2, page_size=7, value="drugx")], RUNS
    )
    pages_path = str(tmp_path / "pages")
    unfinished_path = str(tmp_path / "unfinished")

    def get_run_progress():
        saved_pages = spark.read.schema(PAGES).parquet(pages_path)
        assert saved_pages.select("page_id").distinct().count() == saved_pages.count()
        return plan_resumption(runs, saved_pages, unfinished_path).select(
            "run_id", "records_done", "resume_offset"
        )

    with pytest.raises(PageError):
        fetch_runs(
            runs,
            make_fake_endpoint(RECORDS, {6: "<html>"}),
            pages_path,
            Pace(1, pages_per_lane=2),
        )
    assert_same_rows(get_run_progress(), [(1, 6, 6), (2, 10, None)])

    new_pages = fetch_runs(
        spark.read.parquet(unfinished_path),
        make_fake_endpoint(RECORDS),
        pages_path,
        Pace(1, pages_per_lane=2),
    )
    assert collect_rows(new_pages.orderBy("page_id").select("page_offset")) == [
        (6,),
        (8,),
        (10,),
    ]
    assert_same_rows(get_run_progress(), [(1, 10, None), (2, 10, None)])


@pytest.mark.parametrize("status", [503, None])
def test_failed_run_does_not_affect_other_runs(spark, tmp_path, status):
    def endpoint(request):
        if request.filter_value == "failing":
            raise PageError("no answer", status)
        return json.dumps(RECORDS[:3][request.offset :][: request.size])

    runs = to_dataframe(spark, [*map(run, range(50)), run(50, value="failing")], RUNS)
    with pytest.raises(PageError, match="1 runs"):
        fetch_runs(runs, endpoint, str(tmp_path / "pages"), Pace(2))
    saved_pages = spark.read.parquet(str(tmp_path / "pages"))
    assert_same_rows(
        saved_pages.groupBy("http_status").count(), [(200, 100), (status, 1)]
    )
    plan = plan_resumption(runs, saved_pages, str(tmp_path / "unfinished")).filter(
        "status <> 'complete'"
    )
    assert collect_rows(plan.select("run_id", "resume_offset", "failed_requests")) == [
        (50, 0, 1)
    ]


def test_ignores_failure_after_last_page(spark):
    assert (
        scan_slice(
            spark,
            make_fake_endpoint(RECORDS, {12: "<html>"}),
            DRUGX_SLICE,
            page_size=4,
            pace=Pace(4),
        ).count()
        == 10
    )


def test_http_requests_include_filter_size_offset_and_timeout(monkeypatch):
    calls = []

    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        return FakeResponse('[{"a": "é"}]'.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Placeholder URL.
    endpoint = HttpEndpoint({2022: "https://api.invalid/2022?format=json"})
    assert endpoint(PageRequest("gnrc_name", "A,b &c", 50, 100, 2022)) == '[{"a": "é"}]'
    expected_url = "https://api.invalid/2022?format=json&size=50&offset=100&filter%5Bgnrc_name%5D=A%2Cb+%26c"
    assert calls == [(expected_url, 60)]


@pytest.mark.parametrize(
    "error", [TimeoutError(), urllib.error.HTTPError("", 503, "busy", None, None)]
)
def test_http_errors_and_timeouts_raise_page_error(monkeypatch, error):
    def fake_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    with pytest.raises(PageError) as exc_info:
        HttpEndpoint("https://api.invalid")(PageRequest(None, None, 1, 0))
    assert exc_info.value.status == getattr(error, "code", None)
