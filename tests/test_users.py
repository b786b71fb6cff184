"""Tests for API page ingestion, the user tables and their KPIs. All user data is synthetic."""

import io
import json
import urllib.error
import urllib.parse
from dataclasses import replace
from unittest.mock import patch

import pytest

from tests.build import create_df, listed, ordered, page, create_raw_df, user
from tests.compare import watching_writes
from tillbook.cli import main
from tillbook.jobs.exports import publish_audiences, publish_decoded_pages
from tillbook.jobs.users import UserStore
from tillbook.operators.constraints import check_constraints
from tillbook.operators.validation import RejectedInput
from tillbook.plans.users import extractions, kpis
from tillbook.plans.users.flatten import split_records
from tillbook.sources.paged_api import HttpPages, fetch_extractions, read_paged_json
from tillbook.sources.pages import decode_pages, parse_pages

AMEX = "American Express"
SAMPLE_USERS = [
    user(1, 30, "Sales Manager", AMEX, "Austin", "Austin"),
    user(2, 50, "Chief Officer", "Visa", "Dallas", "Dallas"),
    user(3, 35, "product manager", AMEX, "Denver", "Denver"),
    user(4, 34, "Engineer", AMEX, None, "Boston"),
    user(5, None, "Manager"),
    user(6, 22, None, "american express", "Miami"),
    user(7, 20, "Analyst", AMEX, "Reno", "Reno"),
]
EXPECTED_INDICATORS = {
    "percentual_usuarios_lideranca_cartao_premium": 28.57,
    "idade_media_usuarios_lideranca": 38.33,
    "percentual_usuarios_mesmo_cidade_empresa": 57.14,
    "percentual_usuarios_jovens_cartao_premium": 42.86,
}


def fake_api(totals: dict[str, int]) -> HttpPages:
    """Build an in-memory API stub that responds to the first request for each URL with HTTP 429.

    On retries, source 2 always returns HTTP 503 at offset 30 and times out at offset 60.
    """
    requested_urls = set()

    def opener(url, timeout):
        url_parts = urllib.parse.urlsplit(url)
        params = {
            name: int(value) for name, value in urllib.parse.parse_qsl(url_parts.query)
        }
        assert timeout == 30
        if url not in requested_urls:
            requested_urls.add(url)
            raise urllib.error.HTTPError(url, 429, "slow down", {}, None)
        if (url_parts.path, params["skip"]) == ("/2", 30):
            raise urllib.error.HTTPError(url, 503, "busy", {}, None)
        if (url_parts.path, params["skip"]) == ("/2", 60):
            raise TimeoutError
        user_ids = range(totals[url_parts.path])[params["skip"] :][: params["limit"]]
        body = {
            "users": [{"id": user_id} for user_id in user_ids],
            "total": totals[url_parts.path],
        }
        response = io.BytesIO(json.dumps(body).encode())
        response.status = 200
        return response

    return HttpPages(
        "https://api.invalid/{source_id}", retry_pauses=(0,), opener=opener
    )


def test_each_kpi_can_be_computed_independently(spark):
    tables = split_records(create_raw_df(spark, "user_docs", SAMPLE_USERS))
    kpi_functions = (
        kpis.kpi_premium_leaders,
        kpis.kpi_leader_age,
        kpis.kpi_same_city,
        kpis.kpi_young_premium,
    )
    assert [tuple(kpi(tables).first()) for kpi in kpi_functions] == list(
        EXPECTED_INDICATORS.items()
    )


def test_kpis_are_null_when_no_users_match(spark):
    tables = split_records(create_raw_df(spark, "user_docs", SAMPLE_USERS[5:6]))
    assert dict(listed(kpis.kpi_table(tables))) == dict.fromkeys(EXPECTED_INDICATORS)


def test_audience_export_overwrites_all_previous_audiences(spark, tmp_path):
    publish_audiences(create_raw_df(spark, "user_docs", SAMPLE_USERS), str(tmp_path))
    audiences_df = publish_audiences(
        create_raw_df(spark, "user_docs", SAMPLE_USERS[3:6]), str(tmp_path)
    )
    assert listed(audiences_df) == [("young_premium", 4, None, None)]


def test_unreadable_pages_are_skipped_and_reported(spark, tmp_path):
    # These response bodies are intentionally malformed.
    valid_body = '{"users": [{"id": 1}, {"id": 2}], "total": 2}'
    malformed_bodies = [
        valid_body[:22],
        valid_body + " x",
        valid_body.replace('"', "'"),
        '{"users": {}}',
        "{}",
        "",
        None,
    ]
    edge_case_body = '{"users": [null, {"id": 3, "age": "old", "hair": {}, "lastName": "\\u00e9\\n"}]}'
    pages = [page(i, [], body=body) for i, body in enumerate(malformed_bodies)]
    pages += [
        page(7, [], body=valid_body, http_status=503),
        page(8, [], body=edge_case_body),
        page(9, []),
    ]

    records_df = publish_decoded_pages(
        create_raw_df(spark, "user_pages", pages), str(tmp_path)
    )
    assert ordered(
        records_df, "page_id", "position", "id", "age", "lastName", "bank"
    ) == [
        (8, 0, None, None, None, None),
        (8, 1, 3, None, "é\n", None),
    ]
    page_errors = ordered(
        spark.read.parquet(f"{tmp_path}/unreadable_pages"), "page_id", "problem"
    )
    assert page_errors == [*((i, "bad_body") for i in range(7)), (7, "http_error")]


def test_pagination_uses_total_from_first_page(spark, tmp_path):
    api = fake_api({"/1": 60, "/2": 95, "/3": 0})
    extractions_df = create_df(
        spark, "source_id long, extraction_id long", [(1, 1), (2, 1), (3, 1)]
    )
    fetched_df = fetch_extractions(api, extractions_df, str(tmp_path))
    assert ordered(fetched_df, "source_id", "page_skip", "outcome", "n_users") == [
        (1, 0, "ok", 30),
        (1, 30, "ok", 30),
        (2, 0, "ok", 30),
        (2, 30, "http_error", None),
        (2, 60, "missing", None),
        (2, 90, "ok", 5),
        (3, 0, "ok", 0),
    ]
    report = ordered(
        spark.read.parquet(f"{tmp_path}/extractions"), "source_id", "failed"
    )
    assert report == [(1, False), (2, True), (3, False)]


def test_read_paged_json_returns_all_pages_or_raises(spark, tmp_path):
    api = fake_api({"/1": 25, "/2": 95})
    pages_df = read_paged_json(spark, api, str(tmp_path), page_size=10)
    assert ordered(decode_pages(pages_df), "id") == [
        (user_id,) for user_id in range(25)
    ]
    with pytest.raises(RejectedInput, match="offset 30 is http_error"):
        read_paged_json(spark, replace(api, url="https://api.invalid/2"), str(tmp_path))


def test_cli_computes_kpis_from_page_files(spark, tmp_path):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    for skip in (0, 4):
        (pages_dir / f"{skip}.json").write_text(
            page(0, SAMPLE_USERS[skip:][:4], skip=skip, total=7)["body"]
        )
    assert (
        main(["users-run", "--page-files", str(pages_dir), "--out", str(tmp_path)]) == 0
    )
    assert (
        dict(listed(spark.read.parquet(f"{tmp_path}/indicadores")))
        == EXPECTED_INDICATORS
    )
    assert [table.count() for table in UserStore(spark, str(tmp_path)).tables()] == [
        7
    ] * 4


def test_load_uses_latest_valid_extraction_or_leaves_tables_unchanged(spark, tmp_path):
    pages = [
        page(1, [user(1)], extraction=1),
        page(2, [user(2)], extraction=2),
        page(3, [user(3), user(3)], extraction=3),
        page(4, [user(4, lastName=None), user(None)], extraction=4),
        page(5, [user(5)], extraction=5, total=2),
        page(6, [user(6)], source=2, extraction=1),
        page(7, [], source=2, extraction=2),
    ]
    store = UserStore(spark, str(tmp_path))
    store.load(create_raw_df(spark, "user_pages", pages))
    assert ordered(store.refused_extractions(), "extraction_id", "refusal") == [
        (3, "repeated_ids"),
        (4, "null_ids,null_last_names"),
        (5, "count_differs_from_total"),
    ]
    with pytest.raises(RejectedInput, match="users_repeated_keys"):
        store.load(
            create_raw_df(
                spark, "user_pages", [page(1, [user(1)]), page(2, [user(1)], source=2)]
            )
        )
    with pytest.raises(RejectedInput, match="refused"):
        store.load(create_raw_df(spark, "user_pages", pages[4:6]), strict=True)
    assert [listed(table)[0][0] for table in store.tables()] == [2] * 4
    assert store.tables().users.count() == 1


def test_merge_handles_out_of_order_pages_replays_and_failures(spark, tmp_path):
    large_id = 10**7
    store = UserStore(spark, str(tmp_path))
    store.replace(
        create_raw_df(
            spark, "user_docs", [user(1, home="Reno"), user(large_id, home="Reno")]
        )
    )
    newer_df = create_raw_df(
        spark,
        "user_pages",
        [page(2, [user(1), user(3, home="Lima"), user(None)], day=9)],
    )
    older_df = create_raw_df(
        spark, "user_pages", [page(5, [user(3, home="Oslo"), user(2, home="Oslo")])]
    )

    with patch.object(UserStore, "_put_aside", side_effect=OSError), pytest.raises(
        OSError
    ):
        store.merge(newer_df)
    store.merge(newer_df)
    store.merge(older_df.union(newer_df))

    assert ordered(store.tables().address, "user_id", "city") == [
        (1, None),
        (2, "Oslo"),
        (3, "Lima"),
        (large_id, "Reno"),
    ]
    actions = dict(listed(store.tables("action").users, "id", "action"))
    assert actions == {1: "replaced", 2: "inserted", 3: "inserted", large_id: "kept"}
    assert listed(store.set_aside(), "page_id", "position", "reason") == [
        (2, 2, "null_id")
    ]

    before_compaction = [ordered(table) for table in store.tables("action")]
    assert main(["users-compact", "--out", str(tmp_path)]) == 0
    assert [ordered(table) for table in store.tables("action")] == before_compaction
    assert not any("merges" in file for file in store.tables().bank.inputFiles())


def test_small_merge_does_not_read_or_rewrite_existing_files(spark, tmp_path):
    store = UserStore(spark, str(tmp_path))
    store.replace(create_raw_df(spark, "user_docs", [user(i) for i in range(5000)]))
    existing_files = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    for file in existing_files:
        file.write_bytes(b"Corrupted for the test: reading this would fail.")
    store.merge(
        create_raw_df(spark, "user_pages", [page(1, [user(7, age=70), user(-1)])])
    )
    for file, content in existing_files.items():
        assert file.read_bytes().startswith(b"Corrupted")
        file.write_bytes(content)
    assert listed(store.tables().users.selectExpr("count(*)", "sum(age)")) == [
        (5001, 70)
    ]


def test_load_avoids_per_table_shuffle_and_commits_atomically(spark, tmp_path):
    def fail_on_bank_write(table):
        if table == "bank":
            raise OSError("Stopped for the test.")

    def get_stored_ids():
        return [
            listed(table)[0][0] for table in UserStore(spark, str(tmp_path)).tables()
        ]

    plans = []
    with watching_writes(plans.append):
        UserStore(spark, str(tmp_path)).replace(
            create_raw_df(spark, "user_docs", [user(1)])
        )
    assert len(plans) == 5 and "Exchange" not in "".join(plans)
    pages_df = create_raw_df(spark, "user_pages", [page(1, [user(2)])])
    with pytest.raises(OSError):
        UserStore(spark, str(tmp_path), fail_on_bank_write).load(pages_df)
    assert get_stored_ids() == [1] * 4
    UserStore(spark, str(tmp_path)).load(pages_df)
    assert get_stored_ids() == [2] * 4


def test_parse_pages_requires_strict_json(spark):
    # These response bodies are intentionally malformed.
    valid_body = '{"users": [{"id": 1, "address": {"coordinates": {"lat": 1}}}]}'
    malformed_bodies = [
        valid_body.replace('"lat": 1', f'"lat": {token}')
        for token in ("NaN", "Infinity")
    ]
    malformed_bodies += [
        valid_body + suffix for suffix in (',"x":1', f",{valid_body}", '],"x":[1', "]}")
    ]
    pages = [
        page(i, [], body=body) for i, body in enumerate([valid_body, *malformed_bodies])
    ]
    page_errors = ordered(
        parse_pages(create_raw_df(spark, "user_pages", pages)), "problem"
    )
    assert page_errors == [(None,)] + [("bad_body",)] * len(malformed_bodies)


def test_load_preview_and_turnover_skip_invalid_extraction(spark):
    ids_by_extraction = {1: [1, 2, 3], 2: [4, 4], 3: [2, 3, 5, 6]}
    pages = [
        page(i, list(map(user, user_ids)), extraction=i)
        for i, user_ids in ids_by_extraction.items()
    ]
    unpacked = extractions.unpack_pages(create_raw_df(spark, "user_pages", pages))
    preview_rows = ordered(
        extractions.preview_load(unpacked), "extraction_id", "refusal", "supplies"
    )
    assert preview_rows == [
        (1, None, False),
        (2, "repeated_ids", False),
        (3, None, True),
    ]
    assert listed(extractions.directory_turnover(unpacked)) == [(1, 3, 1, 2, 1, 2)]


def test_constraints_flag_duplicate_id_in_all_tables_and_null_last_name_in_users(spark):
    tables = split_records(
        create_raw_df(spark, "user_docs", [user(1), user(1), user(2, lastName=None)])
    )
    violations = dict(
        listed(check_constraints(tables.constraints()).filter("violations > 0"))
    )
    duplicate_key_violations = {f"{name}_repeated_keys": 1 for name in tables._fields}
    assert violations == {**duplicate_key_violations, "users_null_last_name": 1}
