"""Test that downloads round-trip through the landing zone and invalid files are quarantined."""

from collections import Counter
from datetime import date

import pytest

from rimeway.plans.ingest.downloads import write_landing_files
from rimeway.plans.inputs import Inputs
from rimeway.sources.landing import FEEDS, OBSERVATIONS, STATIONS, Landing
from rimeway.streaming.loads import ingest_responses
from rimeway.streaming.sink import run_available_now
from rimeway.warehouse import ingest, tables
from rimeway.warehouse.store import Warehouse
from tests.support import feeds
from tests.support.compare import (
    sort_rows,
    read_raw_rows,
    collect_sorted_rows,
    get_specification_rows,
)


@pytest.mark.parametrize(
    "endpoint", [OBSERVATIONS, STATIONS, FEEDS], ids=lambda endpoint: endpoint.name
)
def test_landing_downloads_is_idempotent(spark, awkward_dir, tmp_path, endpoint):
    downloads_df = Inputs(spark, awkward_dir).downloads(endpoint)
    landing = Landing(spark, tmp_path / "a folder")
    for _ in range(2):
        landing.land(endpoint, downloads_df)
    assert collect_sorted_rows(landing.read(endpoint)) == [
        (*metadata, body or None)
        for *metadata, body in collect_sorted_rows(downloads_df)
    ]


# Synthetic invalid downloads, as file name -> (content, expected problem).
BAD_FILES = {
    "20_503_WX2.json": ("", "unreadable"),
    "21_200_W+X%202.json": ("", "unreadable"),
    "22_200_WX2.json": ('{"data": []}, {"_end": true}] <html>', "unreadable"),
    "yesterday.json": ('{"data": []}', "misnamed"),
    "23_200_WX2.txt": ('{"data": []}', "misnamed"),
    "24_200_%zz.json": ('{"data": []}', "misnamed"),
    "99999999999999999999_200_WX2.json": ("", "misnamed"),
}


@pytest.mark.parametrize("streamed", [False, True])
def test_every_bad_file_is_quarantined_exactly_once(
    spark, town_dir, tmp_path, streamed
):
    landing_dir = tmp_path / "a folder"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    landing = write_landing_files(Inputs(spark, town_dir), Landing(spark, landing_dir))
    for name in (
        "feeds/latest.zip",
        "feeds/30_200_town.zip",
        "stations/30_200_North.json",
    ):
        (landing_dir / name).touch()
    late_file, *initial_files = BAD_FILES
    for batch in (initial_files, [late_file]):
        for name in batch:
            (landing_dir / "observations" / name).write_text(BAD_FILES[name][0])
        if streamed:
            run_available_now(ingest_responses(landing, warehouse))
        else:
            assert (
                ingest.run_from_files(
                    landing, warehouse, date(2021, 1, 2), "skip"
                ).count()
                == 2
            )

    failed_df = warehouse.read(tables.FAILED_OBSERVATION_FILES).filter(
        "problem != 'service_error'"
    )
    quarantined = [
        (subject.rpartition("/")[2] if problem == "misnamed" else file_id, problem)
        for file_id, subject, problem in collect_sorted_rows(
            failed_df, "file_id", "subject", "problem"
        )
    ]
    assert Counter(quarantined) == Counter(
        (name if problem == "misnamed" else int(name[:2]), problem)
        for name, (_, problem) in BAD_FILES.items()
    )
    if not streamed:
        assert collect_sorted_rows(
            warehouse.read(tables.FAILED_STATION_FILES), "file_id"
        ) == [(30,)]
        reasons = collect_sorted_rows(
            warehouse.read(tables.REJECTED_ARCHIVES), "reason"
        )
        assert reasons == [("bad_archive",)] * 4 + [("misnamed",)]


def test_failed_responses_are_quarantined_once_with_their_bodies(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        with warehouse.begin() as txn:
            ingest.read_observations(
                txn, Inputs(spark, awkward_dir).downloads(OBSERVATIONS)
            )
    bodies = dict(read_raw_rows(awkward_dir, "observation_files", "file_id", "body"))
    assert collect_sorted_rows(
        warehouse.read(tables.FAILED_OBSERVATION_FILES), "file_id", "body"
    ) == sort_rows(
        (file_id, bodies[file_id])
        for endpoint, file_id, *_ in get_specification_rows(
            "failed_responses", awkward_dir
        )
        if endpoint == "observations"
    )


def test_unusable_archives_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    with Warehouse(spark, tmp_path).begin() as txn:
        ingest.read_releases(txn, Inputs(spark, awkward_dir).downloads(FEEDS))
    assert collect_sorted_rows(txn.read(tables.REJECTED_ARCHIVES)) == sort_rows(
        (archive.archive_id, archive.feed_name, member, status)
        for archive in feeds.read_all_archives(awkward_dir)
        for member, status in archive.status.items()
        if status != "ok"
    )
