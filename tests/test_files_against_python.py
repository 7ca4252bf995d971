"""Compare ingestion, parsing and staging with a Python reference that reads each file in turn."""

import json
from collections import Counter, defaultdict

import pytest

from rollbook.queries import flows, intake, sql, staging, streams
from tests.support import plain_files as plain
from tests.support.builders import ATTENDANCE_FILE
from tests.support.compare import assert_rows_equal, collect_sorted_rows, run_sql
from tests.support.sessions import running_ahead

QUERIES = [
    intake.check_manifests,
    intake.ingest_raw_files,
    intake.ingest_run_audit,
    intake.resume_ingest_after_failure,
    intake.audit_raw_area,
    staging.check_file_structure,
    staging.parse_students_csv,
    staging.parse_enrollments_csv,
    staging.parse_attendance_jsonl,
    staging.parse_assessments_xlsx,
    staging.quarantine_parse_rejects,
    staging.load_staging,
    staging.resume_staging_after_stop,
    flows.ingest_and_stage,
    flows.files_to_marts,
    streams.stream_file_intake,
    streams.stream_load_staging,
    flows.job_event_log,
]


@pytest.fixture(scope="module")
def result_of(spark, folder):
    with running_ahead(spark, folder, reversed(QUERIES)) as get_result:
        yield get_result


@pytest.fixture(scope="session")
def inbox(folder):
    return plain.load(folder, "inbox_files")


@pytest.fixture(scope="session")
def taken(folder, inbox):
    return plain.simulate_intake(inbox, plain.load(folder, "source_files"))


@pytest.fixture(scope="session")
def parsed(inbox):
    return list(plain.parse_inbox(inbox))


@pytest.fixture(scope="session")
def matched(parsed):
    """Return the parse result of each file that can be staged, keyed by inbox file ID."""
    return {
        file["inbox_file_id"]: result
        for file, feed, result in parsed
        if plain.get_staging_status(result, feed) == "matched"
    }


@pytest.fixture(scope="session")
def deliveries(inbox, taken, matched):
    """Return each delivery's status and staged files after ingestion and staging."""
    outcomes = {}
    for delivery_id, (manifest_status, _) in plain.validate_manifests(inbox).items():
        delivery_files = [file for file in taken if file["delivery_id"] == delivery_id]
        loaded = [file for file in delivery_files if file["outcome"] == "loaded"]
        staged = [file for file in loaded if file["inbox_file_id"] in matched]
        if manifest_status != "ok" or any(
            file["outcome"] == "failed" for file in delivery_files
        ):
            outcomes[delivery_id] = "intake_failed", []
        elif not loaded:
            outcomes[delivery_id] = "nothing_new", []
        else:
            outcomes[delivery_id] = (
                "staged" if staged == loaded else "staging_failed"
            ), staged
    return outcomes


def counts(result: plain.ParsedFile) -> tuple[int, int, int, int]:
    accepted_count = len(result.rows)
    rejected_count = len(result.rejects)
    return (
        accepted_count + rejected_count,
        accepted_count,
        accepted_count,
        rejected_count,
    )


def test_manifest_validation(result_of, inbox):
    expected = [
        (delivery_id, *result)
        for delivery_id, result in plain.validate_manifests(inbox).items()
    ]
    assert_rows_equal(result_of(intake.check_manifests), expected)


def test_file_ingestion_outcomes(result_of, taken):
    expected = [
        (
            f["inbox_file_id"],
            f["delivery_id"],
            f["system"],
            f["file_name"],
            f["checksum"],
        )
        + (None if f["content"] is None else len(f["content"]), f["outcome"], f["path"])
        for f in taken
    ]
    assert_rows_equal(result_of(intake.ingest_raw_files), expected)


def test_run_audit(result_of, inbox, taken):
    expected = []
    for delivery_id, (manifest_status, _) in plain.validate_manifests(inbox).items():
        outcomes = Counter(
            file["outcome"] for file in taken if file["delivery_id"] == delivery_id
        )
        failed_count = outcomes["failed"] if manifest_status == "ok" else 1
        status = "failed" if failed_count else "completed"
        file_counts = (
            outcomes.total(),
            outcomes["loaded"],
            outcomes["skipped"],
            failed_count,
        )
        expected.append((delivery_id, status, *file_counts, failed_count > 0))
    audit = result_of(intake.ingest_run_audit)
    assert_rows_equal(
        [(*row, message is not None) for *row, message in collect_sorted_rows(audit)],
        expected,
    )


def test_ingestion_retry_loads_previously_failed_files(result_of, taken):
    loaded_keys = {
        (file["system"], file["checksum"])
        for file in taken
        if file["outcome"] == "loaded"
    }
    expected = []
    for file in taken:
        is_new = (file["system"], file["checksum"]) in loaded_keys
        if file["content"] is None:
            attempt_outcomes = ("failed", "failed")
        elif file["file_name"] == ATTENDANCE_FILE:
            attempt_outcomes = ("failed" if is_new else "skipped", file["outcome"])
        else:
            attempt_outcomes = (file["outcome"], "skipped")
        expected.append((file["inbox_file_id"], *attempt_outcomes, int(is_new)))
    assert_rows_equal(result_of(intake.resume_ingest_after_failure), expected)


def test_raw_zone_contains_exactly_the_loaded_files(result_of, taken):
    loaded = [file for file in taken if file["outcome"] == "loaded"]
    expected = [
        (file["system"], file["checksum"], "intact", file["path"]) for file in loaded
    ]
    assert_rows_equal(result_of(intake.audit_raw_area), expected)


def test_file_structure(result_of, parsed):
    expected = [
        (
            file["inbox_file_id"],
            file["file_name"],
            result.structure,
            result.header and ",".join(result.header),
        )
        for file, _, result in parsed
    ]
    assert_rows_equal(result_of(staging.check_file_structure), expected)


@pytest.mark.parametrize(
    ("dataset", "query"),
    [
        ("students", staging.parse_students_csv),
        ("enrollments", staging.parse_enrollments_csv),
        ("attendance", staging.parse_attendance_jsonl),
        ("assessments", staging.parse_assessments_xlsx),
    ],
)
def test_typed_records(result_of, parsed, dataset, query):
    expected = [
        (file["inbox_file_id"], row_number, *values)
        for file, feed, result in parsed
        for row_number, values in result.rows.items()
        if feed.dataset == dataset
    ]
    assert_rows_equal(result_of(query), expected)


def test_rejected_records(result_of, parsed):
    actual = collect_sorted_rows(result_of(staging.quarantine_parse_rejects))
    expected = [
        (file["inbox_file_id"], row_number, file["file_name"], *rejection)
        for file, _, result in parsed
        for row_number, rejection in result.rejects.items()
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)
    payloads = {file["inbox_file_id"]: result.payloads for file, _, result in parsed}
    for file_id, row_number, file_name, *_, payload in actual:
        if file_name.endswith(".xlsx"):
            assert list(json.loads(payload)) == list(payloads[file_id][row_number])
        else:
            assert json.loads(payload) == payloads[file_id][row_number]


def test_staging(result_of, parsed, matched):
    expected = [
        (file["inbox_file_id"], feed.dataset, plain.get_staging_status(result, feed))
        + (counts(result) if file["inbox_file_id"] in matched else (None,) * 4)
        for file, feed, result in parsed
    ]
    assert_rows_equal(result_of(staging.load_staging), expected)


def test_staging_resumes_after_interruption(result_of, parsed, matched):
    expected = [
        (
            file["inbox_file_id"],
            feed.dataset,
            *counts(result)[2:],
            sum(result.rows) + sum(result.rejects),
            1,
        )
        for file, feed, result in parsed
        if file["inbox_file_id"] in matched
    ]
    assert_rows_equal(result_of(staging.resume_staging_after_stop), expected)


def test_ingest_and_stage(result_of, deliveries, matched):
    expected = []
    for delivery_id, (status, files) in deliveries.items():
        totals = [
            sum(counts(matched[f["inbox_file_id"]])[i] for f in files) for i in range(4)
        ]
        expected.append((delivery_id, status, len(files), *totals))
    assert_rows_equal(result_of(flows.ingest_and_stage), expected)


def test_job_events(result_of, inbox, taken, parsed, deliveries):
    statuses = {
        file["inbox_file_id"]: plain.get_staging_status(result, feed)
        for file, feed, result in parsed
    }
    expected = [("build", "finished", None, None)]
    for run_id, (manifest_status, _) in plain.validate_manifests(inbox).items():
        final_event = "finished" if manifest_status == "ok" else "refused"
        expected += [
            ("intake", event, run_id, None) for event in ("started", final_event)
        ]
    for file in taken:
        run_id, file_id = file["delivery_id"], file["inbox_file_id"]
        expected.append(("intake", file["outcome"], run_id, file_id))
        if file["outcome"] == "loaded" and deliveries[run_id][0] != "intake_failed":
            expected.append(("staging", statuses[file_id], run_id, file_id))
    log = collect_sorted_rows(result_of(flows.job_event_log))
    assert_rows_equal([row[:4] for row in log if row[0] != "validation"], expected)
    staged_run_ids = [
        run_id for run_id, (status, _) in deliveries.items() if status == "staged"
    ]
    assert sorted(row[2] for row in log if row[0] == "validation") == sorted(
        staged_run_ids
    )
    for job, event, _, file_id, system, file_name, level, *file_counts, message in log:
        assert (level == "ERROR") == (
            event in ("refused", "failed", "bad_structure", "null_value")
        )
        assert (file_id is None) == (system is None) == (file_name is None) and message
        assert (None not in file_counts) == ((job, event) == ("intake", "finished"))


def test_streaming_ingestion(result_of, folder, inbox):
    feed_values_sql = ", ".join(
        f"('{name}', '{feed.system}')" for name, feed in plain.FEEDS.items()
    )
    expected = run_sql(
        folder,
        f"""SELECT source_system, sha256(content) AS checksum, octet_length(content), count(*),
                (source_system, checksum) NOT IN (
                    SELECT (source_system, sha256_checksum)
                    FROM source_files WHERE status = 'loaded'),
                list(inbox_file_id)
            FROM inbox_files
            JOIN (VALUES {feed_values_sql}) feeds(file_name, source_system) USING (file_name)
            WHERE content IS NOT NULL GROUP BY source_system, content""",
    )
    actual, expected = collect_sorted_rows(
        result_of(streams.stream_file_intake)
    ), collect_sorted_rows(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    for (*_, is_loaded, file_id), (*_, candidate_file_ids) in zip(actual, expected):
        assert file_id in (candidate_file_ids if is_loaded else [None])


def test_streaming_staging(result_of, parsed, matched):
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for file, feed, result in parsed:
        metrics = (
            (1, 0, *counts(result)[2:])
            if file["inbox_file_id"] in matched
            else (0, 1, 0, 0)
        )
        group_key = file["job_name"], feed.dataset
        totals[group_key] = [a + b for a, b in zip(totals[group_key], metrics)]
    expected = [(*group_key, *metrics) for group_key, metrics in totals.items()]
    assert_rows_equal(result_of(streams.stream_load_staging), expected)
