"""Retries, the run log and notifications."""

from unittest import mock

import pytest

from tests.compare import assert_same_rows
from tripstrata.lakehouse.runs import (
    RunPolicy,
    make_email_listener,
    read_run_log,
    run_with_retry,
)


def test_failed_run_is_retried_after_fifteen_minutes(spark, storage):
    job = mock.Mock(side_effect=[OSError("disk full"), "done"])
    with mock.patch("tripstrata.lakehouse.runs.time") as mock_time:
        assert run_with_retry(spark, storage, job, cause="nightly") == "done"
    mock_time.sleep.assert_called_once_with(900)
    assert_same_rows(
        read_run_log(spark, storage).dropna().select("attempt", "status", "detail"),
        [
            (1, "started", "nightly"),
            (1, "failed", "OSError: disk full"),
            (2, "started", "nightly"),
            (2, "succeeded", ""),
        ],
    )


def test_run_raises_after_second_failure(spark, storage):
    job = mock.Mock(side_effect=OSError("disk full"))
    with pytest.raises(OSError, match="disk full"):
        run_with_retry(spark, storage, job, RunPolicy(retry_wait_seconds=0))
    assert job.call_count == 2


def test_run_succeeds_and_emails_events_despite_failing_listener(spark, storage):
    # The host and addresses are placeholders; SMTP is mocked, so no email is sent.
    email_listener = make_email_listener(
        "relay.example", "lakehouse@example.org", ["team@example.org"]
    )
    policy = RunPolicy(
        listeners=[mock.Mock(side_effect=ConnectionError), email_listener]
    )
    with mock.patch("smtplib.SMTP") as mock_smtp:
        assert run_with_retry(spark, storage, lambda: 1, policy) == 1
    sent_messages = [
        call.args[0]
        for call in mock_smtp.return_value.__enter__.return_value.send_message.call_args_list
    ]
    assert [message["Subject"].split()[3] for message in sent_messages] == [
        "started",
        "succeeded",
    ]
    assert {message["To"] for message in sent_messages} == {"team@example.org"}
