"""Run a job with retries, logging each attempt and notifying listeners."""

import json
import logging
import smtplib
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from email.message import EmailMessage
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tripstrata.sources.files import Folder

logger = logging.getLogger(__name__)

T = TypeVar("T")

STARTED = "started"
SUCCEEDED = "succeeded"
FAILED = "failed"

_RUN_LOG = "run_log"
_RUN_LOG_SCHEMA = (
    "run_id string, attempt int, status string, detail string, logged_at timestamp"
)


@dataclass(frozen=True)
class RunEvent:
    """The start, success or failure of one attempt."""

    run_id: str
    attempt: int
    status: str
    detail: str
    logged_at: str


@dataclass(frozen=True)
class RunPolicy:
    """Retry limit, retry delay and event listeners for a run."""

    retries: int = 1
    retry_wait_seconds: float = 15 * 60
    listeners: Sequence[Callable[[RunEvent], None]] = ()


DEFAULT_POLICY = RunPolicy()


def run_with_retry(
    spark: SparkSession,
    storage_path: str,
    job: Callable[[], T],
    policy: RunPolicy = DEFAULT_POLICY,
    cause: str = "started by hand",
) -> T:
    """Run ``job`` until it succeeds or exhausts its retries, logging attempts under ``storage_path``."""
    run_id = uuid.uuid4().hex
    log = Folder(spark, f"{storage_path}/{_RUN_LOG}")
    attempt = 1

    def emit_event(status: str, detail: str) -> None:
        event = RunEvent(run_id, attempt, status, detail, datetime.now(UTC).isoformat())
        _log_event(log, event)
        _notify_listeners(policy, event)

    while True:
        emit_event(STARTED, cause)
        try:
            result = job()
        except Exception as error:
            emit_event(FAILED, f"{type(error).__name__}: {error}")
            if attempt > policy.retries:
                raise
        else:
            emit_event(SUCCEEDED, "")
            return result
        time.sleep(policy.retry_wait_seconds)
        attempt += 1


def read_run_log(spark: SparkSession, storage_path: str) -> DataFrame:
    """Read the run log, with one row per start, success or failure event."""
    return spark.read.schema(_RUN_LOG_SCHEMA).json(f"{storage_path}/{_RUN_LOG}")


def make_email_listener(
    host: str, sender: str, recipients: Sequence[str]
) -> Callable[[RunEvent], None]:
    """Return a listener that emails every event through the SMTP relay at ``host``."""

    def send_email(event: RunEvent) -> None:
        message = EmailMessage()
        message["From"], message["To"] = sender, ", ".join(recipients)
        message["Subject"] = (
            f"Lakehouse run {event.run_id} {event.status} (attempt {event.attempt})"
        )
        message.set_content(f"{event.logged_at}\n{event.detail}")
        with smtplib.SMTP(host, timeout=30) as smtp:
            smtp.send_message(message)

    return send_email


def _log_event(log: Folder, event: RunEvent) -> None:
    file_name = f"{event.run_id}-{event.attempt}-{event.status}.json"
    log.write_text(f"_{file_name}", json.dumps(asdict(event)))
    log.rename(f"_{file_name}", file_name)


def _notify_listeners(policy: RunPolicy, event: RunEvent) -> None:
    logger.info(
        "run %s, attempt %d %s. %s",
        event.run_id,
        event.attempt,
        event.status,
        event.detail,
    )
    for listener in policy.listeners:
        try:
            listener(event)
        except Exception:
            logger.exception("a listener failed; the run goes on")
