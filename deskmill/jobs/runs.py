"""Track job runs so that an interrupted run can be resumed."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from deskmill.runtime import scratch_scope
from deskmill.sources.lake import Lake
from deskmill.sources.storage import (
    NUMBERED_FILE_GLOB,
    HadoopDirectory,
    numbered_file_name,
)
from deskmill.sources.table import WriteStep


@dataclass
class JobRun:
    """A single run of a job. Metrics in `counts` are written to the run log on completion."""

    step: WriteStep
    now: datetime
    counts: dict[str, Any] = field(default_factory=dict)

    @property
    def id(self) -> str:
        return f"{self.step.writer}-{self.step.number}"


@contextmanager
def job_run(lake: Lake, job: str, now: datetime, **parameters: Any) -> Iterator[JobRun]:
    """Start a run and log its status under `runs/` in the output directory.

    If the last run with the same parameters didn't complete, it is resumed with its original `now`
    and write step, so tables skip the writes that were already committed.
    """
    digest = hashlib.sha256(
        json.dumps(parameters, sort_keys=True, default=str).encode()
    )
    writer_id = f"{job}-{digest.hexdigest()[:12]}"
    run_log = HadoopDirectory(lake.spark, f"{lake.out_dir}/runs/{writer_id}")
    entry_number = run_log.last_number()
    last_entry = (
        run_log.read_json(numbered_file_name(entry_number))
        if entry_number
        else {"run": 0, "status": "completed"}
    )
    if last_entry["status"] == "completed":
        run = JobRun(WriteStep(writer_id, last_entry["run"] + 1), now)
    else:
        run = JobRun(
            WriteStep(writer_id, last_entry["run"]),
            datetime.fromisoformat(last_entry["now"]),
        )

    def log_status(status: str, **details: Any) -> None:
        state = {
            "job": job,
            "run": run.step.number,
            "status": status,
            "now": run.now.isoformat(),
        }
        run_log.append_json(state | {"parameters": parameters} | details)

    log_status("running")
    try:
        with scratch_scope(lake.spark):
            yield run
    except Exception as error:
        log_status("failed", error=str(error))
        raise
    log_status("completed", counts=run.counts)


def run_history(lake: Lake, job: str) -> list[dict]:
    """Return all run log entries for a job, oldest first within each set of parameters."""
    run_log = HadoopDirectory(lake.spark, f"{lake.out_dir}/runs")
    return [
        run_log.read_json(name)
        for name in run_log.find(f"{job}-*/{NUMBERED_FILE_GLOB}")
    ]
