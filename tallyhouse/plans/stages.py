"""Run a layer's loads: skip completed tables, retry transient errors, and report failures."""

import logging
import re
import time
from collections.abc import Callable, Sequence

from tallyhouse.schemas import TableSpec
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
RETRY_PAUSE_SECONDS = 1

# Matches Spark error messages caused by executor loss or transient storage or network failures.
_TRANSIENT_ERROR_PATTERN = re.compile(
    r"ExecutorLostFailure|FetchFailedException|java\.io\.IOException|java\.net\.\w+Exception"
    r"|TimeoutException"
)


class StageFailed(RuntimeError):
    """Raised when a table load fails. Completed loads are kept, and the run can be resumed."""

    def __init__(self, stage: str, run_id: str):
        super().__init__(
            f"Loading {stage} failed. Start again with run id {run_id} to resume."
        )
        self.stage = stage
        self.run_id = run_id


def is_transient(error: Exception) -> bool:
    """Return whether the error is transient, so that a retry may succeed."""
    return isinstance(error, ConnectionError | TimeoutError) or bool(
        _TRANSIENT_ERROR_PATTERN.search(str(error))
    )


def load_layer(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    load_table: Callable[[TableSpec], object],
    run_id: str,
) -> None:
    """Load each table this run has not yet completed. `load_table` must label its load `run_id`."""

    def load_with_retries(spec: TableSpec) -> None:
        if warehouse.table(spec).has(run_id):
            log.info("%s: already loaded by run %s", spec, run_id)
            return
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                with scratch_scope():
                    load_table(spec)
                return
            except Exception as error:
                if attempt == MAX_ATTEMPTS or not is_transient(error):
                    raise StageFailed(str(spec), run_id) from error
                log.warning(
                    "%s: attempt %d of %d failed: %s",
                    spec,
                    attempt,
                    MAX_ATTEMPTS,
                    error,
                )
                time.sleep(RETRY_PAUSE_SECONDS * attempt)

    run_concurrently(warehouse.spark, load_with_retries, specs)
