"""Load address change files into the warehouse's customer dimension as they arrive in a folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.audit.log import StepFailed
from starloom.plans.warehouse import QualityGate, UnknownSourceError, Warehouse
from starloom.sources.change_sources import CsvChanges
from starloom.sources.delivery import MalformedDeliveryError
from starloom.sources.files import Folder, literal_path
from starloom.sources.locations import DELTA_DIR
from starloom.streaming.increments import start_stream

logger = logging.getLogger(__name__)


class ChangeFileLoader:
    """Loads each new file from a change source as one batch, oldest first, effective from its load time.

    The stream contains only file paths. A malformed file is recorded as a failed batch and added to ``broken``, and
    later files are still loaded. A file that fails the quality gate or conflicts with a concurrent load stops the
    stream and is retried on the next start. After a crash, Spark replays only the latest file, and reloading it
    is idempotent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        source: str = DELTA_DIR,
        gate: QualityGate | None = None,
    ) -> None:
        if not isinstance(warehouse.sources.get(source), CsvChanges):
            raise UnknownSourceError(
                f"{source!r} is not one of the warehouse's folders of change files"
            )
        self._warehouse = warehouse
        self._source = source
        self._gate = gate
        self._folder = Folder(
            warehouse.store.spark, warehouse.sources[source].folder
        ).full_path
        self._stopped_by: Exception | None = None
        self.broken: list[str] = []

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``. If it is None, process the available files and stop."""
        store = self._warehouse.store
        reader = store.spark.readStream.format("binaryFile").options(
            maxFilesPerTrigger=1, recursiveFileLookup=True
        )
        file_reader = reader.schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        paths_df = file_reader.load(literal_path(self._folder)).select("path")
        return start_stream(
            paths_df, self._load, store, f"change_files_{self._source}", interval
        )

    def catch_up(self) -> None:
        """Load all available files, then stop. If a load stops the stream, re-raise its original exception."""
        try:
            self.start().awaitTermination()
        except Exception as error:
            raise self._stopped_by or error

    def _load(self, paths_df: DataFrame, _: int) -> None:
        file_row = paths_df.first()
        try:
            if file_row is None:
                # A zero-byte file triggers a micro-batch with no rows.
                self._warehouse.record_empty_changes(self._source)
            else:
                self._warehouse.load_changes(
                    self._source,
                    file_row.path.removeprefix(f"{self._folder}/"),
                    gate=self._gate,
                )
        except Exception as error:
            if not (
                isinstance(error, StepFailed)
                and isinstance(error.__cause__, MalformedDeliveryError)
            ):
                self._stopped_by = error
                raise
            logger.error("%s", error)
            self.broken.append(file_row.path)
